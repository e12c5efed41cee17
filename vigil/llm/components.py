"""Connected components of a link table, by contraction in DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import stored


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Columns ``key`` and ``label`` for every key of ``nodes``: the least key linked to it, over any path.

    Each round every label takes the least label next to it, chains of labels are followed to their
    ends, and the links are drawn between the labels that are left.  Links inside a label vanish, so
    the table shrinks by half at least, and rounds grow with the logarithm of the longest path.  Joins are
    merged, as broadcasts of many rounds would pile up on the driver.
    """
    labels = nodes.select("key", F.col("key").alias("label"))
    edges = links.select("a", "b").where("a != b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = stored(both.groupBy("a").agg(F.min("b").alias("_b"))
                        .select(F.col("a").alias("node"), F.least("a", "_b").alias("parent")))
        while True:
            above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("_up"))
            jumped = stored(parent.join(above.hint("merge"), "parent").select("node", "parent", "_up"))
            done = jumped.where("parent != _up").isEmpty()
            parent = jumped.select("node", F.col("_up").alias("parent"))
            if done:
                break
        labels = stored(labels.join(parent.withColumnRenamed("node", "label").hint("merge"), "label", "left")
                        .select("key", F.coalesce("parent", "label").alias("label")))
        edges = stored(edges.join(parent.select(F.col("node").alias("a"), F.col("parent").alias("_a")).hint("merge"), "a")
                       .join(parent.select(F.col("node").alias("b"), F.col("parent").alias("_b")).hint("merge"), "b")
                       .where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct())
    return labels
