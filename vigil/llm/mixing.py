"""Mix sources to target weights: entropy balancing of document rates, then whole copies.

Every source has a target number of words.  Among all document rates that meet the targets, the
balanced ones stay closest to one copy each, in relative entropy per document.  Their form is known: a
rate is exp(tilt * size), one tilt for each source, cut off at MOST_COPIES.  The tilts solve a convex
dual problem by Newton steps, source by source in parallel, over the table of distinct sizes.

Rates become copies from the largest size down, each size making up for the rounding so far, so a
source misses its target by about its smallest document.  Within a size, a hash picks the documents
that get one copy more.

Null texts have no words, null is a source of its own, and documents without words get no copies.
Repeated rows are documents of their own.  Reruns give the same copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.tables import empty_text, read_table, stored
from vigil.operators.sequence import dense_index

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# Documents of one source and size beyond which they are numbered in several tasks.
LARGE_CELL = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """A row for each source: ``source``, ``number`` by name, ``source_size`` and ``target``.

    Sources share all words by weight.  A target stops at MOST_COPIES times its source's size, and the
    others share the excess by weight.  In the order in which they stop, the sources that do come
    first, so running sums give what a unit of weight is worth in the end.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("number", F.row_number().over(by_name))
              .withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
              .withColumn("_cap", F.col("source_size") * float(MOST_COPIES)))
    every, order = Window.partitionBy(), Window.orderBy(F.col("_cap") / F.col("_w"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    unit = ((F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
            / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    first_open = F.min(F.when(F.col("_unit") * F.col("_w") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("_w"), "_unit")))
    return (totals.withColumn("_unit", unit).withColumn("_final", first_open.over(every)["_unit"])
            .select("source", "number", "source_size",
                    F.least("_cap", F.coalesce(F.col("_final") * F.col("_w"), "_cap")).alias("target")))


def balanced_rates(size: np.ndarray, count: np.ndarray, target: float, steps: int = 60) -> np.ndarray:
    """Rates exp(tilt * size), at most MOST_COPIES, whose words meet ``target``: Newton on the dual.

    A step that leaves the interval known to hold the solution is replaced by the interval's middle.
    """
    scaled = size / max((size * count).sum() / count.sum(), 1)
    low, high, tilt = -1e4, 1e4, 0.0
    for _ in range(steps):
        rate = np.exp(np.clip(tilt * scaled, -700, np.log(MOST_COPIES)))
        missing = target - (rate * size * count).sum()
        if abs(missing) <= 1e-9 * max(target, 1):
            break
        low, high = (tilt, high) if missing > 0 else (low, tilt)
        slope = (rate * size * scaled * count)[rate < MOST_COPIES].sum()
        tilt = tilt + missing / slope if slope > 0 else high
        if not low < tilt < high:
            tilt = (low + high) / 2
    return rate


def size_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Copies of all documents of each size of one source, from its balanced rates."""
    cells = cells.sort_values("size", ascending=False)
    size, count, target = cells["size"].to_numpy(float), cells["n"].to_numpy(float), float(cells["target"].iloc[0])
    copies, missing = np.zeros(len(cells), dtype=np.int64), 0.0
    for i, wanted in enumerate(balanced_rates(size, count, target) * count):
        copies[i] = min(max(round(wanted + missing / size[i]), 0), MOST_COPIES * int(count[i]))
        missing += (wanted - copies[i]) * size[i]
    return pd.DataFrame({"number": cells["number"], "size": cells["size"], "n": cells["n"], "copies": copies})


def _places(docs: DataFrame, doc_id: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """All documents with the numbers of their source; those with words also with their ``_place`` in their cell.

    A cell is the ``n`` documents of one source and size.  They have ``copies`` together, placed by ``_hash``.
    """
    sizes = stored(docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"),
                               F.regexp_count(empty_text(text), F.lit(WORD)).cast("long").alias("size")))
    targets = stored(source_targets(sizes))
    numbered = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source)
    cells = (numbered.where("size > 0").groupBy("number", "size").agg(F.count("*").alias("n"), F.first("target").alias("target"))
             .groupBy("number").applyInPandas(size_copies, "number int, size long, n long, copies long"))
    held = numbered.where("size > 0").join(cells, ["number", "size"]).withColumn("_hash", F.xxhash64("doc_id"))
    return numbered, dense_index(held, ["number", "size"], ["_hash"], _block("n"), "_place")


def _block(n: str) -> Column:
    return F.when(F.col(n) > LARGE_CELL, F.shiftright("_hash", 54)).otherwise(0)


def mixed_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, and ``copies`` the mix takes of it."""
    numbered, ranked = _places(docs, doc_id, text, source)
    extra = (F.col("_place") <= F.col("copies") % F.col("n")).cast("long")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return (ranked.select(*columns, (F.floor(F.col("copies") / F.col("n")) + extra).alias("copies"))
            .union(numbered.where("size = 0").select(*columns, F.lit(0).cast("long"))))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken.

    Documents find their copies in a small table with a row for each source and size, so texts stay where they are.
    It holds the last hash that gets one copy more.  Rows that share this hash share what is left.
    """
    _, ranked = _places(docs, doc_id, text, source)
    more = F.col("copies") % F.col("n")
    last = F.max(F.when(F.col("_first") <= more, F.struct("_hash", F.least("_rows", more - F.col("_first") + 1).alias("more"), "_rows")))
    cells = stored(ranked.groupBy("number", "source", "size", "n", "copies", "_hash")
                   .agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
                   .groupBy("number", "source", "size", "n", "copies").agg(last.alias("_last"))
                   .select("number", "source", "size", F.floor(F.col("copies") / F.col("n")).alias("each"), F.col("_last._hash").alias("last"),
                           F.col("_last.more").alias("more"), F.col("_last._rows").alias("sharing")))
    rows = docs.select(F.struct("*").alias("_row"), docs[source].alias("_source"), F.xxhash64(docs[doc_id]).alias("_id_hash"),
                       F.regexp_count(empty_text(text), F.lit(WORD)).cast("long").alias("_size"))
    found = rows.join(cells, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_size") == F.col("size")))
    shared = F.coalesce((F.col("_id_hash") == F.col("last")) & (F.col("more") < F.col("sharing")), F.lit(False))
    extra = F.coalesce(F.col("_id_hash") <= F.col("last"), F.lit(False)).cast("long")
    out = found.where(~shared).select("_row", (F.col("each") + extra).alias("copies"))
    if not cells.where("more < sharing").isEmpty():
        ranked = dense_index(found.where(shared).withColumn("_hash", F.xxhash64("_row")), ["number", "size"], ["_hash"], _block("sharing"), "_place")
        out = out.union(ranked.select("_row", F.col("each") + (F.col("_place") <= F.col("more")).cast("long")))
    return (out.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("_row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, target of the source, and words taken, of every document."""
    return (mixed_copies(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
