"""Ordered positions per key without funnelling a key into one task.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sorts all
rows of a key in one task.  With a few cameras or receivers per site and one
site holding a large share of the data that task becomes the whole job.  Here
rows are cut into blocks by a column that grows with the order (for example
``frame_seq // 65536``): each block is numbered in parallel, block sizes are
summed into offsets on a small table, and offsets are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a block of the global arrival sequence.  Sequence numbers are
# shared by all cameras, so a block holds at most this many frames of any
# one camera, whatever its share of the data.
SEQ_BLOCK = 1 << 16


def seq_block(col: str, width: int = SEQ_BLOCK) -> Column:
    """Block number of a non-negative sequence column."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def dense_index(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                block: Column, out: str = "idx") -> DataFrame:
    """Add ``out``: 1-based position of each row within its ``keys`` in ``order``.

    ``block`` must never decrease along ``order`` within a key.  Ties in
    ``order`` are broken arbitrarily, so callers pass a unique order.
    """
    keys = list(keys)
    local = Window.partitionBy(*keys, "_blk").orderBy(*order)
    numbered = df.withColumn("_blk", block).withColumn("_local", F.row_number().over(local))
    sizes = numbered.groupBy(*keys, "_blk").agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_blk",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, on=[*keys, "_blk"], how="inner")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_blk", "_local", "_off"))


def prior_max(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
              block: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows of the key (null for none).

    ``order_col`` must be unique within a key and ``block`` non-decreasing in
    it.  Inside a block a running window does the work; the carry from earlier
    blocks comes from a small table of per-block maxima.
    """
    keys = list(keys)
    w_in = (Window.partitionBy(*keys, "_blk").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1))
    staged = df.withColumn("_blk", block).withColumn("_inner", F.max(value).over(w_in))
    block_max = staged.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    w_prev = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*keys, "_blk", F.max("_bmax").over(w_prev).alias("_carry"))
    return (staged.join(carry, on=[*keys, "_blk"], how="inner")
            .withColumn(out, F.greatest("_inner", "_carry"))
            .drop("_blk", "_inner", "_carry"))


def with_previous(df: DataFrame, keys: Sequence[str], idx: str, cols: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add the ``cols`` of the row at position ``idx - 1`` of the same key (null for the first).

    An equi-join on (key, position): no window over a whole key.
    """
    keys = list(keys)
    prev = df.select(*[F.col(k).alias(f"_p_{k}") for k in keys],
                     (F.col(idx) + 1).alias("_p_next"),
                     *[F.col(c).alias(prefix + c) for c in cols])
    cond = [df[k].eqNullSafe(prev[f"_p_{k}"]) for k in keys] + [df[idx] == prev["_p_next"]]
    joined = df.join(prev, cond, "left")
    return joined.drop(*[f"_p_{k}" for k in keys], "_p_next")


def none_within(events: DataFrame, keys: Sequence[str], pos: str, low: int, high: int) -> DataFrame:
    """Rows of ``events`` with no other event of the key at a position in ``[pos+low, pos+high]``.

    Positions are bucketed by the window width, each event is copied into the
    (at most two) buckets of positions it could block, and a left anti join on
    (key, bucket) plus the offset test does the rest: a bounded number of
    candidate pairs per event, however busy the key.
    """
    keys = list(keys)
    width = high - low + 1
    w = F.lit(width)
    blockers = (events.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col(pos).alias("_g"))
                .withColumn("_k", F.explode(F.array_distinct(F.array(
                    F.floor((F.col("_g") - high) / w).cast("long"),
                    F.floor((F.col("_g") - low) / w).cast("long"))))))
    probe = events.withColumn("_k", F.floor(F.col(pos) / w).cast("long"))
    cond = ([probe[k] == blockers[f"_b_{k}"] for k in keys] + [probe["_k"] == blockers["_k"]]
            + [(blockers["_g"] - probe[pos]).between(low, high)])
    return probe.join(blockers, cond, "left_anti").drop("_k")
