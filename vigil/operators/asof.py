"""Nearest-timestamp as-of join for many devices at once.

For every left row and every right group (camera), pick the right row whose
time is nearest, within a tolerance (inclusive).  At equal distance the
earlier right time wins.  Among right rows sharing one time, ordered by a
tie-break key, a match at or before the left time takes the last and a later
match takes the first.  Right rows may be matched by many left rows.

Plan: times are cut into buckets one tolerance wide, so a match lies in the
left row's bucket or a neighbour.  Right rows are first reduced to the two
candidates that can ever win per (group, time) - the first and last by the
tie-break key - then copied into the three buckets they can serve and
equi-joined on (keys, bucket).  Candidate pairs per left row are therefore
bounded by the rows of three buckets, whatever the key skew, and there is no
range or nested-loop join.  The final choice is a ``min_by`` grouped by keys
that include the bucket, so it reuses the join's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TOLERANCE_US = 500_000


def nearest_asof(left: DataFrame, right: DataFrame, by: Sequence[str], left_key: Sequence[str],
                 right_group: str, right_order: Sequence[str], right_payload: Sequence[str],
                 tolerance_us: int = DEFAULT_TOLERANCE_US, ts: str = "ts",
                 left_carry: Sequence[str] = ()) -> DataFrame:
    """Match each left row with the nearest row of every right group.

    Returns one row per left row and right group that has a match, with
    ``by``, ``left_key``, ``left_carry``, ``right_group``, a struct ``match``
    of ``right_order`` + ``right_payload`` and ``dt_us`` (right minus left
    time in microseconds), plus the bucket column ``_b`` that callers may use
    to keep the partitioning for a further grouping.
    """
    by, left_key, right_order = list(by), list(left_key), list(right_order)
    tol = F.lit(int(tolerance_us))
    lt = left.filter(F.col(ts).isNotNull()).select(
        *by, *left_key, *left_carry, F.unix_micros(ts).alias("_lt"))
    lt = lt.withColumn("_b", F.floor(F.col("_lt") / tol).cast("long"))

    fields = list(dict.fromkeys([*right_order, *right_payload]))
    body = F.struct(*[F.col(c) for c in fields])
    order = F.struct(*[F.col(c) for c in right_order])
    rt = (right.filter(F.col(ts).isNotNull())
          .withColumn("_rt", F.unix_micros(ts))
          .groupBy(*by, right_group, "_rt")
          .agg(F.min_by(body, order).alias("_first"), F.max_by(body, order).alias("_last")))
    rt = rt.withColumn("_rb", F.explode(F.sequence(
        F.floor(F.col("_rt") / tol).cast("long") - 1, F.floor(F.col("_rt") / tol).cast("long") + 1)))
    rt = rt.select(*[F.col(c).alias(f"_r_{c}") for c in by], right_group, "_rt", "_rb",
                   "_first", "_last")

    cond = [lt[c] == rt[f"_r_{c}"] for c in by] + [lt["_b"] == rt["_rb"]]
    pairs = (lt.join(rt, cond, "inner")
             .withColumn("dt_us", F.col("_rt") - F.col("_lt"))
             .filter(F.abs(F.col("dt_us")) <= tol)
             .withColumn("_pick", F.when(F.col("dt_us") <= 0, F.col("_last")).otherwise(F.col("_first"))))
    best = F.min_by(F.struct(F.col("_pick").alias("match"), F.col("dt_us").alias("dt_us")),
                    F.struct(F.abs(F.col("dt_us")), F.col("dt_us") > 0))
    carry = [F.first(c).alias(c) for c in left_carry]
    out = (pairs.groupBy(*by, "_b", *left_key, right_group)
           .agg(best.alias("_best"), *carry))
    return out.select(*by, "_b", *left_key, *left_carry, right_group,
                      F.col("_best.match").alias("match"), F.col("_best.dt_us").alias("dt_us"))
