"""Small dimension tables: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row ceiling under which a dimension is shipped to every executor.  Zone
# sets, rosters and rule tables are a few rows per camera or site; above the
# ceiling the join falls back to a shuffle join planned by adaptive execution.
BROADCAST_ROWS = 2_000_000
# Size ceiling (bytes, as estimated by the optimizer from file statistics).
BROADCAST_BYTES = 64 << 20


def bounded_rows(df: DataFrame, limit: int) -> int:
    """Row count of ``df`` capped at ``limit + 1`` (reads at most that many rows)."""
    return df.limit(limit + 1).count()


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (no job runs), or None when unavailable."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS,
                      max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is provably small, else ``df`` unchanged.

    The optimizer's estimate is an upper bound for scans, filters and
    aggregates of files, so a small estimate settles it without running a job;
    otherwise a row count capped at ``max_rows + 1`` decides.
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    if bounded_rows(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df
