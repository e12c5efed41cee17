"""Helpers shared by the operators: table reading, stored intermediates, Arrow batches in slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import run_folder

# Characters of text that a Python worker turns into objects at a time.
SLICE_CHARS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet dataset of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and go on from the copy.

    The copy starts a new plan.  A checkpoint would carry over all that the optimizer had derived about
    the old one, which in loops takes longer and longer to plan.  Without a shared folder the plan is left
    as it is: same rows, more work.
    """
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return df
    path = run_folder(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def empty_text(col: str = "text"):
    """The text, with null as empty."""
    return F.coalesce(F.col(col), F.lit(""))


def tokenizer_dir(path: str | None = None) -> str:
    """Folder of the public tokenizer files: the argument, else TOKENIZER_DIR."""
    found = path or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the tokenizer folder, by argument or in TOKENIZER_DIR")
    return found


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about SLICE_CHARS bytes of text, one row at least.

    Long documents then never meet in memory as Python objects with many others.
    """
    for batch in batches:
        sizes = batch.column(text).fill_null("")
        ends = pa.compute.cumulative_sum(pa.compute.cast(pa.compute.binary_length(sizes), pa.int64())).to_numpy()
        start, base = 0, 0
        while start < batch.num_rows:
            stop = int(ends.searchsorted(base + SLICE_CHARS, side="right"))
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            base, start = int(ends[stop - 1]), stop


def by_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
             text: str = "text") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that runs ``work`` on one slice after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            out = work(part)
            if out is not None and out.num_rows:
                yield out
    return run
