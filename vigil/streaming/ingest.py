"""File ingestion as Structured Streaming jobs with exactly-once results.

Each micro-batch drops keys it has already stored before appending, so a
batch replayed after a failure, or a row redelivered in a later file, is
written once.  Accepted rows go to a table partitioned by site, camera and
UTC date; rows without a time go to a quarantine table with a reason.  The
check reads the key and partition columns of all stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timefmt import utc_day
from vigil.session import run_folder
from vigil.sources.sinks import entries
from vigil.sources.tables import read_stream

PARTITIONS = ["site_id", "device_id", "date"]
NULL_TS = "null_ts"


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data files or partition folders (not just a success marker)."""
    return bool(entries(spark, path))


def _stored_keys(spark: SparkSession, path: str, cols: list[str]) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).select(*cols)


def idempotent_append(batch: DataFrame, key: str, accepted_path: str, quarantine_path: str) -> None:
    """Append a batch's new keys: accepted rows partitioned by camera and date, the rest quarantined."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key]).withColumn("date", utc_day(F.col("ts")))
    good = rows.filter(F.col("ts").isNotNull())
    bad = rows.filter(F.col("ts").isNull()).withColumn("reason", F.lit(NULL_TS))
    stored = _stored_keys(spark, accepted_path, [*PARTITIONS, key])
    if stored is not None:
        good = good.join(stored, [*PARTITIONS, key], "left_anti")
    stored_bad = _stored_keys(spark, quarantine_path, [key])
    if stored_bad is not None:
        bad = bad.join(stored_bad, key, "left_anti")
    good.write.mode("append").partitionBy(*PARTITIONS).parquet(accepted_path)
    bad.write.mode("append").parquet(quarantine_path)


def run_ingest(stream: DataFrame, key: str, folder: str, trigger_once: bool = True):
    """Start (and, by default, drain) an ingestion stream into ``folder``."""
    accepted, quarantine = f"{folder}/accepted", f"{folder}/quarantine"
    writer = (stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(lambda df, _id: idempotent_append(df, key, accepted, quarantine)))
    if trigger_once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def _read_back(spark: SparkSession, folder: str) -> tuple[DataFrame | None, DataFrame | None]:
    acc = spark.read.parquet(f"{folder}/accepted") if _exists(spark, f"{folder}/accepted") else None
    bad = spark.read.parquet(f"{folder}/quarantine") if _exists(spark, f"{folder}/quarantine") else None
    return acc, bad


DETECTION_COLUMNS = ["det_id", "frame_seq", "site_id", "device_id", "ts", "date", "roi_id", "class_id",
                     "label_type", "confidence", "keypoints", "box_x1", "box_y1", "box_x2", "box_y2", "reason"]
FRAME_COLUMNS = ["frame_seq", "site_id", "device_id", "ts", "date", "width", "height", "has_pixels", "reason"]


def ingested(spark: SparkSession, folder: str, columns: list[str], derived: dict | None = None) -> DataFrame:
    """The stored rows of an ingestion folder, accepted and quarantined, in the report's columns."""
    acc, bad = _read_back(spark, folder)
    parts = []
    if acc is not None:
        parts.append(acc.withColumn("reason", F.lit(None).cast("string")))
    if bad is not None:
        parts.append(bad)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    for name, expr in (derived or {}).items():
        out = out.withColumn(name, expr)
    return out.select(*columns)


def detection_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the detection files as a stream and report every stored or quarantined detection."""
    folder = run_folder(spark, "detection_ingest")
    run_ingest(read_stream(spark, data_dir, "detections"), "det_id", folder)
    return ingested(spark, folder, DETECTION_COLUMNS)


def frame_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the frame files as a stream and report every stored or quarantined frame."""
    folder = run_folder(spark, "frame_ingest")
    run_ingest(read_stream(spark, data_dir, "frames"), "frame_seq", folder)
    return ingested(spark, folder, FRAME_COLUMNS, {"has_pixels": F.col("pixels").isNotNull()})
