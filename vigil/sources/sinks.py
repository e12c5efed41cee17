"""Table writers for job results.

Results are appended to Parquet tables partitioned by the columns readers
filter on (site, camera, UTC date, round).  Before writing, rows are
range-partitioned on the partition columns plus time, so each task writes a
contiguous slice: few files per table partition, and a busy site's partition
is spread over several tasks instead of one.  Rows are sorted by time within
each file.

Runs can be repeated.  Rows whose key is stored already are not appended again.
Tables that each run renews as a whole keep every run as a version of its own;
``read_stored`` returns the latest.  Nothing stored is overwritten or removed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timefmt import utc_day


@dataclass(frozen=True)
class Sink:
    """Where and how a job's rows are stored."""

    table: str
    partitions: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    add_date_from: str | None = None  # derive a UTC ``date`` partition column from this timestamp
    key: tuple[str, ...] = ()  # columns that tell rows apart; without them every run appends all its rows
    versioned: bool = False  # each run is a new version of the whole table


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files and partition folders at ``path``, without markers; empty if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []
    return [x for x in names if not x.startswith(("_", "."))]


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended: Spark then leaves a marker."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def prepare(df: DataFrame, sink: Sink) -> DataFrame:
    if sink.add_date_from and "date" not in df.columns:
        df = df.withColumn("date", utc_day(F.col(sink.add_date_from)))
    keys = [*sink.partitions, *sink.order]
    if keys:
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return df


def unstored(df: DataFrame, key: tuple[str, ...], path: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` the table at ``path`` doesn't hold; null keys equal each other."""
    stored = df.sparkSession.read.parquet(path).select(*[F.col(k).alias(f"_stored_{k}") for k in key])
    same = [df[k].eqNullSafe(stored[f"_stored_{k}"]) for k in key]
    return df.join(stored, reduce(lambda a, b: a & b, same), "left_anti")


def write(df: DataFrame, sink: Sink, root: str) -> str:
    """Write ``df`` to ``root/<table>`` following ``sink``; returns the path written to."""
    path = f"{root.rstrip('/')}/{sink.table}"
    if sink.versioned:
        path = f"{path}/version={time.time_ns()}"
    elif sink.key and entries(df.sparkSession, path):
        df = unstored(df, sink.key, path)
    writer = prepare(df, sink).write.mode("append")
    if sink.partitions and not sink.versioned:
        writer = writer.partitionBy(*sink.partitions)
    writer.parquet(path)
    return path


def read_stored(spark: SparkSession, sink: Sink, root: str) -> DataFrame:
    """The stored rows of a table; of a versioned one, those of the latest run that ended."""
    path = f"{root.rstrip('/')}/{sink.table}"
    if sink.versioned:
        path = f"{path}/{max(x for x in entries(spark, path) if finished(spark, f'{path}/{x}'))}"
    return spark.read.parquet(path)


# Table layouts of the jobs whose results are kept.  A camera is a site and a device.
CAMERA_DAY = ("site_id", "device_id", "date")
DETECTION = ("frame_seq", "zone", "det_id")
SINKS = {
    "raw_detection_rows": Sink("raw_detections", CAMERA_DAY, ("ts",), add_date_from="ts", key=DETECTION),
    "detection_labelling": Sink("labels", CAMERA_DAY, ("ts",), add_date_from="ts", key=DETECTION),
    "site_status_fusion": Sink("site_status", ("site_id", "date"), ("ts",), add_date_from="ts", key=DETECTION),
    "alarm_telemetry": Sink("alarms", CAMERA_DAY, ("ts",), add_date_from="ts",
                            key=("frame_seq", "status", "polygon_id", "roi_id")),
    "label_set_publish": Sink("outgoing_messages", ("site_id",), key=("site_id", "device_id", "session_no")),
    "param_round_aggregation": Sink("parameter_rounds", ("receiver",), ("window_no",), key=("receiver", "window_no")),
    "weight_round_aggregation": Sink("models", ("window_no",), ("receiver_node", "tensor", "chunk"),
                                     key=("receiver_node", "window_no", "tensor", "chunk")),
    "round_result_publish": Sink("outgoing_results", ("kind",), ("sent_at",), key=("kind", "sender_node", "item", "recipient_node")),
    "winner_updates": Sink("parameter_updates", key=("node_id", "winner")),
    "zone_upload_merge": Sink("current_zones", ("site_id",), versioned=True),
    "roster_build": Sink("rosters", ("receiver_node",), versioned=True),
    "model_acceptance": Sink("served_models", ("node_id",), ("round",), versioned=True),
}
