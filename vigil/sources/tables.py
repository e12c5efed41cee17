"""Declared schemas of the input tables and readers for batch and stream use.

Every table is read with its schema declared, never inferred, so a job sees
the same types whatever files arrive and Parquet can prune columns and push
filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                           T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


KEYPOINTS = T.ArrayType(T.ArrayType(_D))

FRAMES = _schema(
    ("frame_seq", _L), ("site_id", _S), ("device_id", _S), ("ts", _TS),
    ("width", _I), ("height", _I), ("pixels", T.BinaryType()))

DETECTIONS = _schema(
    ("det_id", _L), ("frame_seq", _L), ("site_id", _S), ("device_id", _S), ("ts", _TS),
    ("roi_id", _I), ("class_id", _I), ("label_type", _S), ("confidence", _D),
    ("keypoints", KEYPOINTS), ("box_x1", _I), ("box_y1", _I), ("box_x2", _I), ("box_y2", _I))

ZONES = _schema(
    ("upload_id", _L), ("site_id", _S), ("device_id", _S), ("roi_id", _I),
    ("x1", _I), ("x2", _I), ("y1", _I), ("y2", _I), ("uploaded_at", _TS))

RULE_CONDITIONS = _schema(
    ("label_type", _S), ("confidence_min", _D),
    ("roi_rule", _schema(("x1", _D), ("x2", _D), ("y1", _D), ("y2", _D))),
    ("pose_rule", _schema(("ponto_a", _I), ("ponto_b", _I), ("max_dist", _D))))

SAFETY_RULES = _schema(
    ("rule_id", _I), ("scope", _S), ("nome", _S), ("label", _S), ("prioridade", _I),
    ("condicoes", RULE_CONDITIONS), ("device_flags", T.MapType(_S, _I)))

COMMANDS = _schema(
    ("cmd_seq", _L), ("site_id", _S), ("device_id", _S), ("arrival_ts", _TS), ("command", _S),
    ("config", _schema(("save_interval", _D), ("max_saves", _I))))

MESSAGES = _schema(
    ("msg_seq", _L), ("receiver", _S), ("arrival_ts", _TS), ("topic", _S), ("payload", _S))

WEIGHT_UPDATES = _schema(
    ("update_id", _L), ("sender_node", _L), ("receiver_node", _L), ("ts", _D),
    ("arrival_ts", _TS), ("tensor", _S), ("is_float", _B), ("shape", T.ArrayType(_I)),
    ("chunk", _I), ("values", T.ArrayType(T.FloatType())), ("int_values", T.ArrayType(_L)))

ANNOUNCEMENTS = _schema(
    ("ann_seq", _L), ("receiver_node", _L), ("receiver_ip", _S), ("arrival_ts", _TS),
    ("source_ip", _S), ("text", _S))

TOPOLOGY = _schema(
    ("node_id", _L), ("site_id", _S), ("device_id", _S), ("ip", _S), ("port", _I),
    ("mode", _S), ("central_id", _L), ("min_peers", _I),
    ("aggregation_topology", T.ArrayType(_L)), ("pipeline_topology", T.ArrayType(_L)))

FEATURES = [f"f{i:02d}" for i in range(1, 14)]

TRAINING = _schema(("sample_id", _L), ("node_id", _L), *[(f, _D) for f in FEATURES], ("label", _I))

ANNOTATIONS = _schema(
    ("ann_id", _L), ("node_id", _L), ("image_id", _S), ("class_id", _I),
    ("cx", _D), ("cy", _D), ("w", _D), ("h", _D))

PREDICTIONS = _schema(
    ("pred_id", _L), ("model_id", _L), ("node_id", _L), ("round", _I), ("image_id", _S),
    ("class_id", _I), ("cx", _D), ("cy", _D), ("w", _D), ("h", _D), ("score", _D))

SCHEMAS: dict[str, T.StructType] = {
    "frames": FRAMES, "detections": DETECTIONS, "zones": ZONES, "safety_rules": SAFETY_RULES,
    "commands": COMMANDS, "messages": MESSAGES, "weight_updates": WEIGHT_UPDATES,
    "announcements": ANNOUNCEMENTS, "topology": TOPOLOGY, "training": TRAINING,
    "annotations": ANNOTATIONS, "predictions": PREDICTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one table's files with its declared schema.

    A table is a folder of Parquet files, or a single file; a single file is
    streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).frames``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
