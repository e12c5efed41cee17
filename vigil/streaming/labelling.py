"""Continuous labelling and site fusion over streams of frames and detections.

Labelling touches single frames: a person that arrives late also takes back the sentinels of its frame.  Fusion
touches the hours of a site that new rows lie in or are near to.  Both use the operators of the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.asof import DEFAULT_TOLERANCE_US
from vigil.operators.fusion import ROW_KEY, fuse_sites, site_rosters
from vigil.operators.labelling import LABELLED_COLUMNS, RAW_COLUMNS, label_detections, labelling_input
from vigil.operators.rules import load_rules
from vigil.session import ensure_utc, materialize, run_folder
from vigil.sources.tables import read_stream, read_table
from vigil.streaming.alarms import FRAME_COLUMNS
from vigil.streaming.revisions import Input, Results, by_hash, run_revised

# Frames whose rows share a folder, by their place in the order of arrival.
FRAMES_TOGETHER = 1 << 20
HOUR_US = 3_600_000_000


def _inputs(spark: SparkSession, data_dir: str, part) -> dict[str, Input]:
    return {"frames": Input(read_stream(spark, data_dir, "frames").select(*FRAME_COLUMNS), ("frame_seq",), part),
            "detections": Input(read_stream(spark, data_dir, "detections"), ("det_id",), part)}


def labelling_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read frames and detections as streams through the labeller; return the label table.

    The stored results hold the raw columns beside the flags.  Given the ``folder`` of an earlier run, it goes on
    from that run's checkpoint.
    """
    ensure_utc(spark)
    results = Results(folder or run_folder(spark, "labelling_stream"), ("frame_seq",))
    zones, rules = read_table(spark, data_dir, "zones"), load_rules(read_table(spark, data_dir, "safety_rules"))

    def compute(new, stored):
        touched = materialize(new.frames.select("frame_seq").union(new.detections.select("frame_seq")).distinct())
        frames, detections = (t.join(touched, "frame_seq", "left_semi") for t in (stored.frames, stored.detections))
        return touched, labelling_input(frames, zones, detections).select(*RAW_COLUMNS, rules.flags().alias("flags"))

    run_revised(_inputs(spark, data_dir, F.floor(F.col("frame_seq") / FRAMES_TOGETHER).cast("int")), results, compute)
    return results.current(spark).select(*LABELLED_COLUMNS)


def _hours(rows: DataFrame) -> DataFrame:
    """``rows`` once for each hour that they lie in or are within the tolerance of."""
    near = F.array_distinct(F.array(*[F.floor((F.unix_micros("ts") + d) / HOUR_US).cast("long")
                                      for d in (-DEFAULT_TOLERANCE_US, 0, DEFAULT_TOLERANCE_US)]))
    return rows.where(F.col("ts").isNotNull()).withColumn("hour", F.explode(near))


def fusion_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read frames and detections as streams; return each site's status at every moment of its anchor camera.

    A moment appears once all cameras of its site have a row near it.  Given the ``folder`` of an earlier run, it
    goes on from that run's checkpoint.
    """
    ensure_utc(spark)
    results = Results(folder or run_folder(spark, "fusion_stream"), ("site_id", "hour"))
    zones, rules = read_table(spark, data_dir, "zones"), load_rules(read_table(spark, data_dir, "safety_rules"))
    rosters = site_rosters(read_table(spark, data_dir, "topology"))
    columns = ["site_id", "frame_seq", "ts"]

    def compute(new, stored):
        late = new.detections.select("frame_seq").distinct()
        moments = (new.frames.select(*columns).union(new.detections.select(*columns))
                   .union(stored.frames.join(late, "frame_seq", "left_semi").select(*columns)))
        touched = materialize(_hours(moments).select("site_id", "hour").distinct())
        every = stored.frames.select(*columns).union(stored.detections.select(*columns))
        wanted = _hours(every).join(touched, ["site_id", "hour"], "left_semi").select("frame_seq").distinct()
        frames, detections = (t.join(wanted, "frame_seq", "left_semi") for t in (stored.frames, stored.detections))
        fused = fuse_sites(label_detections(frames, zones, detections, rules), rosters, rules)
        hour = F.floor(F.unix_micros("ts") / HOUR_US).cast("long")
        return touched, fused.withColumn("hour", hour).join(touched, ["site_id", "hour"], "left_semi")

    run_revised(_inputs(spark, data_dir, by_hash("site_id")), results, compute)
    return results.current(spark).select("site_id", *ROW_KEY, "ts", "flags", "global_status")
