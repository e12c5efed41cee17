"""Continuous alarm events per camera.

Frames and detections arrive as two streams.  New rows touch their camera from their first frame on: only from there
may its alarm run differently.  The alarm looks back a fixed number of zone evaluations, so these, and all
that follow, are enough to go on from that frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import alarms
from vigil.operators.detections import CAMERA, frame_zone_evaluations
from vigil.session import ensure_utc, materialize, run_folder
from vigil.sources.tables import read_stream, read_table
from vigil.streaming.revisions import Input, Results, by_hash, run_revised

FRAME_COLUMNS = ["frame_seq", *CAMERA, "ts", "width", "height"]
EVENT_COLUMNS = ["frame_seq", "status", "polygon_id", "roi_id", *CAMERA, "ts", "ts_ms"]


def touched_cameras(frames: DataFrame, detections: DataFrame, every_frame: DataFrame, zones: DataFrame) -> DataFrame:
    """Cameras of the new rows: ``since``, their first frame, and ``start``, where the evaluations it looks back to begin."""
    touched = (frames.select(*CAMERA, "frame_seq").union(detections.select(*CAMERA, "frame_seq"))
               .groupBy(*CAMERA).agg(F.min("frame_seq").alias("since")))
    earlier = every_frame.join(touched, CAMERA).where("frame_seq < since").select(*FRAME_COLUMNS)
    latest = Window.partitionBy(*CAMERA).orderBy(F.desc("frame_seq"), F.desc("roi_id"))
    before = (frame_zone_evaluations(earlier, zones).withColumn("_n", F.row_number().over(latest))
              .where(F.col("_n") <= alarms.OFF_DELAY).groupBy(*CAMERA).agg(F.min("frame_seq").alias("start")))
    return touched.join(before, CAMERA, "left").select(*CAMERA, "since", F.coalesce("start", "since").alias("start"))


def alarm_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read frames and detections as streams; return all alarm events.

    Given the ``folder`` of an earlier run, it goes on from that run's checkpoint.
    """
    ensure_utc(spark)
    results = Results(folder or run_folder(spark, "alarm_stream"), tuple(CAMERA), "frame_seq")
    zones = read_table(spark, data_dir, "zones")

    def compute(new, stored):
        touched = materialize(touched_cameras(new.frames, new.detections, stored.frames, zones))
        frames, detections = (t.join(touched, CAMERA).where("frame_seq >= start").drop("start", "since")
                              for t in (stored.frames, stored.detections))
        events = alarms.telemetry(alarms.on_events(frames, detections),
                                  alarms.off_events(alarms.indexed_evaluations(frames, zones, detections)))
        return touched, events.join(touched, CAMERA).where("frame_seq >= since").select(*EVENT_COLUMNS)

    run_revised({"frames": Input(read_stream(spark, data_dir, "frames").select(*FRAME_COLUMNS), ("frame_seq",), by_hash(*CAMERA)),
                 "detections": Input(read_stream(spark, data_dir, "detections"), ("det_id",), by_hash(*CAMERA))}, results, compute)
    return results.current(spark).select(*EVENT_COLUMNS)
