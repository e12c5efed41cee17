"""Jobs over frames and detections: frame rate, capture health, roll-ups and alarm events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timefmt import (epoch_millis_half_even, epoch_seconds, exchange_text,
                                     iso_text, utc_day, utc_hour, utc_minute)
from vigil.operators import alarms
from vigil.operators.detections import CAMERA, detections_once, frames_once, person_filter
from vigil.operators.sequence import dense_index, seq_block, with_previous
from vigil.session import ensure_utc
from vigil.sources.tables import Tables

# Relative rank error of the approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, data_dir)


def _ordered_frames(frames: DataFrame) -> DataFrame:
    """Frames with a time, once each, with the previous frame's time of the same camera."""
    f = frames_once(frames).filter(F.col("ts").isNotNull()).select("frame_seq", *CAMERA, "ts")
    f = dense_index(f, CAMERA, ["frame_seq"], seq_block("frame_seq"), out="idx")
    f = with_previous(f, CAMERA, "idx", ["ts"])
    return f.withColumn("gap_s", (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6))


def frame_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instantaneous frames per second at every frame, from the gap to the camera's previous frame."""
    f = _ordered_frames(_tables(spark, data_dir).frames)
    fps = F.when(F.col("gap_s").isNull() | (F.col("gap_s") == 0), F.lit(0)).otherwise(
        (F.lit(1.0) / F.col("gap_s")).cast("int"))
    return f.select("frame_seq", *CAMERA, "ts", fps.alias("fps"))


def frame_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the time between consecutive frames per camera."""
    gaps = _ordered_frames(_tables(spark, data_dir).frames).filter(F.col("gap_s").isNotNull())
    q = F.percentile_approx("gap_s", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = gaps.groupBy(*CAMERA).agg(F.count("*").alias("gaps"), F.min("gap_s").alias("min_s"),
                                    F.max("gap_s").alias("max_s"), q.alias("q"))
    return out.select(*CAMERA, "gaps", "min_s", "max_s", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def camera_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera and UTC hour: frames, replayed copies, late frames and frames without pixels."""
    frames = _tables(spark, data_dir).frames
    copies = (frames.groupBy("frame_seq")
              .agg(F.first("site_id").alias("site_id"), F.first("device_id").alias("device_id"),
                   F.first("ts").alias("ts"), F.count("*").alias("copies"),
                   F.max(F.col("pixels").isNull().cast("int")).alias("no_pixels")))
    late = (_ordered_frames(frames)
            .select("frame_seq", (F.col("ts") < F.col("prev_ts")).alias("late")))
    per_frame = copies.join(late, "frame_seq", "left")
    return (per_frame.groupBy(*CAMERA, utc_hour(F.col("ts")).alias("hour"))
            .agg(F.count("*").alias("frames"), F.sum(F.col("copies") - 1).alias("replays"),
                 F.count(F.when(F.col("late"), 1)).alias("late"),
                 F.sum("no_pixels").cast("long").alias("no_pixels")))


def frame_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per frame with its persons, an any-person flag and an ISO time."""
    t = _tables(spark, data_dir)
    f = frames_once(t.frames).filter(F.col("ts").isNotNull()).select("frame_seq", *CAMERA, "ts")
    item = F.struct("det_id", "roi_id", "confidence", "box_x1", "box_y1", "box_x2", "box_y2")
    per_frame = (person_filter(t.detections)
                 .groupBy("frame_seq")
                 .agg(F.array_sort(F.collect_list(F.struct("roi_id", "det_id", item.alias("p"))))
                      .alias("_sorted")))
    rolled = f.join(per_frame, "frame_seq", "left")
    persons = F.coalesce(F.transform("_sorted", lambda s: s["p"]),
                         F.array().cast("array<struct<det_id:bigint,roi_id:int,confidence:double,"
                                        "box_x1:int,box_y1:int,box_x2:int,box_y2:int>>"))
    return rolled.select("frame_seq", *CAMERA, "ts", iso_text(F.col("ts")).alias("ts_iso"),
                         (F.size(persons) > 0).alias("any_person"), persons.alias("persons"))


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera zone and UTC minute: person rows, frames with people, most people in one frame."""
    persons = person_filter(_tables(spark, data_dir).detections).filter(F.col("ts").isNotNull())
    per_frame = (persons.groupBy(*CAMERA, "roi_id", utc_minute(F.col("ts")).alias("minute"), "frame_seq")
                 .agg(F.count("*").alias("n")))
    return (per_frame.groupBy(*CAMERA, "roi_id", "minute")
            .agg(F.sum("n").alias("person_rows"), F.count("*").alias("frames_with_person"),
                 F.max("n").cast("int").alias("max_persons")))


def time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection's time as epoch seconds, epoch milliseconds and exchange text."""
    d = detections_once(_tables(spark, data_dir).detections).filter(F.col("ts").isNotNull())
    return d.select("det_id", "ts", epoch_seconds(F.col("ts")).alias("epoch_s"),
                    epoch_millis_half_even(F.col("ts")).alias("epoch_ms"),
                    exchange_text(F.col("ts")).alias("ts_text"))


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of person confidence per camera and UTC day."""
    p = (person_filter(_tables(spark, data_dir).detections)
         .filter(F.col("ts").isNotNull() & F.col("confidence").isNotNull() & ~F.isnan("confidence")))
    q = F.percentile_approx("confidence", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = p.groupBy(*CAMERA, utc_day(F.col("ts")).alias("day")).agg(F.count("*").alias("n"), q.alias("q"))
    return out.select(*CAMERA, "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def _evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return alarms.indexed_evaluations(t.frames, t.zones, t.detections)


def alarm_on_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ON event per person detection, numbered within its frame."""
    t = _tables(spark, data_dir)
    return alarms.on_events(t.frames, t.detections)


def alarm_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """OFF events: the eleventh clear evaluation after a person, and a clear start-up."""
    return alarms.off_events(_evaluations(spark, data_dir)).drop("idx")


def alarm_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """ON and OFF events with epoch-millisecond times and a JSON payload."""
    t = _tables(spark, data_dir)
    on = alarms.on_events(t.frames, t.detections)
    off = alarms.off_events(alarms.indexed_evaluations(t.frames, t.zones, t.detections))
    return alarms.telemetry(on, off)


def alarm_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """ON and OFF events and frames with people per camera and UTC day."""
    ev = alarm_telemetry(spark, data_dir)
    return (ev.groupBy(*CAMERA, utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.when(F.col("status"), 1)).alias("on_events"),
                 F.count(F.when(~F.col("status"), 1)).alias("off_events"),
                 F.count_distinct(F.when(F.col("status"), F.col("frame_seq"))).alias("frames_with_person")))


def alarm_on_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera's alarm periods from the turning-on hit to the OFF evaluation."""
    return alarms.on_periods(_evaluations(spark, data_dir))
