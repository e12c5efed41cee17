"""Alarm events of each camera: ON per person, OFF after ten clear evaluations.

A camera's zone evaluations are walked in (frame_seq, roi_id) order.  An
evaluation is a hit when its frame has a person in that zone or a lower one.
The alarm starts off with a full clear count (10); a hit turns it on and
resets the count; each clear evaluation while on adds one; the clear
evaluation that finds the count at 10 turns it off and emits one OFF.  So the
first evaluation of a camera emits a start-up OFF when it is clear, and after
a hit at position ``h`` an OFF is emitted at ``h + 11`` exactly when no hit
falls in ``h+1 .. h+11``.

That closed form turns the state machine into joins on positions: positions
come from a blockwise index per camera and the "no hit within" test is a
bucketed anti join, so no camera's history is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.timefmt import epoch_millis_half_even
from vigil.operators.detections import (CAMERA, frame_zone_evaluations, frames_once, mark_hits,
                                        person_filter)
from vigil.operators.sequence import dense_index, none_within, seq_block
from vigil.session import materialize

CLEAR_LIMIT = 10          # clear evaluations an alarm survives
OFF_DELAY = CLEAR_LIMIT + 1


def indexed_evaluations(frames: DataFrame, zones: DataFrame, detections: DataFrame) -> DataFrame:
    """Zone evaluations with ``hit`` and their 1-based position ``idx`` per camera.

    The result feeds several joins (hits, OFF targets, period ends), so it is
    stored once in the checkpoint folder rather than recomputed per branch.
    """
    marked = mark_hits(frame_zone_evaluations(frames, zones), person_filter(detections))
    return materialize(dense_index(marked.select("frame_seq", "roi_id", *CAMERA, "ts", "hit"), CAMERA,
                                   ["frame_seq", "roi_id"], seq_block("frame_seq"), out="idx"))


def off_events(evals: DataFrame) -> DataFrame:
    """OFF evaluations: frame_seq, roi_id, site_id, device_id, ts (plus ``idx``)."""
    hits = evals.filter("hit").select(*CAMERA, "idx")
    last_of_run = none_within(hits, CAMERA, "idx", 1, OFF_DELAY)
    targets = last_of_run.select(*CAMERA, (F.col("idx") + OFF_DELAY).alias("idx"))
    after_hit = evals.join(targets, [*CAMERA, "idx"], "inner")
    start_up = evals.filter((F.col("idx") == 1) & ~F.col("hit"))
    return after_hit.select("frame_seq", "roi_id", *CAMERA, "ts", "idx").unionByName(
        start_up.select("frame_seq", "roi_id", *CAMERA, "ts", "idx"))


def on_periods(evals: DataFrame) -> DataFrame:
    """Alarm periods: from the hit that turns the alarm on to the evaluation emitting its OFF."""
    hits = evals.filter("hit").select(*CAMERA, "idx", "frame_seq", "ts")
    block = F.floor(F.col("idx") / F.lit(1 << 16)).cast("long")
    hits = materialize(dense_index(hits, CAMERA, ["idx"], block, out="hit_no"))
    starts = none_within(hits, CAMERA, "idx", -OFF_DELAY, -1)
    ends = none_within(hits, CAMERA, "idx", 1, OFF_DELAY)
    starts = dense_index(starts, CAMERA, ["idx"], F.floor(F.col("idx") / F.lit(1 << 16)).cast("long"),
                         out="period_no")
    ends = dense_index(ends, CAMERA, ["idx"], F.floor(F.col("idx") / F.lit(1 << 16)).cast("long"),
                       out="period_no")
    offs = evals.select(*CAMERA, (F.col("idx") - OFF_DELAY).alias("end_idx"),
                        F.col("frame_seq").alias("end_frame_seq"), F.col("ts").alias("ended_at"))
    ends = (ends.select(*CAMERA, "period_no", F.col("idx").alias("end_idx"),
                        F.col("hit_no").alias("end_hit_no"))
            .join(offs, [*CAMERA, "end_idx"], "left"))
    periods = starts.join(ends, [*CAMERA, "period_no"], "inner")
    return periods.select(*CAMERA, F.col("period_no").cast("int"),
                          F.col("frame_seq").alias("start_frame_seq"), F.col("ts").alias("started_at"),
                          "end_frame_seq", "ended_at",
                          (F.col("end_hit_no") - F.col("hit_no") + 1).alias("hits"))


def on_events(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """One ON event per person of a frame with a time, numbered from 0 by (roi_id, det_id)."""
    f = frames_once(frames).filter(F.col("ts").isNotNull()).select("frame_seq", "ts")
    persons = person_filter(detections).drop("ts").join(f, "frame_seq")
    w = Window.partitionBy("frame_seq").orderBy("roi_id", "det_id")
    return persons.select(
        "frame_seq", (F.row_number().over(w) - 1).cast("int").alias("polygon_id"), "det_id",
        *CAMERA, "ts", "roi_id", "confidence", "box_x1", "box_y1", "box_x2", "box_y2")


def telemetry(on: DataFrame, off: DataFrame) -> DataFrame:
    """ON and OFF events as telemetry rows with epoch-millisecond time and a JSON payload."""
    ts_ms = epoch_millis_half_even(F.col("ts"))
    detection = F.struct("det_id", "roi_id", "confidence",
                         F.struct(F.col("box_x1").alias("x1"), F.col("box_y1").alias("y1"),
                                  F.col("box_x2").alias("x2"), F.col("box_y2").alias("y2")).alias("bbox"))
    on_rows = on.select(
        "frame_seq", F.lit(True).alias("status"), "polygon_id", "roi_id", *CAMERA, "ts",
        ts_ms.alias("ts_ms"), "det_id", "confidence",
        F.to_json(F.struct(ts_ms.alias("ts"), F.struct(
            F.lit(True).alias("status"), F.col("polygon_id").alias("polygonID"),
            detection.alias("detection")).alias("values"))).alias("payload"))
    off_rows = off.select(
        "frame_seq", F.lit(False).alias("status"), F.lit(None).cast("int").alias("polygon_id"),
        "roi_id", *CAMERA, "ts", ts_ms.alias("ts_ms"), F.lit(None).cast("long").alias("det_id"),
        F.lit(None).cast("double").alias("confidence"),
        F.to_json(F.struct(ts_ms.alias("ts"), F.struct(F.lit(False).alias("status")).alias("values")))
        .alias("payload"))
    return on_rows.unionByName(off_rows)
