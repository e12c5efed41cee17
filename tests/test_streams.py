"""Streaming jobs give the batch jobs' rows after all input is processed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import _rows
from vigil.plans import evaluation, frames, labelling, messages
from vigil.streaming import alarms, ingest, scores
from vigil.streaming import labelling as labelling_streams
from vigil.streaming import messages as message_streams


def _same(a, b):
    b = b.select(*a.columns)
    idx = list(range(len(a.columns)))
    return _rows([tuple(r) for r in a.collect()], idx) == _rows([tuple(r) for r in b.collect()], idx)


def test_stale_filter_stream_equals_batch(spark, sf001_dir):
    batch = messages.stale_update_filter(spark, sf001_dir).filter("kept").drop("kept")
    assert _same(message_streams.stale_filter_stream(spark, sf001_dir), batch)


@pytest.mark.parametrize("stream, batch, tables", [
    (alarms.alarm_stream, frames.alarm_telemetry, {"frames": "frame_seq", "detections": "det_id"}),
    (labelling_streams.labelling_stream, labelling.detection_labelling, {"frames": "frame_seq", "detections": "det_id"}),
    (labelling_streams.fusion_stream, labelling.site_status_fusion, {"frames": "frame_seq", "detections": "det_id"}),
    (scores.best_score_stream, evaluation.best_so_far_gate, {"predictions": "pred_id"})])
def test_late_rows_and_restarts_leave_no_trace(spark, sf001_dir, scratch_dir, stream, batch, tables):
    """Rows of all times arrive in each of three runs, and the last run also repeats rows of the first."""
    data = f"{scratch_dir}/data"
    for name in {"zones", "safety_rules", "topology", "annotations"} - set(tables):
        spark.read.parquet(f"{sf001_dir}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    for part in range(3):
        for name, number in tables.items():
            rows = spark.read.parquet(f"{sf001_dir}/{name}.parquet")
            place = F.pmod(F.xxhash64(F.expr(number)), F.lit(3))
            rows.where((place == part) | ((place == 0) & (part == 2))).write.mode("append").parquet(f"{data}/{name}.parquet")
        found = stream(spark, data, f"{scratch_dir}/stream")
    assert _same(found, batch(spark, sf001_dir))
    for name, number in tables.items():  # each row is stored once; the chunks of an update have no single number
        stored = spark.read.parquet(f"{scratch_dir}/stream/inputs/{name}").selectExpr("count(*) AS n", f"count(distinct {number}) AS keys").first()
        assert stored["n"] == stored["keys"] or name == "weight_updates"


def test_detection_ingest_stores_each_detection_once(spark, sf001_dir):
    out = ingest.detection_ingest(spark, sf001_dir)
    assert out.count() == out.select("det_id").distinct().count()
    assert out.filter("ts IS NULL").filter("reason = 'null_ts'").count() == out.filter("ts IS NULL").count()


def test_message_log_goes_on_after_a_stop(spark, odd_dir, scratch_dir):
    from vigil.plans.messages import message_decode
    from vigil.streaming.messages import message_log_stream

    log = spark.read.parquet(f"{odd_dir}/messages.parquet")
    data, folder = f"{scratch_dir}/data", f"{scratch_dir}/stream"
    for part in ("msg_seq % 2 = 0", "msg_seq % 2 = 1"):
        log.where(part).write.mode("append").parquet(f"{data}/messages.parquet")
        found = message_log_stream(spark, data, folder)
        assert found.count() == found.select("msg_seq").distinct().count()
    assert sorted(map(str, found.collect())) == sorted(map(str, message_decode(spark, odd_dir).collect()))
    assert spark.read.parquet(f"{folder}/quarantine").where("reason is null").isEmpty()
