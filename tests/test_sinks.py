"""Stored results: repeated runs, cameras of several sites, versions; number text of messages."""

from __future__ import annotations

import datetime as dt

from vigil.operators.messages import decode_messages
from vigil.sources.sinks import SINKS, entries, read_stored, write

DAY = dt.datetime(2026, 5, 4, 12)
LABELLED = "site_id string, device_id string, frame_seq long, zone int, det_id long, ts timestamp"


def test_a_repeated_run_adds_only_new_rows(spark, scratch_dir):
    sink = SINKS["detection_labelling"]
    rows = [("site-a", "cam1", 1, 1, 10, DAY), ("site-b", "cam1", 2, 1, None, DAY), ("site-b", "cam1", 3, 1, None, DAY)]
    write(spark.createDataFrame(rows[:2], LABELLED), sink, scratch_dir)
    path = write(spark.createDataFrame(rows, LABELLED), sink, scratch_dir)
    write(spark.createDataFrame(rows, LABELLED), sink, scratch_dir)
    found = read_stored(spark, sink, scratch_dir).select("site_id", "device_id", "frame_seq", "zone", "det_id", "ts")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == rows
    assert sorted(entries(spark, path)) == ["site_id=site-a", "site_id=site-b"]


def test_a_renewed_table_shows_its_latest_version(spark, scratch_dir):
    sink, schema = SINKS["zone_upload_merge"], "site_id string, device_id string, roi_id int"
    write(spark.createDataFrame([("site-a", "cam1", 1), ("site-a", "cam1", 2)], schema), sink, scratch_dir)
    write(spark.createDataFrame([("site-a", "cam1", 1)], schema), sink, scratch_dir)
    assert [tuple(r) for r in read_stored(spark, sink, scratch_dir).collect()] == [("site-a", "cam1", 1)]
    write(spark.createDataFrame([], schema), sink, scratch_dir)
    assert read_stored(spark, sink, scratch_dir).isEmpty()


def test_parameters_keep_the_text_of_their_numbers(spark):
    # Made-up payloads.
    payloads = ['{"id": "10.0.0.1", "ts": 5.5, "trained_params": {"a": 0.10, "b": 1e-3, "c": 100000000.0, "d": "x: 5, \\"y\\": 6", "e": -7, "f": null}}',
                '{"id": "10.0.0.1", "ts": 5.5, "trained_params": {"a": 0.1']
    log = spark.createDataFrame([(i, "10_0_0_2", DAY, "10_0_0_1/agg", p) for i, p in enumerate(payloads)],
                                "msg_seq long, receiver string, arrival_ts timestamp, topic string, payload string")
    good, cut = decode_messages(log).orderBy("msg_seq").collect()
    assert good["params"] == {"a": "0.10", "b": "1e-3", "c": "100000000.0", "d": 'x: 5, "y": 6', "e": "-7", "f": None}
    assert good["sent_ts"] == 5.5 and cut["params"] is None and cut["reason"] == "bad_json"
