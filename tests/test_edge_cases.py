"""Hand-worked edge cases on small inputs built in the test (all rows here are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F
from vigil.operators import alarms, federated, messages
from vigil.operators.asof import nearest_asof

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def ms(n: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=n)


def _asof(spark, left_ms, right):
    left = spark.createDataFrame([("s", i, ms(t)) for i, t in enumerate(left_ms)], "site_id string, k int, ts timestamp")
    r = spark.createDataFrame([("s", "cam2", i, ms(t), tag) for i, (t, tag) in enumerate(right)],
                              "site_id string, device_id string, seq int, ts timestamp, tag string")
    out = nearest_asof(left, r, by=["site_id"], left_key=["k"], right_group="device_id",
                       right_order=["seq"], right_payload=["tag"])
    return {row.k: row.match.tag for row in out.collect()}


def test_asof_equal_distance_takes_earlier(spark):
    assert _asof(spark, [1000], [(800, "a"), (1200, "b")]) == {0: "a"}


def test_asof_limit_is_inclusive_and_rows_are_reused(spark):
    assert _asof(spark, [2000, 3000], [(2500, "a"), (3501, "b")]) == {0: "a", 1: "a"}


def test_asof_equal_times_take_last_before_and_first_after(spark):
    got = _asof(spark, [4000, 5000], [(4000, "e"), (4000, "f"), (5100, "g"), (5100, "h")])
    assert got == {0: "f", 1: "g"}


def test_asof_outside_tolerance_has_no_match(spark):
    assert _asof(spark, [7000], [(7501, "a")]) == {}


def _debounce(spark, hits):
    rows = [("s", "cam1", i + 1, 1, T0, h, i + 1) for i, h in enumerate(hits)]
    ev = spark.createDataFrame(rows, "site_id string, device_id string, frame_seq long, roi_id int, "
                                     "ts timestamp, hit boolean, idx long")
    return sorted(r.frame_seq for r in alarms.off_events(ev).collect())


def test_debounce_off_at_eleventh_clear(spark):
    hits = [True] + [False] * 10 + [True] + [False] * 12
    # One OFF only: the first run has 10 clears; the second turns off at its 11th clear (position 23).
    assert _debounce(spark, hits) == [23]


def test_debounce_start_up_off(spark):
    assert _debounce(spark, [False, False, True]) == [1]


def test_stale_filter_keeps_strictly_newer(spark):
    df = spark.createDataFrame([(i + 1, "r", "a", float(t)) for i, t in enumerate([5, 5, 3, 7, 6])],
                               "msg_seq long, receiver string, sender_id string, sent_ts double")
    kept = sorted(r.msg_seq for r in messages.stale_filter(df).filter("kept").collect())
    assert kept == [1, 4]


def test_federated_average_first_model_fixes_tensors(spark):
    def rows(update, arrival, tensors):
        out = []
        for name, is_float, vals in tensors:
            out.append((update, update, 0, float(update), ms(arrival), name, is_float, [len(vals)] if is_float else [],
                        0, [float(v) for v in vals] if is_float else None, None if is_float else [int(v) for v in vals]))
        return out
    data = (rows(1, 1, [("w", True, [1, 2]), ("b", True, [1]), ("n", False, [10])])
            + rows(2, 2, [("w", True, [3, 6]), ("n", False, [20]), ("x", True, [9])])
            + rows(3, 3, [("w", True, [5, 1]), ("b", True, [3]), ("n", False, [30])]))
    w = spark.createDataFrame(data, "update_id long, sender_node long, receiver_node long, ts double, "
                                    "arrival_ts timestamp, tensor string, is_float boolean, shape array<int>, "
                                    "chunk int, values array<float>, int_values array<bigint>")
    w = w.withColumn("shape", F.when(F.col("is_float"), F.col("shape")).otherwise(F.array().cast("array<int>")))
    w = w.withColumn("receiver_node", F.lit(9).cast("long"))
    kept = federated.latest_per_sender(federated.valid_updates(w), ["receiver_node"])
    got = {r.tensor: (r["values"], r.int_values) for r in federated.average(kept, w, ["receiver_node"]).collect()}
    assert got == {"w": ([3.0, 3.0], None), "b": ([2.0], None), "n": (None, [10])}


def test_param_mean_and_vote(spark):
    df = spark.createDataFrame([("r", "n1", 1, {"a": "10", "b": "4"}), ("r", "n2", 2, {"a": "20"})],
                               "receiver string, sender_id string, msg_seq long, params map<string,string>")
    means = {r.param: r.value for r in messages.mean_params(df, ["receiver"]).collect()}
    assert means == {"a": 15.0, "b": 2.0}
    votes = spark.createDataFrame([("r", f"n{i}", i, {"p": v}) for i, v in enumerate(["4", "2", "2", "4"])],
                                  "receiver string, sender_id string, msg_seq long, params map<string,string>")
    assert messages.vote_params(votes, ["receiver"]).first().value == "4"


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_zone_carry_forward_matches_range_join(spark, folder, request):
    from vigil.operators.detections import CAMERA, evaluate_zones, frames_once
    from vigil.sources.tables import read_table
    sf01 = request.getfixturevalue(folder)
    f = frames_once(read_table(spark, sf01, "frames")).filter("ts IS NOT NULL").select(
        "frame_seq", *CAMERA, "ts", "width", "height")
    zones = read_table(spark, sf01, "zones")
    a = sorted(tuple(r) for r in evaluate_zones(f, zones, many_uploads=False).collect())
    b = sorted(tuple(r) for r in evaluate_zones(f, zones, many_uploads=True).collect())
    assert a == b and len(a) > 0
