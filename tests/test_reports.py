"""Reports on persons, rules, models and rounds against brute force and worked examples."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigil.operators import federated as fed
from vigil.plans import evaluation, federated, labelling, messages, publishing
from vigil.sources import sinks
from vigil.sources.tables import Tables


def overlap(a, b):
    width, height = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    if min(width, height) <= 0 or min(a[2] - a[0], a[3] - a[1], b[2] - b[0], b[3] - b[1]) <= 0:
        return 0
    areas = sum((r[2] - r[0]) * (r[3] - r[1]) for r in (a, b))
    return width * height / (areas - width * height)


@pytest.mark.parametrize("folder", ["sf001_dir", "odd_dir"])
def test_people_positions_equal_brute_force(spark, folder, request):
    data = request.getfixturevalue(folder)
    zones = {(r.frame_seq, r.roi_id): r for r in labelling.frame_zone_evaluations(spark, data).collect()}
    frames = defaultdict(list)
    for p in labelling.person_filter(spark, data).collect():
        if zone := zones.get((p.frame_seq, p.roi_id)):
            box = (p.box_x1 + zone.x1, p.box_y1 + zone.y1, p.box_x2 + zone.x1, p.box_y2 + zone.y1)
            unsure = p.confidence is None or math.isnan(p.confidence)
            frames[p.frame_seq].append(((unsure, 0 if unsure else -p.confidence, p.det_id), p.roi_id, box))
    expected = set()
    for persons in frames.values():
        kept = []
        for order, zone, box in sorted(persons):
            if not any(z != zone and overlap(b, box) >= 0.5 for _, z, b in kept):
                kept.append((order, zone, box))
        expected |= {(order[2], *box) for order, _, box in kept}
    found = labelling.people_positions(spark, data).collect()
    assert len(found) == len(expected) and {(r.det_id, r.x1, r.y1, r.x2, r.y2) for r in found} == expected


def test_class_confusion_equals_brute_force(spark, sf001_dir):
    t, expected = Tables(spark, sf001_dir), Counter()

    def corners(r):
        return r.cx - r.w / 2, r.cy - r.h / 2, r.cx + r.w / 2, r.cy + r.h / 2

    truth, models, shown = t.annotations.collect(), {}, defaultdict(list)
    for p in t.predictions.collect():
        models[p.model_id] = p.node_id
        if p.score >= 0.25:
            shown[p.model_id].append(p)
    for model, node in models.items():
        boxes = [a for a in truth if a.node_id == node]
        pairs = sorted((-overlap(corners(a), corners(p)), a.ann_id, p.pred_id, a.class_id, p.class_id)
                       for p in shown[model] for a in boxes if a.image_id == p.image_id and overlap(corners(a), corners(p)) >= 0.5)
        used_a, used_p = set(), set()
        for _, a, p, true, given in pairs:
            if a not in used_a and p not in used_p:
                used_a.add(a)
                used_p.add(p)
                expected[model, true, given] += 1
        expected.update((model, a.class_id, -1) for a in boxes if a.ann_id not in used_a)
        expected.update((model, -1, p.class_id) for p in shown[model] if p.pred_id not in used_p)
    found = evaluation.class_confusion(spark, sf001_dir).collect()
    assert {(r.model_id, r.true_class, r.predicted_class): r.boxes for r in found} == expected


def test_divergence_of_two_updates(spark):
    """Made-up updates: two float tensors that average to [2, 4], one of another shape, one of whole numbers."""
    rows = [(1, "w", 0, True, [2], [1.0, 2.0]), (2, "w", 0, True, [2], [3.0, 6.0]), (2, "w", 0, True, [2], [3.0, 6.0]),
            (3, "w", 0, True, [1], [9.0]), (1, "steps", 0, False, [], None)]
    updates = spark.createDataFrame([(*r, None if r[3] else [5]) for r in rows], "update_id bigint, tensor string, chunk int, is_float boolean, "
                                    "shape array<int>, values array<float>, int_values array<bigint>")
    kept = spark.createDataFrame([(7, i, i * 10) for i in (1, 2, 3)], "receiver_node bigint, update_id bigint, sender_node bigint")
    means = fed.average(kept.withColumn("arrival_ts", F.timestamp_seconds("update_id")), updates, ["receiver_node"])
    found = {r.update_id: (r.elements, round(r.distance, 3), r.relative and round(r.relative, 3))
             for r in fed.divergence(kept, means, updates, ["receiver_node"]).collect()}
    assert found == {1: (2, 2.236, 0.5), 2: (2, 2.236, 0.5), 3: (0, 0.0, None)}


def test_update_divergence_covers_every_kept_update(spark, sf001_dir):
    found = federated.update_divergence(spark, sf001_dir).toPandas()
    rounds = federated.model_history(spark, sf001_dir).toPandas()
    assert len(found) == rounds.models.sum() and (found.distance >= 0).all() and found.elements.sum() > 0
    alone = found.groupby(["receiver_node", "window_no"]).filter(lambda g: len(g) == 1)
    assert (alone.distance == 0).all()


def test_rule_blockers_agree_with_the_flags(spark, sf001_dir):
    fused = labelling.site_status_fusion(spark, sf001_dir).collect()
    rosters = defaultdict(set)
    for r in Tables(spark, sf001_dir).topology.collect():
        rosters[r.site_id].add(r.device_id)
    expected = {}
    for rule in Tables(spark, sf001_dir).safety_rules.where("scope = 'global'").collect():
        for row in fused:
            failed = [d for d, v in rule.device_flags.items()
                      if d not in rosters[row.site_id] or (v is not None and row.flags.get(f"{rule.label}_{d}", 0) != v)]
            for device in rule.device_flags:
                counts = expected.setdefault((row.site_id, rule.rule_id, device), [0, 0, 0])
                counts[0], counts[1], counts[2] = counts[0] + 1, counts[1] + (not failed), counts[2] + (failed == [device])
    found = labelling.global_rule_blockers(spark, sf001_dir).collect()
    assert {(r.site_id, r.rule_id, r.device_id): [r.fused_rows, r.matched, r.blocked] for r in found} == expected


def test_evidence_lies_in_its_incident(spark, sf01):
    found = labelling.incident_evidence(spark, sf01).toPandas()
    periods = labelling.status_timeline(spark, sf01).where("global_status != 'SAFE'").count()
    assert found.groupby(["site_id", "segment_no"]).ngroups == periods > 0
    assert not found.duplicated(["site_id", "segment_no", "device_id"]).any()
    assert ((found.flagged_rows > 0) == found.det_id.notna()).all() and (found.flagged_rows > 0).any()
    seen, slack = found[found.det_id.notna()], pd.Timedelta(milliseconds=500)
    assert ((seen.seen_at >= seen.started_at - slack) & (seen.seen_at <= seen.ended_at + slack)).all()
    persons = labelling.person_filter(spark, sf01).select("det_id", "device_id", "frame_seq").toPandas()
    assert len(seen.merge(persons, on=["det_id", "device_id", "frame_seq"])) == len(seen)


def test_results_are_sent_once(spark, sf01, scratch_dir):
    sent_rows = publishing.round_result_publish(spark, sf01)
    sink = sinks.SINKS["round_result_publish"]
    for _ in range(2):
        sinks.write(sent_rows, sink, scratch_dir)
    sent = sinks.read_stored(spark, sink, scratch_dir).toPandas()
    assert not sent.duplicated(list(sink.key)).any()
    assert (sent.topic.str.endswith("/agg") == (sent.kind == "weights")).all()

    nodes = {r.node_id: r for r in Tables(spark, sf01).topology.collect()}
    by_key = {r.ip.replace(".", "_"): r.node_id for r in nodes.values()}
    peers = messages.roster_build(spark, sf01).collect()
    rounds = [("agg_params", by_key[r.receiver], r.window_no, r.opened_at)
              for r in messages.param_round_aggregation(spark, sf01).collect() if r.receiver in by_key]
    rounds += [("agg_weights", r.receiver_node, r.window_no, r.opened_at) for r in federated.model_history(spark, sf01).collect()]
    expected = set()
    for kind, node, window, opened in rounds:
        known = {p.node_id for p in peers if p.receiver_node == node and p.node_id != node and p.first_seen <= opened + dt.timedelta(seconds=5)}
        named = known & set(nodes[node].aggregation_topology) if node in nodes and nodes[node].mode != "federated" else set()
        expected |= {(kind, node, window, peer) for peer in named or known}
    accepted = {(r.node_id, r.model_id) for r in evaluation.model_acceptance(spark, sf01).where("accepted").collect()}
    fanout = messages.update_fanout(spark, sf01).collect()
    expected |= {("weights", node, model, r.recipient_node) for node, model in accepted for r in fanout if r.node_id == node != r.recipient_node}
    assert set(zip(sent.kind, sent.sender_node, sent["item"], sent.recipient_node)) == expected
