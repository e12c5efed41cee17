"""Jobs without reference SQL, checked against plain-Python versions or the properties they promise."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from vigil.plans import evaluation, frames, messages
from vigil.sources.tables import table_path


def _table(data_dir, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{table_path(data_dir, name)}')").fetchall()


def _brute_map50(data_dir):
    """mAP@0.5 per model by the textbook greedy matching and 101-point interpolation."""
    anns = _table(data_dir, "annotations")  # ann_id, node_id, image_id, class_id, cx, cy, w, h
    preds = _table(data_dir, "predictions")  # pred_id, model_id, node_id, round, image_id, class_id, cx, cy, w, h, score

    def corners(cx, cy, w, h):
        return cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2

    def iou(a, b):
        iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
        ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
        inter = iw * ih
        union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
        return inter / union if union > 0 else 0.0

    out = {}
    for model in sorted({p[1] for p in preds}):
        mp = [p for p in preds if p[1] == model]
        node = mp[0][2]
        gt = [a for a in anns if a[1] == node]
        aps = []
        for cls in sorted({a[3] for a in gt}):
            g = [a for a in gt if a[3] == cls]
            ranked = sorted((p for p in mp if p[5] == cls), key=lambda p: (-p[10], p[0]))
            taken, tp = set(), []
            for p in ranked:
                cands = [(iou(corners(*p[6:10]), corners(*a[4:8])), -a[0], a[0]) for a in g
                         if a[2] == p[4] and a[0] not in taken]
                best = max(cands, default=None)
                if best is not None and best[0] >= 0.5:
                    taken.add(best[2])
                    tp.append(1)
                else:
                    tp.append(0)
            precision, recall, cum = [], [], 0
            for k, t in enumerate(tp, 1):
                cum += t
                precision.append(cum / k)
                recall.append(cum / len(g))
            total = 0.0
            for i in range(101):
                ps = [precision[k] for k in range(len(tp)) if recall[k] * 100 >= i - 1e-9]
                total += max(ps, default=0.0)
            aps.append(total / 101)
        out[model] = sum(aps) / len(aps) if aps else None
    return out


def test_map50_matches_brute_force(spark, sf001_dir):
    got = {r.model_id: r.map50 for r in evaluation.detection_map50(spark, sf001_dir).collect()}
    want = _brute_map50(sf001_dir)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i for i, v in enumerate(values) if v == got]
    target = q * n
    return any(abs(r - target) <= tol * n + 1 for r in ranks)


def test_frame_gap_quantiles_ranks(spark, sf01):
    gaps = {}
    for r in frames._ordered_frames(spark.read.parquet(table_path(sf01, "frames"))).filter("gap_s IS NOT NULL").collect():
        gaps.setdefault((r.site_id, r.device_id), []).append(r.gap_s)
    for row in frames.frame_gap_quantiles(spark, sf01).collect():
        vals = gaps[(row.site_id, row.device_id)]
        assert row.gaps == len(vals)
        assert row.min_s == min(vals) and row.max_s == max(vals)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(vals, q, v)


def test_adaptive_grid_follows_votes(spark, sf01):
    votes = {(r.receiver, r.window_no): r.vote_params for r in messages.param_round_aggregation(spark, sf01).collect()}
    for r in messages.adaptive_grid(spark, sf01).collect():
        name = r.param[len("classifier__"):]
        assert name in votes[(r.receiver, r.window_no)]
        assert 1 <= len(r.candidates) <= 3


def test_windows_keep_one_update_per_sender(spark, sf01):
    kept = messages.latest_update_per_node(spark, sf01)
    assert kept.groupBy("receiver", "window_no", "sender_id").count().filter("count > 1").count() == 0
    rounds = messages.param_round_aggregation(spark, sf01)
    per_window = kept.groupBy("receiver", "window_no").agg(F.count("*").alias("n"))
    joined = rounds.join(per_window, ["receiver", "window_no"])
    assert joined.filter(F.col("n") != F.col("senders")).count() == 0
    assert joined.count() == rounds.count()
