"""Exact clusters against a plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from vigil.llm.pivot_clusters import pivot_clusters


def brute_force(rows, size, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        labels = assign()
        for j in range(len(centroids)):
            own = [v for (_, v), (_, label) in zip(kept, labels) if label == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    labels, total = assign(), 0
    inertia = {}
    for distance, label in labels:
        inertia[label], total = inertia.get(label, 0) + distance, total + distance
    return sorted((i, label, distance, inertia[label], total, hashlib.sha256(",".join(map(str, centroids[label])).encode()).hexdigest())
                  for (i, _), (distance, label) in zip(kept, labels))


@pytest.mark.parametrize("count", [3, 400])
def test_clusters_equal_brute_force(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.standard_normal((9, 6))
    rows = [(i, (centres[i % 9] + rng.standard_normal(6) / 5).tolist()) for i in range(count)]
    # Equal vectors under other ids, a repeated row, ties between centroids, and vectors that take no part.
    rows += [(1000 + i, rows[0][1]) for i in range(5)] + [rows[1], (2000, [0.0] * 6), (2001, [-0.001] * 6)]
    odd = [(3000, None), (3001, []), (3002, [1.0] * 5), (3003, [float("nan")] * 6), (3004, [None] * 6), (3005, [float("-inf")] * 6)]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found = pivot_clusters(table.repartition(3), size=6, clusters=12, rounds=4).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 6, 12, 4)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert pivot_clusters(table).isEmpty() and pivot_clusters(table).columns[0] == "vec_id"
