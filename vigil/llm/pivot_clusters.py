"""Exact k-means on whole-number vectors, with distances to fixed pivots as lower bounds.

Components become whole numbers, so that sums, means and distances are exact and a run gives the same clusters
however the rows are dealt to tasks.  A few of the starting centroids serve as pivots for the whole run.  The
distances from every vector to them are computed once and stored beside the vector.  In each round the
centroids' own distances to the pivots are known too, and by the triangle inequality a vector is at least as
far from a centroid as their distances to any pivot differ.  Only centroids whose bound doesn't exceed the best
distance found get their exact distance.

Vectors that are null, have another number of components, or hold null, non-finite or very large ones
(LARGEST and beyond, where squares outgrow 64 bits) take no part.  Repeated rows are assigned each on its own,
alike.  With fewer vectors than centroids every vector starts one; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import read_table, stored

SCALE = 256
LARGEST = 2.0 ** 19
PIVOTS = 8
# Covers the rounding of two square roots of sums below 2**62.
SLACK = 1e-5


def grid_vectors(df: DataFrame, vec_id: str, vector: str, size: int) -> DataFrame:
    """Columns ``vec_id`` and ``v``, whole numbers floor(SCALE * x), for the vectors that take part."""
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    grid = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return df.select(F.col(vec_id).alias("vec_id"), F.when(usable, grid).alias("v")).where("v is not null")


def rows_of(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``a`` and ``b``, or between rows and one vector."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One row of distances to all pivots for each vector."""
    return np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1).astype(float))


def choose_pivots(centroids: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Starting centroids that lie far apart: each is the one farthest from those chosen before."""
    chosen, away = [0], squared(centroids, centroids[0])
    while len(chosen) < min(count, len(centroids)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, squared(centroids, centroids[chosen[-1]]))
    return centroids[chosen]


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; ties go to the smaller number."""
    from_pivots = pivot_distances(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - from_pivots[None, :, p]), out=bound)
    label = bound.argmin(axis=1)
    best = squared(vectors, centroids[label])
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero(bound[:, number] <= np.sqrt(best) + SLACK)
        found = squared(vectors[left], centroid)
        closer = (found < best[left]) | ((found == best[left]) & (number < label[left]))
        best[left[closer]], label[left[closer]] = found[closer], number
    return label, best


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: componentwise floors of their vectors' means."""
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            vectors = rows_of(batch.column("v"), width)
            label, _ = nearest(vectors, rows_of(batch.column("to_pivots"), len(pivots)), centroids, pivots)
            size += np.bincount(label, minlength=count)
            np.add.at(total, label, vectors)
        held = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(size[held]), pa.array(total[held].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "size", "total"])

    added = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
    found = (table.mapInArrow(sums, "cluster long, size long, total array<long>")
             .groupBy("cluster").agg(F.sum("size").alias("size"), added.alias("total")).collect())
    after = centroids.copy()
    for row in found:
        after[row["cluster"]] = [x // row["size"] for x in row["total"]]
    return after


def pivot_clusters(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64, clusters: int = 40,
                   rounds: int = 5, seed: int = 2) -> DataFrame:
    """Columns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Centroids start as the vectors whose ids, hashed with ``seed``, come first.  What reaches the driver and goes
    back to the tasks is one row per centroid.
    """
    spark = df.sparkSession
    grid = grid_vectors(df, vec_id, vector, size)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = grid.orderBy(order, "v").limit(clusters).collect()
    if not first:
        return grid.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    centroids = np.array([r["v"] for r in first], np.int64)
    pivots = choose_pivots(centroids)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = pivot_distances(rows_of(batch.column("v"), size), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(away), pa.list_(pa.float64()))],
                                             ["vec_id", "v", "to_pivots"])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, distance = nearest(rows_of(batch.column("v"), size), rows_of(batch.column("to_pivots"), len(pivots)),
                                      centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    id_type = grid.schema["vec_id"].dataType.simpleString()
    table = stored(grid.mapInArrow(measured, f"vec_id {id_type}, v array<long>, to_pivots array<double>"))
    for _ in range(rounds):
        centroids = moved(table, centroids, pivots)
    rows = stored(table.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(number, value, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
             for number, value in inertia.items()]
    summary = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (rows.join(F.broadcast(summary), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, 40 clusters after five rounds."""
    return pivot_clusters(read_table(spark, data_dir, "embeddings"))
