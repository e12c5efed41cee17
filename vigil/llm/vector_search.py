"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Every vector is rotated at random and kept as one sign bit per dimension, with two correction scalars:
its length, and how well its signs point its way.  The bits give an unbiased estimate of any inner
product, and the scalars a bound on its error that holds with the chosen confidence.  A vector is
compared exactly only if its upper bound reaches the k-th best lower bound, so few are.

Queries and vectors meet in blocks: each pair of blocks is a task of bounded size, and leaves each
query's k best.  All vectors are searched, so recall depends on the confidence alone.

Vectors that are null, zero, of another length than most, or hold null or non-finite components take no
part.  Equal vectors of different ids are all candidates; ties go to the smaller id.  Rows that repeat an id
count once, by the smallest of their vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.tables import read_table, stored

NEAREST = 20
# Standard errors between an estimate and its bounds.
CONFIDENCE = 3.0
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
SEED = 7


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the agreement of signs and vector."""
    rotated = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(vectors, axis=1)
    agreement = np.abs(rotated).sum(axis=1) / (length * np.sqrt(vectors.shape[1]))
    return np.packbits(rotated > 0, axis=1), length, agreement


def estimate(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all codes, and the bound on their error."""
    dimensions = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    rotated = (queries @ rotation(dimensions)).astype(np.float32)
    scale = (length / (agreement * np.sqrt(dimensions))).astype(np.float32)
    spread = length * np.sqrt(np.maximum(1 - agreement ** 2, 0) / (agreement ** 2 * max(dimensions - 1, 1)))
    return rotated @ signs.T * scale, CONFIDENCE * np.linalg.norm(queries, axis=1)[:, None] * spread


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """Each query's best vectors of one block, by exact inner product of those the bounds leave."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    q, x = np.stack(queries["vector"]).astype(float), np.stack(vectors["vector"]).astype(float)
    ids = vectors["vec_id"].to_numpy()
    length, agreement = vectors["length"].to_numpy(), vectors["agreement"].to_numpy()
    codes = np.frombuffer(b"".join(vectors["code"]), dtype=np.uint8).reshape(len(x), -1)
    out = []
    for start in range(0, len(q), 256):
        part = q[start:start + 256]
        about, error = estimate(part, codes, length, agreement)
        low = about - error
        kept = min(nearest + 1, len(x))  # one more, as a query may meet itself
        least = np.partition(low, len(x) - kept, axis=1)[:, len(x) - kept]
        for i, query_id in enumerate(queries["vec_id"].iloc[start:start + 256]):
            near = np.flatnonzero((about[i] + error[i] >= least[i]) & (ids != query_id))
            score = np.einsum("ij,j->i", x[near], part[i])
            best = np.lexsort((ids[near], -score))[:nearest]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(out)


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Columns vec_id and vector of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (vectors.select(vectors[vec_id].alias("vec_id"), vectors[vector].cast("array<double>").alias("vector"))
             .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0)))
    common = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    fitting = clean.where(F.size("vector") == (common[0]["n"] if common else 0))
    return fitting.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_vectors(vectors: DataFrame, is_query, nearest: int = NEAREST, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` holds for (on vec_id): its nearest others, as query_id, rank, vec_id, score."""
    clean = usable(vectors, vec_id, vector)

    def coded(batches):
        for rows in batches:
            if len(rows):
                code, length, agreement = encode(np.stack(rows["vector"]).astype(float))
                yield rows.assign(code=[x.tobytes() for x in code], length=length, agreement=agreement)

    index = stored(clean.mapInPandas(coded, "vec_id long, vector array<double>, code binary, length double, agreement double"))
    total = index.count()
    asked = index.where(is_query(F.col("vec_id"))).select("vec_id", "vector")
    n_query, n_vector = max(1, -(-asked.count() // QUERY_BLOCK)), max(1, -(-total // VECTOR_BLOCK))
    # Every block of queries meets every block of vectors once.
    left = asked.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(n_query))).withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(n_vector - 1))))
    right = index.withColumn("v", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_vector)).cast("int")).withColumn(
        "q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_query - 1).cast("long"))))
    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(
        lambda a, b: search_block(a, b, nearest), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), lambda i: i % 20 == 0)
