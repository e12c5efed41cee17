"""Text quality from compression: which of two dictionaries describes a text better.

One zstandard dictionary is built from texts labelled good, one from texts labelled bad.  A text is
compressed with each, in blocks so that the dictionary matters throughout a long text.  The difference
of the compressed sizes, divided by the size of the text, is calibrated to a probability on labelled
rows that the dictionaries haven't seen.  Of either class a bounded number of rows is fitted on; they weigh
as much as the whole class, so that scores don't depend on the size of the tables.

Null and empty texts score as a text without evidence: the calibrated value of no difference.
Repeated rows score alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import by_slice, empty_text, read_table

# Labelled rows of each class that the model is fitted on, at most: half for dictionaries, half to calibrate.
FIT_ROWS = 3000
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 1024
LEVEL = 3
GOOD_AT = 0.7


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the rows that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


class CompressionModel:
    """Two dictionaries and the two weights of the calibration."""

    def __init__(self, good: list[bytes], bad: list[bytes]):
        self.dictionaries = [self.dictionary(x) for x in (good, bad)]
        self.weights = (0.0, 0.0)

    @staticmethod
    def dictionary(texts: list[bytes]) -> bytes:
        """The stretches that the texts' blocks share most; the blocks themselves if they are too few."""
        blocks = [x[i:i + BLOCK_BYTES] for x in texts for i in range(0, len(x), BLOCK_BYTES)]
        if sum(map(len, blocks)) > 10 * DICTIONARY_BYTES:
            return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=64, d=8).as_bytes()
        # In the order of their checksums, so that all parts of the texts have the same chance to fit.
        return b"\n".join(sorted(blocks, key=lambda x: (zlib.crc32(x), x)))[:DICTIONARY_BYTES] or b"no text at all"

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor for each dictionary; they can't be sent to other processes."""
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(x)) for x in self.dictionaries]

    def score(self, differences: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * differences, -50, 50)))

    def calibrate(self, differences: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Weighted logistic regression on the difference alone, by Newton steps with a slight pull to zero."""
        x, w = np.stack([np.ones(len(labels)), differences], axis=1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
            w += np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                                 x.T @ (weights * (labels - p)) - 1e-3 * w)
        self.weights = tuple(w)


def difference(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Bytes that the good dictionary saves over the bad one, as a share of the text."""
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    good, bad = (sum(len(c.compress(b)) for b in blocks) for c in compressors)
    return (bad - good) / max(len(text), 1)


def fit(labelled: DataFrame, class_rows: dict[int, int]) -> CompressionModel:
    """Fit on the whole texts of at most FIT_ROWS rows of each class, taken in hash order; columns doc_id, text, label.

    ``class_rows`` has the number of all labelled rows by label, which the classes are weighed by.
    """
    rows = []
    for label in (0, 1):
        rows += (labelled.where(F.col("label") == label)
                 .select("label", "text", F.xxhash64("doc_id").alias("_h"))
                 .orderBy("_h", "text").limit(FIT_ROWS).collect())
    build = [[r["text"].encode() for r in rows if r["label"] == label and r["_h"] % 2] for label in (1, 0)]
    model = CompressionModel(*build)
    test = [r for r in rows if not r["_h"] % 2]
    if test:
        tools, labels = model.compressors(), np.array([r["label"] for r in test])
        weights = np.array([class_rows.get(x, 0) for x in (0, 1)])[labels] / np.bincount(labels, minlength=2)[labels]
        model.calibrate(np.array([difference(r["text"].encode(), tools) for r in test]), labels.astype(float), weights / weights.mean())
    return model


def quality_scores(docs: DataFrame, model: CompressionModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``score`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = shared.value.compressors()
        return by_slice(lambda b: pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(shared.value.score(np.array(
            [difference(x.encode(), tools) for x in b.column("text").to_pylist()])), pa.float64())], ["doc_id", "score"]))(batches)

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(docs[doc_id].alias("doc_id"), empty_text(text).alias("text"))
            .mapInArrow(run, f"doc_id {kind}, score double"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of held-out rows are never seen."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", empty_text().alias("text"))
    known = (read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
             .select(F.col("doc_id").alias("_id"), F.col("quality").alias("label")))
    # The ids are cut to the fitted number before they meet the texts.
    few = known.where("label = 0").orderBy(F.xxhash64("_id"), "_id").limit(FIT_ROWS).union(
        known.where("label = 1").orderBy(F.xxhash64("_id"), "_id").limit(FIT_ROWS))
    class_rows = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    model = fit(docs.join(F.broadcast(few), F.col("doc_id") == F.col("_id")), class_rows)
    return (quality_scores(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_AT).cast("int").alias("predicted")))
