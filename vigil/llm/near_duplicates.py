"""Near-duplicate documents: DartMinHash signatures, banded joining, exact check, classes.

A text is a weighted set: its windows of five words, weighted by how often they occur.  Every unit of
weight is a region that darts are thrown at, in the order of a hashed clock that runs alike in every
document.  Each dart hits one signature coordinate, and a coordinate keeps its earliest dart.  A long
text needs only a short stretch of the clock to fill all coordinates, so a signature costs about one
hash per window, not one per window and coordinate.  Two coordinates agree with a probability equal
to the weighted Jaccard similarity.

Texts that share a band of coordinates are candidates.  In each bucket one pivot is compared with all members by
their exact similarity: the member that meets most other texts over all bands.  Among edited copies that is the
original, which links them at once.  Buckets that still hold several classes are settled in blocks: a matrix product
counts the windows that any two members share, and only links between classes leave the task.  So no bucket emits all
its pairs and no link is lost.  Equal texts are one node from the start, however many there are.

Null texts and texts without words are alike to nothing: each is a class of its own.  Texts of fewer
than five words have one window.  Repeated rows fall in one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vigil.llm.components import component_labels
from vigil.llm.tables import by_slice, empty_text, read_table, stored

WINDOW = 5
SIMILARITY = 0.8
# Texts at SIMILARITY share a band with a chance of 0.994, texts at half of it with one of 0.02.
BANDS = 28
ROWS = 8
COORDINATES = BANDS * ROWS
# Members of a bucket, and windows that they share, compared in one matrix.
BLOCK = 1024
COLUMNS = 4096
# Bits for each key in the table that picks rows before they are shuffled; of the other rows, one in so many stays.
KEY_BITS = 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every white-space separated word, and the number of its text."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    # A polynomial hash from running sums: a word's sum, shifted back to the word's first byte.
    steps = np.full(len(data), _BASE, dtype=np.uint64)
    back = np.full(len(data), pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    steps[0] = back[0] = 1
    sums = np.cumsum(mix(np.arange(256, dtype=np.uint64) + _ODD)[data] * np.multiply.accumulate(steps))
    sums = np.concatenate([[np.uint64(0)], sums])
    hashes = mix((sums[ends] - sums[starts]) * np.multiply.accumulate(back)[starts])
    first = np.cumsum([0, *[len(x) + 1 for x in texts]])
    return hashes, np.searchsorted(first, starts, side="right") - 1


def weighted_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One hash for every unit of weight of every text's windows, and the number of its text."""
    words, owner = word_hashes(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    padded = np.concatenate([words, np.zeros(WINDOW, dtype=np.uint64)])
    ends = np.cumsum(sizes)[owner]
    at = np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(WINDOW):
        total = total * _ODD + np.where(at + k < ends, padded[k:len(words) + k], np.uint64(k))
    whole = (at + WINDOW <= ends) | (at == ends - sizes[owner])
    windows, owner = mix(total[whole]), owner[whole]
    # The second, third, ... occurrence of a window in a text is an element of its own.
    keyed = mix(windows ^ mix(owner.astype(np.uint64) + _ODD))
    order = np.argsort(keyed, kind="stable")
    same = np.concatenate([[False], keyed[order][1:] == keyed[order][:-1]])
    place = np.arange(len(order))
    count = place - np.maximum.accumulate(np.where(same, 0, place))
    occurrence = np.empty(len(order), dtype=np.uint64)
    occurrence[order] = count.astype(np.uint64)
    return mix(windows + occurrence * _ODD), owner


def dart_signatures(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Earliest dart per coordinate for each of ``n`` sets; sets without elements stay infinite."""
    signature = np.full(n * COORDINATES, np.inf)
    weight = np.bincount(owner, minlength=n)
    horizon = (np.log(COORDINATES) + 3) * COORDINATES / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        live = todo[owner]
        state, whose = elements[live], owner[live]
        clock = np.zeros(len(state))
        while len(state):
            state = mix(state + _ODD)
            clock = clock - np.log1p((state >> np.uint64(11)) * -(2.0 ** -53))
            thrown = clock < horizon[whose]
            state, whose, clock = state[thrown], whose[thrown], clock[thrown]
            coordinate = ((mix(state ^ _ODD) >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)
            np.minimum.at(signature, whose * COORDINATES + coordinate.astype(np.int64), clock)
        # Rarely a coordinate is left without a dart: then the clock runs on for those sets.
        todo &= np.isinf(signature.reshape(n, COORDINATES)).any(axis=1)
        horizon[todo] *= 2
    return signature.reshape(n, COORDINATES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    rows = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64) * np.ones((len(signature), 1), dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * _ODD + rows[:, :, k])
    return key.view(np.int64)


def sketches(texts: DataFrame) -> DataFrame:
    """Band keys and exact elements (sorted 32-bit hashes) of distinct texts: key, bands, elements."""
    def work(b: pa.RecordBatch) -> pa.RecordBatch:
        raw = [x.encode() for x in b.column("text").to_pylist()]
        elements, owner = weighted_windows(raw)
        keys = band_keys(dart_signatures(elements, owner, len(raw)))
        order = np.lexsort((elements, owner))
        low = (elements[order] >> np.uint64(32)).astype("<u4")
        sizes = np.bincount(owner, minlength=len(raw))
        ends = np.cumsum(sizes)
        return pa.RecordBatch.from_arrays([
            b.column("doc_id"), b.column("key"),
            pa.array([k if n else [] for k, n in zip(keys, sizes)], pa.list_(pa.int64())),
            pa.array([low[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())],
            ["doc_id", "key", "bands", "elements"])
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(by_slice(work), f"doc_id {kind}, key binary, bands array<long>, elements binary")


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Exact similarity of two sorted element lists."""
    def one(x: bytes, y: bytes) -> float:
        both = np.sort(np.concatenate([np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")]), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        return shared / (len(both) - shared)
    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype="float64")


def linked(pairs: DataFrame, elements: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of text keys whose exact similarity is at least ``least``."""
    one = elements.select(F.col("key").alias("a"), F.col("elements").alias("_a"))
    two = elements.select(F.col("key").alias("b"), F.col("elements").alias("_b"))
    return pairs.join(one.hint("merge"), "a").join(two.hint("merge"), "b").where(jaccard("_a", "_b") >= least).select("a", "b")


def class_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """One link (a, b) for each two classes of ``rows`` that have members of similarity ``least`` or more."""
    elements = [np.frombuffer(x, "<u4") for x in rows["elements"]]
    sizes = np.array([len(x) for x in elements])
    _, column, held = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
    owner, several = np.repeat(np.arange(len(rows)), sizes), held > 1
    column, owner = (np.cumsum(several) - 1)[column[several[column]]], owner[several[column]]
    order = np.argsort(column, kind="stable")
    column, owner, shared = column[order], owner[order], np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(several.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        table = np.zeros((len(rows), COLUMNS), np.float32)
        table[owner[part], column[part] - start] = 1
        shared += table @ table.T
    _, label = np.unique(rows["label"], return_inverse=True)
    one, two = np.nonzero((shared >= least * (sizes[:, None] + sizes - shared)) & (label[:, None] < label))
    _, first = np.unique(label[one] * len(rows) + label[two], return_index=True)
    keys = rows["key"].to_numpy()
    return pd.DataFrame({"a": keys[one[first]], "b": keys[two[first]]})


def links_in_blocks(members: DataFrame, elements: DataFrame, least: float) -> DataFrame:
    """Links between the classes that share a bucket of ``members``: ``key``, ``bucket``, ``label``.

    Large buckets are cut into blocks, and every two blocks meet in a group of their own.
    """
    blocks = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    mine = F.pmod(F.xxhash64("key"), F.col("_blocks")).cast("int")
    dealt = (members.join(blocks.hint("merge"), "bucket").withColumn("_mine", mine)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("key", "label", "bucket", F.least("_mine", "_other").alias("i"), F.greatest("_mine", "_other").alias("j")))
    return (dealt.join(elements.hint("merge"), "key").groupBy("bucket", "i", "j")
            .applyInPandas(lambda rows: class_links(rows, least), "a binary, b binary"))


def likely_among(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``nodes``, and few others.

    Each key sets one bit by its hash.  The bits are small enough for every task, so the other rows are never shuffled.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(KEY_BITS * max(nodes.count(), 1))) + 1
    at = F.bitmap_bit_position(place)
    maps = (nodes.select(F.bitmap_bucket_number(place).alias("_map"), at.alias("_at"))
            .groupBy("_map").agg(F.bitmap_construct_agg("_at").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_map", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_map")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def text_links(rows: DataFrame, least: float) -> DataFrame:
    """Columns ``key`` and ``label`` of all texts that share a band with another: the label is the class."""
    nodes = rows.groupBy("key").agg(F.first("bands").alias("bands"), F.first(F.octet_length("elements")).alias("size"))
    buckets = nodes.select("key", "size", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("_met")).where("_met > 1")
    members = stored(buckets.join(shared.hint("merge"), "bucket"))
    nodes = stored(members.groupBy("key").agg(F.sum("_met").alias("met")))
    elements = stored(likely_among(rows, nodes).join(nodes, "key", "left_semi").groupBy("key").agg(F.first("elements").alias("elements")))
    pivots = stored(members.join(nodes.hint("merge"), "key").groupBy("bucket").agg(F.max(F.struct("met", "key", "size")).alias("_p"))
                    .select("bucket", F.col("_p.key").alias("pivot"), F.col("_p.size").alias("_size")))
    # Texts of too different sizes can't be alike.
    pairs = (members.join(pivots.hint("merge"), "bucket").where("key != pivot")
             .where(F.least("size", "_size") >= least * F.greatest("size", "_size"))
             .select(F.least("key", "pivot").alias("a"), F.greatest("key", "pivot").alias("b")).distinct())
    links = stored(linked(pairs, elements, least))
    # A pivot has met its whole bucket, so pairs of texts are settled by now.
    left = members.join(pivots.hint("merge"), "bucket").where("key != pivot").select("key", "bucket")
    labelled = stored(left.join(component_labels(nodes.select("key"), links).hint("merge"), "key"))
    several = labelled.groupBy("bucket").agg(F.min("label").alias("_x"), F.max("label").alias("_y")).where("_x != _y").select("bucket")
    found = links_in_blocks(labelled.join(several.hint("merge"), "bucket"), elements, least)
    return component_labels(nodes.select("key"), stored(links.union(found)))


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, text ``key``, class ``label`` (null without words) and ``class_id``, its least doc_id."""
    rows = docs.select(docs[doc_id].alias("doc_id"), empty_text(text).alias("text"))
    rows = stored(sketches(rows.withColumn("key", F.unhex(F.md5("text")))))
    worded = rows.where(F.size("bands") > 0)
    labels = text_links(worded, least)
    labelled = (worded.select("doc_id", "key").join(labels, "key", "left")
                .select("doc_id", "key", F.coalesce("label", "key").alias("label")))
    firsts = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    alone = rows.where(F.size("bands") == 0).select("doc_id", "key", F.lit(None).cast("binary").alias("label"), F.col("doc_id").alias("class_id"))
    return labelled.join(firsts, "label").select("doc_id", "key", "label", "class_id").union(alone)


def one_of_each(docs: DataFrame, least: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: the least doc_id of each class stays, texts without words all do."""
    found = near_duplicate_classes(docs, least, doc_id, text)
    first = (found.where("label is not null").groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("_n"), "doc_id", "key")).alias("f"))
             .select(F.col("f.doc_id").alias("_id"), F.col("f.key").alias("_key")))
    rows = docs.select(F.struct("*").alias("_row"), docs[doc_id].alias("_doc"), F.unhex(F.md5(empty_text(text))).alias("_text"),
                       empty_text(text).rlike(r"[^\x20\x09-\x0D]").alias("_worded"))
    chosen = rows.where("_worded").join(first, F.col("_text").eqNullSafe(F.col("_key")) & F.col("_doc").eqNullSafe(F.col("_id")))
    # Repeated rows share id and text: one of them stays.
    turn = F.row_number().over(Window.partitionBy("_text", "_doc").orderBy(F.lit(0)))
    return (chosen.withColumn("_turn", turn).where("_turn = 1").select("_row.*")
            .union(rows.where("not _worded").select("_row.*")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")
