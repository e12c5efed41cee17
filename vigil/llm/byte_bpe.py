"""Byte-level BPE encoding and decoding with a rank file.

A piece of text starts as single bytes.  Again and again the neighbouring pair whose union has the
lowest rank is merged, the leftmost first among equals.  A segment tree over the byte positions holds
that minimum at its root, so a merge costs a few updates of logarithmic length instead of a scan.
Pieces of similar length are merged side by side as rows of one NumPy array.

Null texts are encoded as empty ones: no ids.  Very long pieces have a tree of their own.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from vigil.llm.chunks import ChunkEncoder
from vigil.llm.tables import by_slice, empty_text, read_table, tokenizer_dir

# Split pattern that goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int64).max
# Cells of the trees that are built at once.
TREE_CELLS = 1 << 21


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file of base64 tokens and ranks."""
    tokens: dict[int, bytes] = {}
    with open(path, "rb") as lines:
        for token, rank in map(bytes.split, lines):
            tokens[int(rank)] = base64.b64decode(token)
    return [tokens[i] for i in range(len(tokens))]


class MergeTable:
    """Ranks of the unions of two tokens, looked up for many pairs at once."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens)}
        pairs = [(rank[t[:i]] << 32 | rank[t[i:]], r) for t, r in rank.items() for i in range(1, len(t))
                 if t[:i] in rank and t[i:] in rank]
        found = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
        self.bytes = np.array([rank[bytes([b])] for b in range(256)], dtype=np.int64)
        # An open hash table with room for few collisions.
        self.mask = (1 << int(len(pairs) * 4).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, dtype=np.int64)
        self.ranks = np.full(self.mask + 1, NO_RANK, dtype=np.int64)
        slot, left = self._slot(found[:, 0]), np.arange(len(found))
        self.probes = 0
        while len(left):
            self.probes += 1
            free = left[self.keys[slot[left]] < 0]
            self.keys[slot[free]] = found[free, 0]
            done = self.keys[slot[left]] == found[left, 0]
            self.ranks[slot[left[done]]] = found[left[done], 1]
            left = left[~done]
            slot[left] = (slot[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (keys >> 23)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(40)).astype(np.int64) & self.mask

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's union; NO_RANK where there is none or a token is missing (-1)."""
        shape, left, right = left.shape, left.ravel(), right.ravel()
        keys = np.where((left < 0) | (right < 0), -2, left << 32 | right)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ranks[slot], NO_RANK)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0) & (keys >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            at = slot[open_]
            hit = self.keys[at] == keys[open_]
            out[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return out.reshape(shape)


def merge_rows(rows: list[bytes], table: MergeTable) -> list[np.ndarray]:
    """Ids of pieces, merged side by side.  The trees have as many leaves as the longest needs."""
    leaves = 1 << max(1, (max(map(len, rows)) - 1).bit_length())
    n, shift = len(rows), leaves.bit_length()
    raw = np.frombuffer(b"".join(x.ljust(leaves, b"\0") for x in rows), dtype=np.uint8).reshape(n, leaves)
    sizes = np.fromiter(map(len, rows), dtype=np.int64, count=n)
    column = np.arange(leaves)
    ids = np.full((n, leaves + 2), -1, dtype=np.int64)  # a missing neighbour at either end
    ids[:, :leaves] = np.where(column < sizes[:, None], table.bytes[raw], -1)
    after = np.minimum(np.arange(1, leaves + 3), leaves + 1) * np.ones((n, 1), dtype=np.int64)
    before = np.where(np.arange(leaves + 2) == 0, leaves + 1, np.arange(-1, leaves + 1)) * np.ones((n, 1), dtype=np.int64)

    def keyed(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(ranks == NO_RANK, NO_RANK, ranks << shift | at)

    tree = np.full((n, 2 * leaves), NO_RANK, dtype=np.int64)
    tree[:, leaves:] = keyed(table.rank(ids[:, :leaves], ids[:, 1:leaves + 1]), column)
    for level in range(leaves.bit_length() - 2, -1, -1):
        w = 1 << level
        tree[:, w:2 * w] = np.minimum(tree[:, 2 * w:4 * w:2], tree[:, 2 * w + 1:4 * w:2])
    live = np.flatnonzero(tree[:, 1] != NO_RANK)
    while len(live):
        best = tree[live, 1]
        at, merged = best & ((1 << shift) - 1), best >> shift
        gone = after[live, at]
        then, prior = after[live, gone], before[live, at]
        ids[live, at], ids[live, gone] = merged, -1
        after[live, at], before[live, then] = then, at
        # Three leaves change: the merged pair's, the swallowed one's and the left neighbour's.
        left_ids = ids[live, prior]
        new = table.rank(np.concatenate([merged, left_ids]), np.concatenate([ids[live, then], merged]))
        k = len(live)
        tree[live, leaves + gone] = NO_RANK
        tree[live, leaves + at] = keyed(new[:k], at)
        has = np.flatnonzero(left_ids >= 0)
        tree[live[has], leaves + prior[has]] = keyed(new[k:][has], prior[has])
        row = np.concatenate([live, live, live[has]])
        node = np.concatenate([at, gone, prior[has]]) + leaves
        for _ in range(leaves.bit_length() - 1):
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        live = live[tree[live, 1] != NO_RANK]
    kept = ids[:, :leaves] >= 0
    return np.split(ids[:, :leaves][kept], np.cumsum(kept.sum(axis=1))[:-1])


def encode_pieces(pieces: list[bytes], table: MergeTable) -> dict[bytes, np.ndarray]:
    """Ids of each distinct piece, in groups of similar length."""
    out: dict[bytes, np.ndarray] = {}
    by_size = sorted(pieces, key=len)
    start = 0
    while start < len(by_size):
        leaves = 1 << max(1, (len(by_size[start]) - 1).bit_length())
        stop = start
        while stop < len(by_size) and len(by_size[stop]) <= leaves and (stop == start or (stop - start) * leaves < TREE_CELLS):
            stop += 1
        out.update(zip(by_size[start:stop], merge_rows(by_size[start:stop], table)))
        start = stop
    return out


def chunk_encoder(table: MergeTable) -> ChunkEncoder:
    """Encoder of texts: every match of the split pattern is merged separately."""
    split = regex.compile(PATTERN).findall

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [[x.encode() for x in split(c)] for c in chunks]
        known = encode_pieces(list(set().union(*parts)), table) if parts else {}
        raw = {k: v.astype("<u4").tobytes() for k, v in known.items()}
        ids = [b"".join([raw[x] for x in part]) for part in parts]
        return np.frombuffer(b"".join(ids), dtype="<u4"), np.array([len(x) // 4 for x in ids], dtype=np.int64)
    return ChunkEncoder(encode)


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join([tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


def encode_texts(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every document."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(MergeTable(tokens.value))
        return by_slice(lambda b: pa.RecordBatch.from_arrays(
            [b.column(0), pa.array(encoder.ids(b.column(1).to_pylist()), pa.binary())], ["doc_id", "ids"]))(batches)

    source = docs.select(docs[doc_id].alias("doc_id"), empty_text(text).alias("text"))
    return source.mapInArrow(run, f"doc_id {kind}, ids binary")


def round_trip(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Per document: number of ids, hash of the ids as text, and hash of the decoded bytes."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = [str(i) for i in range(len(tokens.value))]

        def work(b: pa.RecordBatch) -> pa.RecordBatch:
            every = b.column(1).to_pylist()
            said = [" ".join([number[i] for i in np.frombuffer(x, dtype="<u4").tolist()]) for x in every]
            return pa.RecordBatch.from_arrays([
                b.column(0), pa.array([len(x) // 4 for x in every], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in said]),
                pa.array([hashlib.sha256(decode(x, tokens.value)).hexdigest() for x in every])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        return by_slice(work, "ids")(batches)

    return encoded.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = os.path.join(tokenizer_dir(tokenizers), "byte_bpe_50k.tiktoken")
    return round_trip(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
