"""Token files: ids of all documents in id order, packed into 64-bit words.

Each word holds four selector bits and 60 payload bits, shared by as many ids as fit at one width
(Simple-8b).  Ids of 60 bits or more are escapes: their word holds a place in a list of full ids.
Ids are packed in blocks of BLOCK; every block starts at a word of its own, listed in ``offsets``, so
blocks are packed and unpacked side by side, without a loop over ids.

A token file is a Parquet dataset with a row for each page of documents: ``shard`` and ``page`` give
the order, ``doc_ids`` and ``sizes`` the documents, ``words``, ``offsets`` and ``escapes`` the ids.
Shards are ranges of the document id, so the pages in order hold the documents in ascending order.

Null texts are empty ones and hold just the end id.  Null ids come first; rows with equal ids are
ordered by their text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.chunks import ChunkEncoder, runs
from vigil.llm.tables import empty_text, read_table, slices, tokenizer_dir
from vigil.session import run_folder

BLOCK = 1024
# Ids a word holds at each selector; 0 is the escape.  60 bits are divided among them.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.int64)
WIDTHS = np.array([60, *(60 // COUNTS[1:])], dtype=np.int64)
LIMIT = np.uint64(1 << 60)
# No white space at the end, and no space but the first character.  Such chunks can stand in a row: each begins with
# a token that begins with the space, and no other token does.
SPACED = re.compile(r" \S(?:[^ ]*\S)?")
ROW_CHUNKS = 50

PAGE_SCHEMA = ("shard int, page long, n_ids long, doc_ids array<{kind}>, sizes array<long>, words binary, "
               "offsets array<long>, escapes array<long>")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and escaped ids (all uint64 or int64) of ``ids``."""
    ids = ids.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK)
    grid = np.zeros((blocks, BLOCK + 60), dtype=np.uint64)
    grid[:, :BLOCK] = np.pad(ids, (0, blocks * BLOCK - len(ids))).reshape(blocks, BLOCK)
    wide = grid >= LIMIT
    escapes = grid[wide]
    # The densest selector each id allows, then the densest whose whole run allows it.
    allowed = np.full(grid.shape, 1, dtype=np.int8)
    for selector in range(2, len(COUNTS)):
        allowed += grid < np.uint64(1 << int(WIDTHS[selector]))
    allowed[wide] = 0
    best, run = np.minimum(allowed[:, :BLOCK], 1), allowed[:, :BLOCK].copy()
    for n in range(1, 60):
        np.minimum(run, allowed[:, n:n + BLOCK], out=run)
        if n + 1 in COUNTS:
            selector = int(np.searchsorted(COUNTS, n + 1))
            np.copyto(best, selector, where=run >= selector)
    rows, at = np.arange(blocks), np.zeros(blocks, dtype=np.int64)
    starts, chosen, owner = [], [], []
    while len(rows):
        selector = best[rows, at]
        starts.append(at)
        chosen.append(selector)
        owner.append(rows)
        at = at + np.maximum(COUNTS[selector], 1)
        rows, at = rows[at < BLOCK], at[at < BLOCK]
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), escapes
    owner, starts, chosen = map(np.concatenate, (owner, starts, chosen))
    order = np.argsort(owner, kind="stable")
    owner, starts, chosen = owner[order], starts[order], chosen[order].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        first, payload = owner[rows] * grid.shape[1] + starts[rows], np.zeros(len(rows), dtype=np.uint64)
        for k in range(COUNTS[selector]):
            payload |= grid.ravel()[first + k] << np.uint64(k * WIDTHS[selector])
        words[rows] |= payload
    return words, np.searchsorted(owner, np.arange(blocks)), escapes


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids that were packed, as uint64."""
    grid = np.zeros((len(offsets), BLOCK + 60), dtype=np.uint64)
    chosen = (words >> np.uint64(60)).astype(np.int64)
    taken = np.maximum(COUNTS[chosen], 1)
    ends = np.cumsum(taken)
    sizes = np.diff(np.append(offsets, len(words)))
    owner = np.repeat(np.arange(len(offsets)), sizes)
    starts = ends - taken
    starts -= np.repeat(starts[offsets], sizes) if len(offsets) else 0
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        if selector == 0:
            grid[owner[rows], starts[rows]] = escapes[(words[rows] & (LIMIT - np.uint64(1))).astype(np.int64)]
            continue
        low = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            grid[owner[rows], starts[rows] + k] = (words[rows] >> np.uint64(k * WIDTHS[selector])) & low
    return grid[:, :BLOCK].reshape(-1)[:n_ids]


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> ChunkEncoder:
    """Encoder of texts by a tokenizer file's JSON; special tokens in a text are ordinary text.

    A worker process keeps it, with the chunks it knows, from one task to the next.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how the file writes a space

    def found(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Calls and results cost most for single chunks, and long rows cost more for each of their chunks.
        in_row = [SPACED.fullmatch(x) is not None for x in chunks]
        row, single = [*compress(chunks, in_row)], [x for x, r in zip(chunks, in_row) if not r]
        rows = [found(["".join(row[k:k + ROW_CHUNKS])])[0] for k in range(0, len(row), ROW_CHUNKS)]
        singles = found(single)
        in_rows = np.concatenate([np.zeros(0, dtype="<u4"), *rows])
        sizes = np.concatenate([np.diff(np.flatnonzero(spaced[in_rows]), append=len(in_rows)),
                                np.array([len(x) for x in singles], dtype=np.int64)])
        place = np.argsort(np.argsort(np.logical_not(in_row), kind="stable"), kind="stable")
        first = np.cumsum(sizes) - sizes
        return runs(np.concatenate([in_rows, *singles]), first[place], sizes[place]), sizes[place]
    return ChunkEncoder(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the token files in order of ``doc_id``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, page = library_encoder(model.value), 0
        from pyspark import TaskContext
        shard = TaskContext.get().partitionId()
        for part in slices(batches):
            ids = [x + end for x in encoder.ids(part.column(1).to_pylist())]
            joined = np.frombuffer(b"".join(ids), dtype="<u4")
            words, offsets, escapes = pack(joined)
            yield pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([page], pa.int64()), pa.array([len(joined)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0)),
                pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                pa.array([words.astype("<u8").tobytes()], pa.binary()),
                pa.array([offsets], pa.list_(pa.int64())),
                pa.array([escapes.view(np.int64)], pa.list_(pa.int64()))],
                ["shard", "page", "n_ids", "doc_ids", "sizes", "words", "offsets", "escapes"])
            page += 1

    (docs.select(docs[doc_id].alias("doc_id"), empty_text(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, PAGE_SCHEMA.format(kind=kind)).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: ``doc_id``, ``start`` (ids before it) and ``ids`` (binary)."""
    pages = spark.read.parquet(path)
    kind = pages.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard, then one for each page: sizes only, no ids.
    shards = pages.groupBy("shard").agg(F.sum("n_ids").alias("_n"))
    shards = shards.select("shard", F.coalesce(F.sum("_n").over(before.orderBy("shard")), F.lit(0)).alias("_shard"))
    firsts = (pages.select("shard", "page", "n_ids").join(shards, "shard")
              .select("shard", "page", (F.col("_shard") + F.coalesce(
                  F.sum("n_ids").over(before.partitionBy("shard").orderBy("page")), F.lit(0))).alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], dtype="<u8"), np.array(row["offsets"], dtype=np.int64),
                             np.array(row["escapes"], dtype=np.int64).view(np.uint64), row["n_ids"])
                sizes = np.array(row["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(row["first"] + ends - sizes, pa.int64()),
                    pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    # Pages are large rows: a batch holds few of them.
    return pages.join(firsts, ["shard", "page"]).mapInArrow(run, f"doc_id {kind}, start long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return place, size and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      os.path.join(tokenizer_dir(tokenizers), "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
