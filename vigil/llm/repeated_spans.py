"""Remove passages that repeat: every byte inside a string of SPAN bytes that also starts elsewhere.

Suffixes are sampled by a difference cover: for any two positions there is one distance below PERIOD
that takes both to a sampled position.  So if two strings of SPAN bytes are equal, two sampled suffixes
inside them share their first PREFIX bytes.  Three steps give names to strings and ask which occur twice:

1. The sampled suffixes, by PREFIX bytes.  Where none occurs twice, nothing around can repeat.
2. The surroundings of the others: all strings of SPAN bytes that such a suffix can vouch for, as one.  Where these
   occur twice, everything in them repeats.
3. The strings of SPAN bytes in surroundings that differ although their suffixes begin alike.  Equal surroundings are
   searched once, so a long repeated passage sends names only near its ends.

Names take more room than texts, so they travel packed.  Texts are dealt to groups by hash, and a group sends
each of its names once, without its place, to the name's bucket.  The bucket answers with one bit for each name,
and the group finds the places again in its texts.  Names are 64-bit fingerprints.  In the first step half of
that is sent: a chance match there only costs a second look.

Texts are bytes in UTF-8 and matches never cross texts.  Null texts are empty.  Repeated rows repeat each
other and lose all strings of SPAN bytes; shorter texts stay whole.
"""

from __future__ import annotations

from collections.abc import Generator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.near_duplicates import mix
from vigil.llm.tables import empty_text, read_table

SPAN = 200
# Positions whose remainder by PERIOD is in COVER are sampled; the differences of COVER hit every remainder.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
PREFIX = SPAN - PERIOD + 1
# Bytes of text in a group, and bytes of text whose names share a bucket.
GROUP_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
# Small inputs are still dealt to so many groups and buckets, to keep all tasks busy.
FEWEST = 256
# How the names of each step are sent.
SENT_AS = ("<u4", "<u8", "<u8")
SURROUNDINGS = 1
# Positions named together: their numbers stay in the processor's cache.
NAMED_TOGETHER = 1 << 14


def fingerprints(data: np.ndarray, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """A number for each position in ``at`` that stands for the ``length`` bytes from there on (8 or more)."""
    words = np.ndarray(max(len(data) - 7, 0), dtype="<u8", buffer=data, strides=(1,))
    length = np.broadcast_to(length, len(at))
    names = length.astype(np.uint64)
    for first in range(0, len(at), NAMED_TOGETHER):
        part = slice(first, first + NAMED_TOGETHER)
        places, name, last = at[part], names[part], length[part] - 8
        for start in range(0, int(last.max()) + 8, 8):
            name[:] = mix(name * np.uint64(0x9E3779B97F4A7C15) + words[places + np.minimum(start, last)])
    return names


def covered(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a range from ``first`` to ``last``, both included; empty ranges count for nothing."""
    some = first <= last
    return np.cumsum(np.bincount(first[some], minlength=size + 1) - np.bincount(last[some] + 1, minlength=size + 1))[:size] > 0


def repeats(data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int) -> Generator[Names, pa.Table, np.ndarray]:
    """Positions in ``data`` of all strings of SPAN bytes that occur twice; texts lie from ``start`` to ``end``.

    Yields the names of each step and is sent the buckets' answers.
    """
    cover = (np.arange(0, int((end - start).max()) + 1, PERIOD)[:, None] + np.array(COVER)).ravel()
    counts = np.searchsorted(cover, end - start - PREFIX, side="right")
    at = np.concatenate([s + cover[:n] for s, n in zip(start, counts)])
    prefixes = fingerprints(data, at, PREFIX)
    names = Names(prefixes, buckets)
    twice = names.twice((yield names))
    at, prefixes = at[twice], prefixes[twice]
    text = np.searchsorted(end, at, side="right")
    first, stop = np.maximum(at - PERIOD + 1, start[text]), np.minimum(at + SPAN, end[text])
    # Surroundings are cut at the ends of a text, so the place of the suffix in them counts too.
    names = Names(mix(fingerprints(data, first, stop - first) + (at - first).astype(np.uint64)), buckets, prefixes)
    answers = yield names
    twice, searched = names.twice(answers), names.searched(answers)
    known = covered(first[twice], stop[twice] - SPAN, len(data))
    at = np.flatnonzero(covered(first[searched], stop[searched] - SPAN, len(data)))
    names = Names(fingerprints(data, at, SPAN), buckets)
    known[at[names.twice((yield names))]] = True
    return np.flatnonzero(known)


class Names:
    """Names of a group, each once, in the order of their buckets.

    Names of surroundings go to the buckets of their suffixes' ``prefixes``, and take these along.
    """

    def __init__(self, names: np.ndarray, buckets: int, prefixes: np.ndarray | None = None):
        self.names, self.place, self.back, self.times = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        self.prefixes = None if prefixes is None else prefixes[self.place]
        bucket = ((self.names if prefixes is None else self.prefixes) >> np.uint64(32)) % np.uint64(buckets)
        self.order = np.argsort(bucket, kind="stable")
        self.buckets, self.first = np.unique(bucket[self.order], return_index=True)

    def _parts(self, values: np.ndarray | None, kind: str) -> pa.Array:
        if values is None or not len(self.first):
            return pa.nulls(len(self.first), pa.binary())
        return pa.array([x.tobytes() for x in np.split(values[self.order].astype(kind), self.first[1:])], pa.binary())

    def packed(self, group: int, step: int) -> pa.Table:
        """A row for each bucket."""
        return pa.table({"group": pa.array([group] * len(self.first), pa.int32()), "bucket": pa.array(self.buckets.astype(np.int32)),
                         "names": self._parts(self.names, SENT_AS[step]), "prefixes": self._parts(self.prefixes, SENT_AS[0])})

    def _told(self, answers: pa.Table, column: str) -> np.ndarray:
        """One bit of the buckets' answers for each name."""
        sizes = np.diff(self.first, append=len(self.names))
        told = np.zeros(len(self.names), dtype=bool)
        for first, size, bits in zip(self.first, sizes, answers.sort_by("bucket").column(column).to_pylist(), strict=True):
            told[self.order[first:first + size]] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=size)
        return told

    def twice(self, answers: pa.Table) -> np.ndarray:
        """Which of the names occur twice, here or, by the buckets' answers, elsewhere."""
        return ((self.times > 1) | self._told(answers, "bits"))[self.back]

    def searched(self, answers: pa.Table) -> np.ndarray:
        """Places of the surroundings that this group is to search, one for each name."""
        return self.place[self._told(answers, "searched")]


def to_search(names: np.ndarray, prefixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which surroundings to search: where those of one prefix differ, each of them in the first group that has it."""
    order = np.lexsort((groups, names, prefixes))
    names, prefixes = names[order], prefixes[order]
    prefix = np.concatenate([[True], prefixes[1:] != prefixes[:-1]])
    new = prefix | np.concatenate([[True], names[1:] != names[:-1]])
    number = np.cumsum(prefix) - 1
    chosen = np.zeros(len(names), dtype=bool)
    chosen[order] = new & (np.bincount(number, weights=new)[number] > 1)
    return chosen


def in_other_groups(sent: DataFrame, step: int) -> DataFrame:
    """Per group and bucket: a bit for each name that tells if another group sent it too.

    For surroundings, a second bit tells if the group is to search them.
    """
    def answer(rows: pa.Table) -> pa.Table:
        parts = rows.column("names").to_pylist()
        names = np.frombuffer(b"".join(parts), dtype=SENT_AS[step])
        ordered = np.sort(names)
        shared = np.isin(names, ordered[1:][ordered[1:] == ordered[:-1]])
        sizes = [len(x) // names.itemsize for x in parts]

        def packed(bits: np.ndarray) -> pa.Array:
            return pa.array([np.packbits(x).tobytes() for x in np.split(bits, np.cumsum(sizes)[:-1])], pa.binary())

        searched = pa.nulls(len(parts), pa.binary())
        if step == SURROUNDINGS:
            prefixes = np.frombuffer(b"".join(rows.column("prefixes").to_pylist()), dtype=SENT_AS[0])
            searched = packed(to_search(names, prefixes, np.repeat(rows.column("group").to_numpy(), sizes)))
        return pa.table({"group": rows.column("group"), "step": pa.array([step] * len(parts), pa.int32()),
                         "bucket": rows.column("bucket"), "bits": packed(shared), "searched": searched})

    return sent.groupBy("bucket").applyInArrow(answer, "group int, step int, bucket int, bits binary, searched binary")


def cut(raw: bytes, places: list[int]) -> tuple[list[list[int]], bytes]:
    """The maximal runs covered by SPAN bytes from each place on, and what is left without them."""
    runs, left, at = [], [], 0
    for start in places:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = start + SPAN
        else:
            runs.append([start, start + SPAN])
    for start, end in runs:
        left.append(raw[at:start])
        at = end
    return runs, b"".join([*left, raw[at:]])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, ``n_bytes``, ``removed`` (start and end of each maximal run) and ``kept`` (binary)."""
    rows = docs.select(docs[doc_id].alias("doc_id"), empty_text(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups, buckets = max(FEWEST, size // GROUP_BYTES), max(FEWEST, size // BUCKET_BYTES)
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int")).groupBy("group")

    def searched(rows: pa.Table, answers: pa.Table | None, steps: int):
        """The group's texts and what the search gives after ``steps`` answers."""
        raw = [x.encode() for x in rows.column("text").to_pylist()]
        end = np.cumsum([len(x) for x in raw], dtype=np.int64)
        start = np.concatenate([[0], end[:-1]]).astype(np.int64)
        search = repeats(np.frombuffer(b"".join(raw), dtype=np.uint8), start, end, buckets)
        found = next(search)
        for step in range(steps):
            try:
                found = search.send(answers.filter(pa.compute.equal(answers.column("step"), step)))
            except StopIteration as end_of_search:
                found = end_of_search.value
        return raw, start, end, found

    def names(step: int):
        def send(rows: pa.Table, answers: pa.Table | None = None) -> pa.Table:
            return searched(rows, answers, step)[-1].packed(rows.column("group")[0].as_py(), step)
        return send if step else lambda rows: send(rows)

    def removed(rows: pa.Table, answers: pa.Table) -> pa.Table:
        raw, start, end, at = searched(rows, answers, len(SENT_AS))
        done = [cut(x, (at[a:b] - s).tolist()) for x, s, a, b in zip(raw, start, *np.searchsorted(at, [start, end]))]
        return pa.table({"doc_id": rows.column("doc_id"), "n_bytes": pa.array(end - start),
                         "removed": pa.array([x for x, _ in done], pa.list_(pa.list_(pa.int64()))),
                         "kept": pa.array([x for _, x in done], pa.binary())})

    # Every step deals the same texts to the same groups, so Spark moves them once.
    sent = "group int, bucket int, names binary, prefixes binary"
    answers = in_other_groups(dealt.applyInArrow(names(0), sent), 0)
    for step in range(1, len(SENT_AS)):
        answers = answers.union(in_other_groups(dealt.cogroup(answers.groupBy("group")).applyInArrow(names(step), sent), step))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.cogroup(answers.groupBy("group")).applyInArrow(
        removed, f"doc_id {kind}, n_bytes long, removed array<array<long>>, kept binary")


def document_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digest of every document after repeated passages are removed."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
