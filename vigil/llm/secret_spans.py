"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The patterns find assignments, access keys and long hexadecimal strings.  The random field reads the
tokens around every digit, slash, underscore or equals sign and tags them as the begin or inside of a
secret, or outside.  Plain words elsewhere are outside by definition, so a long text costs one scan.
It uses the shape of a token, its neighbours and features of the whole text, is fitted on at most
FIT_WINDOWS windows whose truth is what the patterns find, and is decoded by Viterbi.

Null texts are empty and have no spans.  Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigil.llm.tables import by_slice, empty_text, read_table, stored

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "model")

# Windows of text that the random field is fitted on, at most.
FIT_WINDOWS = 1500
# Characters of context on either side of a marked one.
CONTEXT = 60
# Least length of a span that only the random field finds.
LEAST_SECRET = 12
OUTSIDE, BEGIN, INSIDE = range(3)

MARK = re.compile(r"[0-9=/_+]")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]|[=]")
KEYWORD = re.compile(r"pass|pwd|secret|token|key|auth|cred", re.I)
SHAPES = [re.compile(x) for x in (
    r"[0-9]", r"[a-z]", r"[A-Z]", r"[0-9]+\Z", r"[0-9a-f]+\Z", r"[A-Z0-9]+\Z", r"[a-z]+\Z", r"[A-Za-z]+\Z",
    r"AKIA", r"[+/_-]", r"(?:.*?[0-9][A-Za-z]){2}", r"[=:]\Z", r"[\"']\Z", r"[^A-Za-z0-9]\Z")]
LENGTHS = (4, 8, 12, 16, 20, 32)
OWN = len(SHAPES) + len(LENGTHS) + 1
FEATURES = 4 * OWN + 3


def base_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of what the patterns find."""
    found = [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12] \
        if "=" in text or ":" in text else []
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def marked_windows(text: str) -> list[tuple[int, int]]:
    """Stretches of text around marked characters, cut at white space, apart from each other."""
    out: list[tuple[int, int]] = []
    at = 0
    while mark := MARK.search(text, at):
        start, end = max(mark.start() - CONTEXT, 0), min(mark.start() + CONTEXT, len(text))
        while start > 0 and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
        at = max(end - CONTEXT // 2, mark.end())
    return out


def token_features(window: str, file_bits: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Token spans and their binary features: own shape, the two tokens before, the next, and the text's."""
    spans = [m.span() for m in TOKEN.finditer(window)]
    own = np.zeros((len(spans) + 3, OWN), dtype=np.float32)
    for i, (a, b) in enumerate(spans):
        word = window[a:b]
        own[i + 2] = [*(x.match(word) is not None if x.pattern[-1] == "Z" else x.search(word) is not None for x in SHAPES),
                      *(b - a >= n for n in LENGTHS), KEYWORD.search(word) is not None]
    n = len(spans)
    rest = np.tile(np.array([file_bits & 1, file_bits >> 1 & 1, 1], dtype=np.float32), (n, 1))
    return spans, np.hstack([own[2:n + 2], own[1:n + 1], own[:n], own[3:n + 3], rest])


def fit(windows: list[tuple[str, int, list[tuple[int, int]]]], steps: int = 80, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights of greatest conditional likelihood, by gradient steps.

    ``windows`` holds text, text features and the true secrets.  All windows advance side by side.
    """
    emit, move = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    move[OUTSIDE, INSIDE] = -1e3  # a secret starts with its begin
    if not windows:
        emit[-1, OUTSIDE] = 1.0
        return emit, move
    parts = [token_features(text, bits) for text, bits, _ in windows]
    longest = max(len(s) for s, _ in parts)
    x = np.zeros((len(parts), longest, FEATURES), dtype=np.float32)
    truth = np.full((len(parts), longest), OUTSIDE)
    real = np.zeros((len(parts), longest), dtype=bool)
    for i, ((spans, features), (_, _, secrets)) in enumerate(zip(parts, windows)):
        x[i, :len(spans)], real[i, :len(spans)] = features, True
        for a, b in secrets:
            inside = [j for j, (s, e) in enumerate(spans) if s >= a and e <= b]
            truth[i, inside] = INSIDE
            truth[i, inside[:1]] = BEGIN
    flat, goal = x.reshape(-1, FEATURES), np.eye(3)[truth] * real[:, :, None]
    pairs = np.einsum("ita,itb->ab", goal[:, :-1], goal[:, 1:])
    seen = [np.zeros_like(emit), np.zeros_like(move)]
    for _ in range(steps):
        score = (flat @ emit).reshape(*truth.shape, 3) * real[:, :, None]
        step = np.exp(move)
        ahead, behind = np.empty_like(score), np.ones_like(score)
        potential = np.exp(score - score.max(axis=2, keepdims=True))
        ahead[:, 0] = potential[:, 0] * [1, 1, 0]
        for t in range(1, longest):
            ahead[:, t] = (ahead[:, t - 1] @ step) * potential[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * potential[:, t + 1]) @ step.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        state = ahead * behind
        state = state / state.sum(axis=2, keepdims=True) * real[:, :, None]
        both = ahead[:, :-1, :, None] * step * (behind * potential)[:, 1:, None, :]
        both = both / both.sum(axis=(2, 3), keepdims=True) * real[:, 1:, None, None]
        for weights, total, gradient in ((emit, seen[0], flat.T @ (goal - state).reshape(-1, 3) - 0.1 * emit),
                                         (move, seen[1], pairs - both.sum(axis=(0, 1)))):
            total += gradient ** 2
            weights += rate * gradient / np.sqrt(total + 1e-8)
        move[OUTSIDE, INSIDE] = -1e3
    return emit, move


def viterbi(score: np.ndarray, move: np.ndarray) -> list[int]:
    """The best sequence of tags for one window."""
    best, back = score[0] + [0, 0, -1e3], []
    for row in score[1:]:
        through = best[:, None] + move
        back.append(through.argmax(axis=0))
        best = through.max(axis=0) + row
    tags = [int(best.argmax())]
    for pointer in reversed(back):
        tags.append(int(pointer[tags[-1]]))
    return tags[::-1]


def model_spans(window: str, file_bits: int, weights: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int]]:
    """Secrets that the random field sees in a window."""
    spans, features = token_features(window, file_bits)
    out: list[tuple[int, int]] = []
    if not spans:
        return out
    for (a, b), tag in zip(spans, viterbi(features @ weights[0], weights[1])):
        if tag == BEGIN or (tag == INSIDE and not out):
            out.append((a, b))
        elif tag == INSIDE:
            out[-1] = (out[-1][0], b)
    return [(a, b) for a, b in out if b - a >= LEAST_SECRET and MARK.search(window, a, b)]


def scan_text(text: str) -> tuple[list[list[int]], list[dict], int]:
    """What the patterns find in a text, the windows the random field will read, and the text's features."""
    base, cuts = [[*x] for x in base_spans(text)], marked_windows(text)
    bits = (1 if cuts and KEYWORD.search(text) else 0) | (2 if len(cuts) * 200 > len(text) else 0)
    return base, [{"at": s, "part": text[s:e]} for s, e in cuts], bits


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One pass over the texts: what the patterns find, and the windows the random field will read."""
    def work(b: pa.RecordBatch) -> pa.RecordBatch:
        base, windows, bits = zip(*map(scan_text, b.column("text").to_pylist()))
        return pa.RecordBatch.from_arrays([
            b.column("doc_id"), pa.array(base, pa.list_(pa.list_(pa.int64()))),
            pa.array(windows, pa.list_(pa.struct([("at", pa.int64()), ("part", pa.string())]))),
            pa.array(bits, pa.int32())], ["doc_id", "base", "windows", "bits"])
    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(docs[doc_id].alias("doc_id"), empty_text(text).alias("text"))
            .mapInArrow(by_slice(work), f"doc_id {kind}, base array<array<long>>, "
                        "windows array<struct<at: long, part: string>>, bits int"))


def fit_on(scanned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the random field on the first FIT_WINDOWS short windows in hash order."""
    rows = (scanned.select("base", "bits", F.explode("windows").alias("w"))
            .where(F.length("w.part") <= 4 * CONTEXT)
            .select("bits", "w.part", F.expr(
                "transform(filter(base, s -> s[0] >= w.at and s[2] <= w.at + length(w.part)), "
                "s -> array(s[3] - w.at, s[2] - w.at))").alias("secrets"))
            .orderBy(F.xxhash64("part"), "part", "bits").limit(FIT_WINDOWS).collect())
    return fit([(r["part"], r["bits"], [tuple(s) for s in r["secrets"]]) for r in rows])


def text_spans(base: list[list[int]], windows: list[dict], bits: int, weights: tuple[np.ndarray, np.ndarray]) -> list[list[int]]:
    """(start, kind, end) of all secrets of a text; the random field adds spans beside those of the patterns."""
    spans = [[s, k, e] for s, k, e, _ in base]
    for w in windows:
        for s, e in model_spans(w["part"], bits, weights):
            s, e = s + w["at"], e + w["at"]
            if all(e <= x or s >= y for x, _, y, _ in base):
                spans.append([s, KINDS.index("model"), e])
    return sorted(spans)


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``found``: (start, kind, end) of all secrets, by start, then kind."""
    scanned = stored(scan(docs, doc_id, text))
    weights = scanned.sparkSession.sparkContext.broadcast(fit_on(scanned))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = zip(*(b.column(c).to_pylist() for c in ("base", "windows", "bits")))
            found = [text_spans(*row, weights.value) for row in rows]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found, pa.list_(pa.list_(pa.int64())))], ["doc_id", "found"])

    kind = scanned.schema["doc_id"].dataType.simpleString()
    return scanned.mapInArrow(work, f"doc_id {kind}, found array<array<long>>")


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a fixed word; null texts stay null."""
    scanned = stored(scan(docs.select(F.lit(0).alias("_id"), text), "_id", text))
    weights = docs.sparkSession.sparkContext.broadcast(fit_on(scanned))

    @F.pandas_udf(StringType())
    def cleaned(texts: pd.Series) -> pd.Series:
        def one(x: str | None) -> str | None:
            if not x:
                return x
            spans = text_spans(*scan_text(x), weights.value)
            return redact(x, [(s, e) for s, _, e in spans]) if spans else x
        return texts.map(one)
    return docs.withColumn(text, cleaned(text))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets of every document."""
    names = "array('assign', 'access', 'hex', 'model')"
    said = f"concat_ws(',', transform({{}}, s -> concat_ws(':', {names}[cast(s[1] as int)], s[0], s[2])))"
    counts = [F.expr(f"cast(size(filter(found, s -> s[1] = {k})) as long)").alias(f"n_{KINDS[k]}") for k in range(3)]
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(F.expr(said.format("filter(found, s -> s[1] < 3)")), 256).alias("base_sha256"),
        F.expr(said.format("found")).alias("spans"))


def redact(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with every secret replaced by a fixed word."""
    out, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            out += [text[at:max(start, at)], "[secret]" if start >= at else ""]
            at = end
    return "".join([*out, text[at:]])
