"""The audit of sources against a plain count in whole numbers of any size."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(docs):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang in documents:
        kept = [x for x, n in documents[lang].items() if n >= 3]
        sources = [s for x, s in uses if x == lang]

        def shares(count):
            total = sum(count[x] for x in kept) + len(kept)
            return {x: 1 + 10**9 * (count[x] + 1) // total for x in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pair = [(-sum((p[s][x] - p[o][x]) ** 2 // p[o][x] for x in kept), o.encode()) for o in sources if o != s]
            term = [(-((p[s][x] - q[x]) ** 2 // q[x]), x.encode()) for x in kept if uses[lang, s][x] and p[s][x] > q[x]]
            for part, rows in (("pair", sorted(pair)), ("term", sorted(term)[:source_divergence.TOP_TERMS])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(rows, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    words = ["Alpha", "beta", "GAMMA", "straße", "ÉCOLE", "日本", "z", "it's", "x-ray", "é", "🙂"] + [f"w{chr(97 + i % 26)}{'q' * (i // 26)}" for i in range(300)]
    made = [(" ".join(words[(i * 7 + j * j) % len(words)] for j in range(i % 60)), "en" if i % 5 else "fr", f"s{i % 4}") for i in range(160)]
    # Null and empty columns, a language without kept terms, a source without terms, a repeated row, one very long text.
    return made + [(None, "en", "s9"), ("alpha beta", None, None), ("", "de", "a"), ("eins zwei", "de", "b"), made[7], ("alpha " * 50_000, "en", "s1")]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda x: F.xxhash64(x) % 20])
def test_audit_equals_brute_force(spark, rows, digest, monkeypatch):
    """Also with digests that many terms share, and with counts handed on often."""
    monkeypatch.setattr(source_divergence, "TOP_TERMS", 25)
    monkeypatch.setattr(source_divergence, "CELLS", 64)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, value int, term string")
    found = source_divergence.source_divergence(docs.repartition(3), digest=digest).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
