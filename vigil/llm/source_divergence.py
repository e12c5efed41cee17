"""Which sources of a language speak differently, and by which terms.

For every source the audit compares the share that each term has in it with the share in another source
(``pair`` rows) and in the whole language (``term`` rows).  Shares are whole billionths and all arithmetic is
exact, so reruns agree to the last digit.

Terms are text, and most of them never reach the report.  So tasks count terms as they read, and what is
shuffled is a 64-bit digest with its counts.  The texts stay behind in the stored counts.  The least and the
greatest text of each digest show where two terms share one; those terms are told apart by text.  For the
terms of the report, text is joined back at the end.

Null texts, languages and sources count as empty ones.  Repeated rows count each time.  Groups without any
term take part in the comparison of sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.tables import empty_text, read_table, slices, stored

# A term is a run of letters A-Z and characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Distinct terms that a task counts before it hands them on.
HELD_TERMS = 600_000
# Cells of the table of terms by sources that are worked on at a time.
CELLS = 1 << 20


def terms(text: str) -> list[bytes]:
    """All terms of the text as UTF-8, in order."""
    return text.encode().translate(TERM_BYTES).split()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; one row without a term for every group met."""
    groups, held = {}, 0

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in groups.items():
            words = [None, *uses]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array([source] * len(words)), pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array([0, *uses.values()], pa.int64()), pa.array([0, *map(documents.__getitem__, uses)], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        groups.clear()

    for batch in slices(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            uses, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            held -= len(uses)
            found = terms(text)
            uses.update(found)
            documents.update(set(found))
            held += len(uses)
        if held > HELD_TERMS:
            yield from handed_on()
            held = 0
    yield from handed_on()


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), in two steps so that nothing exceeds 64 bits."""
    whole, rest = np.divmod((count + 1) * 10**4, total)
    return 1 + whole * 10**5 + rest * 10**5 // total


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / q)."""
    return (p - q) ** 2 // q


def told_apart(parts: DataFrame) -> tuple[DataFrame, list[str]]:
    """The counts and the columns that tell their terms apart.

    That is ``key``, the digest, alone unless terms share one.  If any do, ``split`` is added: their text, and
    empty for all other terms.
    """
    shared = (parts.where("term is not null").groupBy("key").agg(F.min("term").alias("_least"), F.max("term").alias("_greatest"))
              .where("_least != _greatest").select("key", F.lit(True).alias("_shared")))
    shared = stored(shared)
    if shared.isEmpty():
        return parts, ["key"]
    return (parts.join(shared, "key", "left")
            .withColumn("split", F.when(F.col("_shared"), F.col("term")).otherwise("")).drop("_shared")), ["key", "split"]


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Columns ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item``, ``value`` and ``rank``.

    The table of groups goes to every task: it has one row per source of a language, where the report has one
    for every pair of them.
    """
    spark = docs.sparkSession
    texts = docs.select(*(empty_text(c).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    parts, term_keys = told_apart(stored(
        texts.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long").withColumn("key", digest("term"))))
    groups = parts.select("lang", "source").distinct()
    # Counts are dealt out once, by term; both groupings find their rows together.
    counts = (parts.where("n > 0").select("lang", *term_keys, "source", "n", "docs")
              .repartition("lang", *term_keys).groupBy("lang", *term_keys, "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = stored(counts.groupBy("lang", *term_keys)
                  .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
                  .where(F.col("docs") >= MIN_DOCUMENTS)
                  .select("lang", "key", (F.col("split") if "split" in term_keys else F.lit("")).alias("split"), "uses"))

    sizes = {r["lang"]: r["n"] for r in kept.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    used = kept.select("lang", F.explode("uses").alias("u")).groupBy("lang", "u.source").agg(F.sum("u.n").alias("n"))
    totals: dict[str, dict[str, int]] = {}
    for row in groups.join(used, ["lang", "source"], "left").orderBy("lang", "source").collect():
        totals.setdefault(row["lang"], {})[row["source"]] = row["n"] or 0

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {x: np.zeros((len(totals[x]), len(totals[x])), np.int64) for x in sizes}
        for batch in batches:
            for language in batch.column("lang").unique().to_pylist():
                rows = batch.filter(pa.compute.equal(batch.column("lang"), language))
                names = pa.array(list(totals[language]))
                total = np.array(list(totals[language].values()), np.int64)
                step = max(1, CELLS // len(names))
                for start in range(0, rows.num_rows, step):
                    part = rows.slice(start, step)
                    uses = part.column("uses")
                    lengths = pa.compute.list_value_length(uses).to_numpy()
                    where = pa.compute.index_in(uses.flatten().field("source"), names).to_numpy()
                    count = np.zeros((part.num_rows, len(names)), np.int64)
                    count[np.repeat(np.arange(part.num_rows), lengths), where] = uses.flatten().field("n").to_numpy()
                    p = share(count, total + sizes[language])
                    for other in range(len(names)):
                        sums[language][:, other] += gap(p, p[:, other, None]).sum(axis=0)
                    q = share(count.sum(axis=1), total.sum() + sizes[language])[:, None]
                    term, group = np.nonzero((count > 0) & (p > q))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(term), pa.string()), names.take(pa.array(group)), pa.nulls(len(term), pa.string()),
                         part.column("key").take(pa.array(term)), part.column("split").take(pa.array(term)),
                         pa.array(gap(p, q)[term, group])], ["lang", "source", "other", "key", "split", "value"])
        for language, table in sums.items():
            names = list(totals[language])
            one, other = map(np.ravel, np.indices(table.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(one), pa.string()), pa.array([names[i] for i in one], pa.string()),
                 pa.array([names[i] for i in other], pa.string()), pa.nulls(len(one), pa.int64()), pa.nulls(len(one), pa.string()),
                 pa.array(table.ravel())], ["lang", "source", "other", "key", "split", "value"])

    values = stored(kept.mapInArrow(compared, "lang string, source string, other string, key long, split string, value long"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    pairs = [(x, a, b) for x, names in totals.items() for a in names for b in names if a != b]
    summed = values.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pair = (spark.createDataFrame(pairs, "lang string, source string, item string").join(summed, ["lang", "source", "item"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
            .withColumn("rank", F.row_number().over(order)))

    # The value of rank TOP_TERMS is the same whichever way ties are ordered; only terms that reach it need their text.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    best = values.where("other is null").select("lang", "source", "key", "split", "value")
    border = (best.withColumn("_place", F.row_number().over(by_value)).where(F.col("_place") <= TOP_TERMS)
              .groupBy("lang", "source").agg(F.min("value").alias("_border")))
    best = stored(best.join(border, ["lang", "source"]).where("value >= _border").drop("_border"))
    named = (parts.where("term is not null").select(*term_keys, "term")
             .join(best.select(*term_keys).distinct(), term_keys).distinct())
    term = (best.join(named, term_keys)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS))
    return pair.union(term)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
