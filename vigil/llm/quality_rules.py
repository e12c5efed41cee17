"""Rule-based quality filter: countable defects, then a hashed n-gram likelihood ratio.

Every document gets counts of typical defects (symbols, repeated lines, repeated word windows).
Those that pass the hard limits are judged by language: words and word pairs are hashed into
buckets, two multinomials are estimated over the buckets (trusted texts, and the whole corpus), and
the mean log-likelihood ratio per n-gram is compared with a threshold.  The number of buckets follows the
square root of the corpus size, much as the number of distinct words does, so that a rare n-gram meets few
common ones in a large corpus too.  The threshold is what nearly all trusted texts reach themselves; it moves
with the ratios as the corpus grows.  All of it is DataFrame functions; the ratios are a table of arrays that the
n-grams are joined to.

Null texts count as texts without words.  Repeated rows are judged each on its own, alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import empty_text, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Buckets for each square root of a byte of text, at least LEAST_BUCKETS; words and word pairs have half of them each.
ROOT_BUCKETS = 24
LEAST_BUCKETS = 1 << 16
# Ratios in one row of the table, four bytes each.
ROW_BUCKETS = 1 << 10
# Buckets whose ratios are sent to every executor, at most (128 MB); with more, both sides of the join are shuffled.
BROADCAST_BUCKETS = 1 << 25
# Trusted ids that are sent to every executor, at most; with more, the documents' texts are shuffled to them.
BROADCAST_IDS = 2_000_000
# Share of the trusted texts that may lie below the threshold, and how far below that share's ratio it is set.
TRUSTED_BELOW = 0.005
MARGIN = 0.1
# Occurrences added to the trusted and to the expected count of a bucket.
PRIOR = 10.0
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def with_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_words``, the words of the whole text, and ``_hashes``, their 64-bit hashes."""
    return (docs.withColumn("_words", F.regexp_extract_all(empty_text(text), F.lit(WORD), F.lit(0)))
            .withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))
            .withColumn("_next", F.expr("slice(_hashes, 2, greatest(size(_hashes), 1))")))


def repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that the text holds twice or more.

    Windows are sorted by hash with their position in the low bits, so equal windows are
    neighbours; the positions found are sorted again and their windows' union is measured.
    """
    low = F.expr("shiftleft(1L, cast(ceil(log2(size(_hashes) + 2)) as int)) - 1")
    pairs = F.expr("zip_with(_hashes, _next, (a, b) -> xxhash64(a, b))")
    keys = F.expr("""sort_array(slice(transform(
        zip_with(_pairs, slice(_next, 2, greatest(size(_next), 1)), (a, b) -> a ^ shiftleft(b, 9) ^ shiftrightunsigned(b, 5)),
        (k, i) -> (k & ~_low) | i), 1, greatest(size(_hashes) - 2, 0)))""")
    equal = F.expr("""filter(zip_with(_keys, slice(_keys, 2, greatest(size(_keys), 1)),
        (a, b) -> if((a ^ b) <= _low and (a ^ b) >= 0, shiftleft(a & _low, 32) | (b & _low), null)), p -> p is not null)""")
    starts = F.expr("""sort_array(array_distinct(flatten(transform(_equal,
        p -> array(shiftright(p, 32), p & 4294967295L)))))""")
    union = F.expr("""aggregate(zip_with(_starts, slice(_starts, 2, greatest(size(_starts), 1)),
        (a, b) -> least(3L, coalesce(b - a, 3L))), 0L, (a, b) -> a + b)""")
    return (df.withColumn("_low", low).withColumn("_pairs", pairs).withColumn("_keys", keys).withColumn("_equal", equal)
            .withColumn("_starts", starts).withColumn("n_repeat_words", union)
            .drop("_low", "_pairs", "_keys", "_equal", "_starts"))


def defect_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of words, characters in words, symbols, repeated lines and repeated words."""
    lines = F.expr(r"filter(split(_text, '\n', -1), x -> x rlike '[^\\x20\\x09-\\x0D]')")
    counted = (df.withColumn("_text", empty_text(text))
               .withColumn("_lines", lines)
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", F.regexp_count("_text", F.lit(SYMBOL)).cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .drop("_text", "_lines"))
    return repeated_words(counted)


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Buckets for a corpus of this size, a whole number of table rows."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(LEAST_BUCKETS, math.ceil(ROOT_BUCKETS * math.sqrt(size) / ROW_BUCKETS / 2) * ROW_BUCKETS * 2)


def ngram_buckets(buckets: int) -> Column:
    """Bucket numbers of all words and all neighbouring pairs of words.

    Explode them with explode_outer and from a column of their own: Spark then compiles that step, and puts
    no filter on empty arrays before it, which would compute them twice.
    """
    half = buckets // 2
    return F.expr(f"""concat(transform(_hashes, a -> pmod(a, {half}L)),
        zip_with(slice(_hashes, 1, greatest(size(_hashes) - 1, 0)), _next,
            (a, b) -> {half}L + pmod(shiftrightunsigned(a, 20) ^ shiftrightunsigned(b, 3), {half}L)))""")


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log ratios of the trusted to the raw multinomial: column ``_row`` and an array of ROW_BUCKETS ``_ratios``.

    The raw counts cover every document, the trusted ones all documents with an id in ``trusted``.  PRIOR keeps
    buckets with little evidence close to a ratio of one.
    """
    ids = trusted.select(F.col(doc_id).alias("_trusted")).where("_trusted is not null").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    counts = stored(with_words(docs.select(doc_id, text).join(ids, F.col(doc_id) == F.col("_trusted"), "left"), text)
                    .select(F.col("_trusted").isNotNull().cast("long").alias("_good"), ngram_buckets(buckets).alias("_all"))
                    .select("_good", F.explode_outer("_all").alias("_b"))
                    .where("_b is not null").groupBy("_b").agg(F.count("*").alias("raw"), F.sum("_good").alias("good")))
    raw, good = counts.agg(F.sum("raw"), F.sum("good")).first()
    share = (good or 0) / max(raw or 0, 1)
    ratio = F.log((F.col("good") + PRIOR) / (F.col("raw") * share + PRIOR))
    filled = docs.sparkSession.range(buckets).withColumnRenamed("id", "_b").join(counts, "_b", "left")
    return (filled.groupBy(F.floor(F.col("_b") / ROW_BUCKETS).alias("_row"))
            .agg(F.sort_array(F.collect_list(F.struct("_b", F.coalesce(ratio, F.lit(0.0)).cast("float").alias("r")))).alias("_all"))
            .select("_row", F.col("_all.r").alias("_ratios")))


def text_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``_key``, the hash of a text, ``_n``, its n-grams, and ``ngram_ratio``, their mean log ratio.

    Copies of a text add the same n-grams again, which leaves their mean as it is.  Texts without words
    have no row.  Ratios are added as whole millionths: they add up to the same sum in any order.
    """
    buckets = bucket_count(docs, text)
    ratios = stored(log_ratios(docs, trusted, buckets, doc_id, text))
    ngrams = (with_words(docs.select(text), text)
              .select(F.xxhash64(empty_text(text)).alias("_key"), ngram_buckets(buckets).alias("_all"))
              .select("_key", F.size("_all").alias("_n"), F.explode_outer("_all").alias("_b"))
              .select("_key", "_n", F.expr(f"shiftright(_b, {ROW_BUCKETS.bit_length() - 1})").alias("_row"),
                      F.expr(f"cast(_b & {ROW_BUCKETS - 1} as int)").alias("_place")))
    ratio = F.round(F.get("_ratios", "_place") * 1e6).cast("long")
    return stored(ngrams.join(F.broadcast(ratios) if buckets <= BROADCAST_BUCKETS else ratios, "_row")
                  .groupBy("_key", "_n").agg((F.sum(ratio) / F.count("*") / 1e6).alias("ngram_ratio")))


def least_ratio(ratios: DataFrame, docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> float:
    """The threshold: MARGIN below the ratio, in thousandths, that all but TRUSTED_BELOW of the trusted texts reach.

    Texts of fewer than MIN_WORDS words don't count.  Without any others, no text is judged by its ratio.
    """
    texts = docs.select(doc_id, F.xxhash64(empty_text(text)).alias("_key")).join(trusted.select(doc_id).distinct(), doc_id, "left_semi")
    # Ratios are logarithms, so a few thousand rows hold them all.
    found = (ratios.where(F.col("_n") >= 2 * MIN_WORDS - 1).join(texts, "_key")
             .groupBy(F.floor(F.col("ngram_ratio") * 1000).alias("at")).agg(F.count("*").alias("n")).orderBy("at").collect())
    below, allowed = 0, TRUSTED_BELOW * sum(row["n"] for row in found)
    for row in found:
        below += row["n"]
        if below > allowed:
            return row["at"] / 1000 - MARGIN
    return -math.inf


def quality_verdicts(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the defect counts, ``base_failed``, ``ngram_ratio`` and ``kept`` to every document.

    ``ngram_ratio`` is the mean log ratio over a document's n-grams (0 without words).  A document
    is kept if it passes the hard limits and its ratio is at least the threshold.
    """
    counted = (defect_counts(with_words(docs, text), text).withColumn("_key", F.xxhash64(empty_text(text)))
               .drop("_words", "_hashes", "_next"))
    ratios = text_ratios(docs, trusted, doc_id, text)
    least = least_ratio(ratios, docs, trusted, doc_id, text)
    return (counted.join(ratios, "_key", "left")
            .withColumn("ngram_ratio", F.coalesce("ngram_ratio", F.lit(0.0)))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("ngram_ratio") >= least))
            .select(*docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "ngram_ratio", "base_failed", "kept"))


def kept_documents(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    rows = docs.select(F.struct("*").alias("_row"), docs[doc_id].alias(doc_id), docs[text].alias(text))
    judged = quality_verdicts(rows, trusted, doc_id, text)
    # A filter on the verdict would be pushed down and repeat all the expressions behind it.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("_row"))).alias("_row")).select("_row.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with the texts labelled good as trusted target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality_verdicts(docs, good).drop("text")
