"""From raw documents to token ids: filter, remove near duplicates, redact, mix, encode.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  It works on all that the stage before
it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.byte_bpe import encode_texts
from vigil.llm.mixing import mixed
from vigil.llm.near_duplicates import one_of_each
from vigil.llm.quality_rules import kept_documents
from vigil.llm.secret_spans import without_secrets
from vigil.llm.tables import read_table, tokenizer_dir
from vigil.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with the texts labelled good as trusted target."""
    return kept_documents(docs, read_table(spark, data_dir, "labels").where("quality = 1"))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced; ``n_chars`` follows the text."""
    clean = without_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    ranks = os.path.join(tokenizer_dir(), "byte_bpe_50k.tiktoken")
    return encode_texts(docs, ranks).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [("quality rules", quality), ("near duplicates", deduplicate), ("secrets", redact_secrets),
          ("source mix", mix), ("token ids", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
