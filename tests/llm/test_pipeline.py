"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_ends_in_token_ids_of_documents(spark, sf001_dir):
    found = corpus_pipeline.run(spark, sf001_dir).toPandas()
    known = {r.doc_id for r in spark.read.parquet(f"{sf001_dir}/documents.parquet").select("doc_id").collect()}
    assert list(found.columns) == ["doc_id", "n_tokens", "ids"] and len(found) > 0 and set(found.doc_id) < known
    assert (found.ids.map(len) == 4 * found.n_tokens).all()
