"""Continuous best-so-far gate over arriving candidate predictions.

New predictions touch their model, whose score is computed again from all its predictions.  The gate compares one
score per model, so it runs over the stored scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import evaluation as ev
from vigil.session import ensure_utc, materialize, run_folder
from vigil.sources.tables import read_stream, read_table
from vigil.streaming.revisions import Input, Results, by_hash, run_revised


def best_score_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read predictions as a stream; return whether each candidate is accepted.

    Given the ``folder`` of an earlier run, it goes on from that run's checkpoint.
    """
    ensure_utc(spark)
    results = Results(folder or run_folder(spark, "best_score_stream"), ("model_id",))
    annotations = read_table(spark, data_dir, "annotations")

    def compute(new, stored):
        touched = materialize(new.predictions.select("model_id").distinct())
        return touched, ev.map50(stored.predictions.join(touched, "model_id", "left_semi"), annotations)

    run_revised({"predictions": Input(read_stream(spark, data_dir, "predictions"), ("pred_id",), by_hash("model_id"))}, results, compute)
    return ev.best_so_far(results.current(spark)).select("model_id", "node_id", "round", "accepted")
