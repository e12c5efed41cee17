"""Jobs scoring candidate models and gating which model a node serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import evaluation as ev
from vigil.session import ensure_utc
from vigil.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, data_dir)


def annotation_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-truth boxes as corner coordinates relative to the image."""
    return ev.annotation_corners(_tables(spark, data_dir).annotations)


def detection_map50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision at IoU 0.5 of every candidate model on its node's validation images."""
    t = _tables(spark, data_dir)
    return ev.map50(t.predictions, t.annotations)


def best_so_far_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates accepted only when they tie or beat the baseline and every earlier candidate."""
    t = _tables(spark, data_dir)
    return ev.best_so_far(ev.map50(t.predictions, t.annotations))


def model_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's model rounds with decisions, the served model and the best score so far."""
    t = _tables(spark, data_dir)
    scores = ev.map50(t.predictions, t.annotations)
    return ev.acceptance_track(scores, ev.best_so_far(scores))


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which object classes each model mixes up, misses or invents on its node's validation images."""
    t = _tables(spark, data_dir)
    return ev.class_confusion(t.predictions, t.annotations)
