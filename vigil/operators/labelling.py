"""Rows the labeller sees and their rule flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.detections import (CAMERA, frame_zone_evaluations, mark_hits,
                                        person_filter, sentinel_rows)
from vigil.operators.rules import RuleSet

RAW_COLUMNS = ["site_id", "device_id", "frame_seq", "zone", "det_id", "ts", "roi_id",
               "label_type", "confidence", "keypoints", "box_x1", "box_y1", "box_x2", "box_y2"]
LABELLED_COLUMNS = ["site_id", "device_id", "frame_seq", "zone", "det_id", "ts", "flags"]


def labelling_input(frames: DataFrame, zones: DataFrame, detections: DataFrame) -> DataFrame:
    """Persons with a time plus sentinels, with flat box columns.

    ``zone`` is the person's ``roi_id`` or the sentinel's evaluated zone;
    ``det_id`` is null for sentinels.  (frame_seq, zone, det_id) is unique.
    """
    persons = person_filter(detections)
    people = (persons.filter(F.col("ts").isNotNull())
              .withColumn("zone", F.col("roi_id")))
    sentinels = (sentinel_rows(mark_hits(frame_zone_evaluations(frames, zones), persons))
                 .withColumn("det_id", F.lit(None).cast("long")))
    return people.select(*RAW_COLUMNS).unionByName(sentinels.select(*RAW_COLUMNS))


def apply_labels(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the ``flags`` map of the local rules and keep the labelled columns."""
    return raw.select(*[c for c in LABELLED_COLUMNS if c != "flags"], rules.flags().alias("flags"))


def label_detections(frames: DataFrame, zones: DataFrame, detections: DataFrame,
                     rules: RuleSet) -> DataFrame:
    return apply_labels(labelling_input(frames, zones, detections), rules)


def rule_condition_checks(persons: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per person and local rule with each condition's outcome.

    The rules are few and fixed, so the fan-out is an ``explode`` of an array
    of per-rule structs built from literals: no join and no shuffle.
    """
    per_rule = [
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.label).alias("label"),
                 r.label_ok().alias("label_ok"), r.confidence_ok().alias("confidence_ok"),
                 r.zone_ok().alias("zone_ok"), r.pose_ok().alias("pose_ok"),
                 r.distance().alias("distance"), r.flag().alias("flag"))
        for r in rules.local
    ]
    if not per_rule:
        return persons.sparkSession.createDataFrame(
            [], "det_id bigint, rule_id int, label string, label_ok boolean, confidence_ok boolean,"
                " zone_ok boolean, pose_ok boolean, distance double, flag int")
    return (persons.select("det_id", F.explode(F.array(*per_rule)).alias("r"))
            .select("det_id", "r.rule_id", "r.label", "r.label_ok", "r.confidence_ok",
                    "r.zone_ok", "r.pose_ok", "r.distance", "r.flag"))


def device_flags(flags: str, device: str) -> F.Column:
    """Rename flag keys to ``{label}_{device}``."""
    return F.transform_keys(F.col(flags), lambda k, v: F.concat(k, F.lit("_"), F.col(device)))


__all__ = ["CAMERA", "labelling_input", "apply_labels", "label_detections",
           "rule_condition_checks", "device_flags"]
