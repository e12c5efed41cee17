"""Jobs of the labelling path: detections -> zone evaluations -> rule flags -> site status."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.geometry import clamp_zone
from vigil.functions.timefmt import utc_day, utc_hour
from vigil.operators import detections as det
from vigil.operators.asof import nearest_asof
from vigil.operators.fusion import ANCHOR_DEVICE, ROW_KEY, fuse_sites, fuse_with_sources, site_rosters
from vigil.operators.labelling import (label_detections, labelling_input,
                                       rule_condition_checks as condition_checks)
from vigil.operators.rules import SAFE_STATUS, RuleSet, failed_requirements, load_rules, rule_rows
from vigil.operators.sequence import dense_index
from vigil.session import ensure_utc, materialize
from vigil.sources.tables import Tables

# Frame size the zone report clamps to.
FRAME_WIDTH, FRAME_HEIGHT = 1920, 1080
HOUR_US = 3_600_000_000


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, data_dir)


def person_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's person detections with keypoints, each det_id once."""
    return det.person_filter(_tables(spark, data_dir).detections)


def frame_zone_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone evaluation of every captured frame, zone set as of the frame's time."""
    t = _tables(spark, data_dir)
    return det.frame_zone_evaluations(t.frames, t.zones)


def zone_upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current zone table: each camera's latest upload replaces its earlier zones."""
    zones = _tables(spark, data_dir).zones
    return det.current_zones(zones).select(
        "site_id", "device_id", "roi_id", "upload_id", "x1", "x2", "y1", "y2", "uploaded_at")


def zone_clamp(spark: SparkSession, data_dir: str, width: int = FRAME_WIDTH,
               height: int = FRAME_HEIGHT) -> DataFrame:
    """Every uploaded zone clamped to a fixed frame size, with a flag for empty results."""
    zones = _tables(spark, data_dir).zones
    e = clamp_zone(F.col("x1"), F.col("x2"), F.col("y1"), F.col("y2"), F.lit(width), F.lit(height))
    return zones.select("upload_id", "roi_id", "site_id", "device_id",
                        e["x1"].alias("x1"), e["x2"].alias("x2"), e["y1"].alias("y1"),
                        e["y2"].alias("y2"),
                        ((e["x2"] > e["x1"]) & (e["y2"] > e["y1"])).alias("kept"))


def zone_rect_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones as corner-plus-size rectangles turned back into edges; all zeros means no zone."""
    zones = _tables(spark, data_dir).zones.filter(
        F.col("x1").isNotNull() & F.col("x2").isNotNull()
        & F.col("y1").isNotNull() & F.col("y2").isNotNull())
    rect = zones.select("upload_id", "roi_id", F.col("x1").alias("x"), F.col("y1").alias("y"),
                        (F.col("x2") - F.col("x1")).alias("w"), (F.col("y2") - F.col("y1")).alias("h"))
    whole = (F.col("x") == 0) & (F.col("y") == 0) & (F.col("w") == 0) & (F.col("h") == 0)

    def edge(v):
        return F.when(whole, F.lit(None)).otherwise(v).cast("int")

    return rect.select("upload_id", "roi_id", edge(F.col("x")).alias("x1"), edge(F.col("y")).alias("y1"),
                       edge(F.col("x") + F.col("w")).alias("x2"), edge(F.col("y") + F.col("h")).alias("y2"),
                       whole.alias("whole_frame"))


def sentinel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Nobody seen' rows for zones evaluated before each frame's first person."""
    t = _tables(spark, data_dir)
    return det.sentinel_fill(t.frames, t.zones, t.detections)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return label_detections(t.frames, t.zones, t.detections, load_rules(t.safety_rules))


def detection_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and sentinels flagged with the local safety rules."""
    return labelled_rows(spark, data_dir)


def raw_detection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the labeller stores as raw input (flat box columns)."""
    t = _tables(spark, data_dir)
    return labelling_input(t.frames, t.zones, t.detections)


def rule_condition_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and local rule, which of the rule's conditions pass."""
    t = _tables(spark, data_dir)
    return condition_checks(det.person_filter(t.detections), load_rules(t.safety_rules))


def nearest_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anchor-camera labelled row matched with the nearest row of every other camera."""
    labelled = labelled_rows(spark, data_dir)
    left = labelled.filter(F.col("device_id") == ANCHOR_DEVICE)
    right = labelled.filter(F.col("device_id") != ANCHOR_DEVICE)
    m = nearest_asof(left.select("site_id", *ROW_KEY, "ts"),
                     right.select("site_id", "device_id", *ROW_KEY, "ts"),
                     by=["site_id"], left_key=ROW_KEY, right_group="device_id",
                     right_order=ROW_KEY, right_payload=[])
    return m.select(F.col("frame_seq").alias("left_frame_seq"), F.col("zone").alias("left_zone"),
                    F.col("det_id").alias("left_det_id"), F.col("device_id").alias("right_device_id"),
                    "site_id", F.col("match.frame_seq").alias("right_frame_seq"),
                    F.col("match.zone").alias("right_zone"), F.col("match.det_id").alias("right_det_id"),
                    "dt_us")


def site_status_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's safety status at every anchor-camera moment."""
    t = _tables(spark, data_dir)
    rules = load_rules(t.safety_rules)
    labelled = label_detections(t.frames, t.zones, t.detections, rules)
    return fuse_sites(labelled, site_rosters(t.topology), rules)


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive runs of one global status per site, with start, end and row count.

    Runs are found with the difference of two orderings (all rows of a site,
    and rows of one status): it is constant within a run.  Both orderings are
    computed in hour blocks, so a busy site is not sorted in one task.
    """
    return _periods(_runs(materialize(site_status_fusion(spark, data_dir))))


def _runs(fused: DataFrame) -> DataFrame:
    """Fused rows with ``idx``, their place in their site, and ``run``, which tells runs of one status apart."""
    order = ["ts", "frame_seq", "zone", "det_id"]
    block = F.floor(F.unix_micros("ts") / F.lit(HOUR_US)).cast("long")
    ranked = dense_index(fused, ["site_id"], order, block, out="idx")
    ranked = dense_index(ranked, ["site_id", "global_status"], order, block, out="idx_status")
    return ranked.withColumn("run", F.col("idx") - F.col("idx_status")).drop("idx_status")


def _periods(rows: DataFrame, *also: str) -> DataFrame:
    """One numbered row per run, with the columns ``also`` of its key."""
    runs = (rows.groupBy("site_id", "global_status", "run")
            .agg(F.min("idx").alias("first_idx"), F.min_by("ts", "idx").alias("started_at"),
                 F.max_by("ts", "idx").alias("ended_at"), F.count("*").alias("rows")))
    numbered = dense_index(runs, ["site_id"], ["first_idx"],
                           F.floor(F.col("first_idx") / F.lit(1 << 16)).cast("long"), out="segment_no")
    return numbered.select("site_id", F.col("segment_no").cast("int"), "global_status",
                           "started_at", "ended_at", "rows", *also)


def _fused_with_sources(t: Tables, rules: RuleSet) -> DataFrame:
    labelled = label_detections(t.frames, t.zones, t.detections, rules)
    return materialize(fuse_with_sources(labelled, site_rosters(t.topology), rules))


def incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unsafe period of a site with, for each of its cameras, the frame that shows the violation best."""
    t = _tables(spark, data_dir)
    rules = load_rules(t.safety_rules)
    fused = materialize(_runs(_fused_with_sources(t, rules)))
    run = ["site_id", "global_status", "run"]
    incidents = materialize(_periods(fused, "run").where(F.col("global_status") != SAFE_STATUS))
    labels = {r.nome: r.label for r in sorted(rules.global_, key=lambda r: (r.prioridade, r.rule_id), reverse=True)}
    label = F.from_json(F.lit(json.dumps(labels)), "map<string,string>")[F.col("global_status")]
    used = F.concat(F.col("sources"), F.array(F.struct(F.lit(ANCHOR_DEVICE).alias("device_id"), *ROW_KEY)))
    shown = (fused.where(F.col("global_status") != SAFE_STATUS).select(*run, "flags", label.alias("_label"), F.explode(used).alias("s"))
             .where(F.col("s.det_id").isNotNull() & (F.try_element_at("flags", F.concat("_label", F.lit("_"), "s.device_id")) == 1))
             .select(*run, "s.device_id", "s.det_id").distinct())
    persons = det.person_filter(t.detections).select("det_id", "frame_seq", F.col("ts").alias("seen_at"), "confidence")
    known = F.col("confidence").isNotNull() & ~F.isnan("confidence")
    order = F.struct(known, F.when(known, F.col("confidence")).otherwise(0.0), -F.col("det_id"))
    best = (shown.join(persons, "det_id").groupBy(*run, "device_id")
            .agg(F.count("*").alias("flagged_rows"),
                 F.max_by(F.struct("det_id", "frame_seq", "seen_at", "confidence"), order).alias("b"))
            .select(*run, "device_id", "flagged_rows", "b.*"))
    images = det.frames_once(t.frames).select("frame_seq", "pixels")
    cameras = t.topology.select("site_id", "device_id").distinct()
    return (incidents.join(cameras, "site_id").join(best.join(images, "frame_seq", "left"), [*run, "device_id"], "left")
            .select("site_id", "segment_no", "device_id", "global_status", "started_at", "ended_at",
                    F.coalesce("flagged_rows", F.lit(0)).cast("long").alias("flagged_rows"),
                    "det_id", "frame_seq", "seen_at", "confidence", "pixels"))


def global_rule_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each camera alone kept a global rule from firing, per site, rule and required camera.

    A site shows few distinct combinations of flags, so rules are tried on those, not on every row.
    """
    t = _tables(spark, data_dir)
    rules = load_rules(t.safety_rules)
    flags = F.map_from_entries("_flags")
    seen = (_fused_with_sources(t, rules).groupBy("site_id", "roster", F.array_sort(F.map_entries("flags")).alias("_flags"))
            .agg(F.count("*").alias("n")))
    tried = (seen.select("site_id", "n", "roster", flags.alias("flags"), F.explode(rule_rows(rules.global_)).alias("rule"))
             .withColumn("_failed", failed_requirements(F.col("rule"), F.col("flags"), F.col("roster"))))
    alone = (F.size("_failed") == 1) & (F.get("_failed", 0)["device_id"] == F.col("q.device_id"))
    return (tried.select("site_id", "n", "rule.rule_id", "rule.nome", "_failed", F.explode("rule.requirements").alias("q"))
            .groupBy("site_id", "rule_id", "q.device_id", "nome")
            .agg(F.sum("n").alias("fused_rows"), F.sum(F.when(F.size("_failed") == 0, F.col("n")).otherwise(0)).alias("matched"),
                 F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("blocked")))


def people_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detected person in the camera's full view, once however many zones show them."""
    t = _tables(spark, data_dir)
    return det.people_positions(t.frames, t.zones, t.detections)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distribution of fused statuses per site."""
    fused = site_status_fusion(spark, data_dir)
    counts = (fused.groupBy("site_id", utc_day(F.col("ts")).alias("day"), "global_status")
              .agg(F.count("*").alias("rows")))
    day_total = F.sum("rows").over(Window.partitionBy("site_id", "day"))
    return counts.select("site_id", "day", "global_status", "rows",
                         (F.col("rows") / day_total).alias("share"))


def device_sync_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each camera lines up with its site's anchor camera."""
    labelled = labelled_rows(spark, data_dir).filter(F.col("ts").isNotNull())
    anchors = (labelled.filter(F.col("device_id") == ANCHOR_DEVICE)
               .groupBy("site_id").agg(F.count("*").alias("anchor_rows")))
    cams = (labelled.filter(F.col("device_id") != ANCHOR_DEVICE)
            .select("site_id", "device_id").distinct())
    left = labelled.filter(F.col("device_id") == ANCHOR_DEVICE)
    right = labelled.filter(F.col("device_id") != ANCHOR_DEVICE)
    m = nearest_asof(left.select("site_id", *ROW_KEY, "ts"),
                     right.select("site_id", "device_id", *ROW_KEY, "ts"),
                     by=["site_id"], left_key=ROW_KEY, right_group="device_id",
                     right_order=ROW_KEY, right_payload=[])
    stats = (m.groupBy("site_id", "device_id")
             .agg(F.count("*").alias("matched"),
                  F.avg(F.abs("dt_us") / 1000.0).alias("mean_abs_ms"),
                  F.max(F.abs("dt_us") / 1000.0).alias("max_abs_ms")))
    out = (cams.join(anchors, "site_id", "left").join(stats, ["site_id", "device_id"], "left")
           .withColumn("anchor_rows", F.coalesce("anchor_rows", F.lit(0)).cast("long"))
           .withColumn("matched", F.coalesce("matched", F.lit(0)).cast("long")))
    return out.select("site_id", "device_id", "anchor_rows", "matched",
                      F.try_divide(F.col("matched").cast("double"), F.col("anchor_rows")).alias("match_share"),
                      "mean_abs_ms", "max_abs_ms")


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of person detections each local rule flags, per camera and UTC hour."""
    persons = labelled_rows(spark, data_dir).filter(F.col("det_id").isNotNull())
    per_label = persons.select("site_id", "device_id", utc_hour(F.col("ts")).alias("hour"),
                               F.explode("flags").alias("label", "flag"))
    agg = (per_label.groupBy("site_id", "device_id", "hour", "label")
           .agg(F.count("*").alias("persons"), F.sum("flag").cast("long").alias("hits")))
    return agg.select("site_id", "device_id", "hour", "label", "persons", "hits",
                      (F.col("hits") / F.col("persons")).alias("share"))
