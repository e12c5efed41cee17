"""Frames, zones and detections: dedup, zone evaluation and sentinel rows.

Data flow for one camera frame: the frame is evaluated once per zone of the
zone set in force at its time (clamped to the frame).  The model's person rows
for that frame, and a "nobody seen" sentinel for every evaluation that comes
before the frame's first person, form the rows the labeller sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.geometry import SKELETON_POINTS, clamp_zone, iou
from vigil.operators.dims import checked_broadcast

CAMERA = ["site_id", "device_id"]

# The sentinel row the detector writes when a zone shows nobody.
SENTINEL_ROI = 1_000_000
SENTINEL_LABEL = "none"
SENTINEL_CONFIDENCE = -999.0
SENTINEL_BOX = -500
SENTINEL_POINT = [-1.0, -1.0, -1.0]

PERSON_CLASS = 0

# Overlap from which two boxes of different zones show one person.
SAME_PERSON_IOU = 0.5
PERSON_COLUMNS = ["det_id", "frame_seq", "site_id", "device_id", "ts", "roi_id", "label_type",
                  "confidence", "keypoints", "box_x1", "box_y1", "box_x2", "box_y2"]


def frames_once(frames: DataFrame) -> DataFrame:
    """One row per ``frame_seq`` (replayed frames are identical copies)."""
    return frames.dropDuplicates(["frame_seq"])


def detections_once(detections: DataFrame) -> DataFrame:
    """One row per ``det_id`` (redelivered detections are identical copies)."""
    return detections.dropDuplicates(["det_id"])


def person_filter(detections: DataFrame) -> DataFrame:
    """Person rows (class 0) that carry keypoints, each ``det_id`` once, passed through as is."""
    people = detections.filter((F.col("class_id") == PERSON_CLASS) & F.col("keypoints").isNotNull())
    return detections_once(people.select(*PERSON_COLUMNS))


def zone_versions(zones: DataFrame) -> DataFrame:
    """Each camera's uploads with the interval in which each is the zone set in force.

    An upload is in force from its ``uploaded_at`` until the camera's next
    upload (ordered by ``uploaded_at``, then ``upload_id``).  Of two uploads at
    the same instant the later ``upload_id`` wins: the earlier one gets an
    empty interval.  The table is a few rows per camera.
    """
    uploads = zones.groupBy(*CAMERA, "upload_id").agg(F.max("uploaded_at").alias("valid_from"))
    nxt = Window.partitionBy(*CAMERA).orderBy("valid_from", "upload_id")
    return uploads.withColumn("valid_to", F.lead("valid_from").over(nxt))


def current_zones(zones: DataFrame) -> DataFrame:
    """Every zone row of each camera's latest upload, edges as uploaded."""
    latest = (zones.groupBy(*CAMERA)
              .agg(F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id")))
    return zones.join(latest, on=[*CAMERA, "upload_id"], how="left_semi")


def frame_zone_evaluations(frames: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per frame and evaluated zone, with the zone clamped to the frame.

    Frames count once and need a time.  The zone set in force is found with a
    broadcast range join on the camera (the zone table is a few rows per
    camera), so the frame stream is never shuffled for it.  A camera with no
    upload in force is evaluated once over the whole frame as zone 1.
    """
    f = frames_once(frames).filter(F.col("ts").isNotNull()).select(
        "frame_seq", *CAMERA, "ts", "width", "height")
    return evaluate_zones(f, zones)


# Uploads per camera up to which every frame is matched against all of its camera's uploads.
RANGE_JOIN_MAX_UPLOADS = 64
HOUR_US = 3_600_000_000


def _zone_rows(zones: DataFrame) -> DataFrame:
    return zones.select("upload_id", F.col("roi_id").alias("z_roi"), F.col("x1").alias("z_x1"),
                        F.col("x2").alias("z_x2"), F.col("y1").alias("z_y1"), F.col("y2").alias("z_y2"))


def _in_force_by_range(f: DataFrame, zones: DataFrame) -> DataFrame:
    """Frames joined to their camera's zone rows in force, by a broadcast range join."""
    in_force = zone_versions(zones).join(_zone_rows(zones), "upload_id").select(
        F.col("site_id").alias("z_site"), F.col("device_id").alias("z_device"),
        "valid_from", "valid_to", "upload_id", "z_roi", "z_x1", "z_x2", "z_y1", "z_y2")
    dim = checked_broadcast(in_force)
    cond = ((f["site_id"] == dim["z_site"]) & (f["device_id"] == dim["z_device"])
            & (dim["valid_from"] <= f["ts"])
            & (dim["valid_to"].isNull() | (f["ts"] < dim["valid_to"])))
    return f.join(dim, cond, "left")


def _in_force_by_carry(f: DataFrame, zones: DataFrame) -> DataFrame:
    """Frames joined to their camera's zone rows in force, carrying the latest upload forward in time.

    Uploads are numbered per camera in (uploaded_at, upload_id) order and merged
    with the frames in time order (an upload before a frame at the same
    instant); the blockwise running maximum gives each frame the number of the
    upload in force, and an equi-join fetches its zones.
    """
    from vigil.operators.sequence import prior_max
    versions = zone_versions(zones)
    numbered = versions.withColumn(
        "v_no", F.row_number().over(Window.partitionBy(*CAMERA).orderBy("valid_from", "upload_id")))
    events = (f.select(*CAMERA, (F.unix_micros("ts") * 2 + 1).alias("_key"), "frame_seq",
                       F.lit(None).cast("int").alias("v_no"))
              .unionByName(numbered.select(*CAMERA, (F.unix_micros("valid_from") * 2).alias("_key"),
                                           F.lit(None).cast("long").alias("frame_seq"), "v_no")))
    block = F.floor(F.col("_key") / F.lit(2 * HOUR_US)).cast("long")
    carried = (prior_max(events, CAMERA, "_key", "v_no", block, out="in_force")
               .filter(F.col("frame_seq").isNotNull()).select("frame_seq", "in_force"))
    dim = checked_broadcast(numbered.join(_zone_rows(zones), "upload_id").select(
        F.col("site_id").alias("z_site"), F.col("device_id").alias("z_device"), "v_no", "upload_id",
        "z_roi", "z_x1", "z_x2", "z_y1", "z_y2"))
    with_no = f.join(carried, "frame_seq", "left")
    cond = ((with_no["site_id"] == dim["z_site"]) & (with_no["device_id"] == dim["z_device"])
            & (with_no["in_force"] == dim["v_no"]))
    return with_no.join(dim, cond, "left")


def _many_uploads(zones: DataFrame) -> bool:
    per_camera = zones.groupBy(*CAMERA).agg(F.count_distinct("upload_id").alias("n"))
    return per_camera.filter(F.col("n") > RANGE_JOIN_MAX_UPLOADS).limit(1).count() > 0


def evaluate_zones(f: DataFrame, zones: DataFrame, many_uploads: bool | None = None) -> DataFrame:
    """Zone evaluations of frame rows (frame_seq, camera, ts, width, height); works on streams too.

    Cameras normally upload a few zone sets, so each frame is range-joined
    against its camera's uploads from a broadcast table (no shuffle of the
    frames).  When some camera has many uploads the latest one is carried
    forward in time instead, so the work per frame stays constant.
    """
    if many_uploads is None:
        many_uploads = not f.isStreaming and _many_uploads(zones)
    joined = _in_force_by_carry(f, zones) if many_uploads else _in_force_by_range(f, zones)
    edges = clamp_zone(F.col("z_x1"), F.col("z_x2"), F.col("z_y1"), F.col("z_y2"),
                       F.col("width"), F.col("height"))
    no_zone = F.col("upload_id").isNull()
    out = joined.select(
        "frame_seq",
        F.when(no_zone, F.lit(1)).otherwise(F.col("z_roi")).cast("int").alias("roi_id"),
        *CAMERA, "ts",
        F.when(no_zone, F.lit(0)).otherwise(edges["x1"]).cast("int").alias("x1"),
        F.when(no_zone, F.col("width")).otherwise(edges["x2"]).cast("int").alias("x2"),
        F.when(no_zone, F.lit(0)).otherwise(edges["y1"]).cast("int").alias("y1"),
        F.when(no_zone, F.col("height")).otherwise(edges["y2"]).cast("int").alias("y2"),
    )
    return out.filter((F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1")))


def first_person_zone(persons: DataFrame) -> DataFrame:
    """Per frame, the lowest zone number holding a person (partial aggregation map-side)."""
    return persons.groupBy("frame_seq").agg(F.min("roi_id").alias("first_person_roi"))


def mark_hits(evaluations: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``hit``: the frame has a person in this zone or a lower-numbered one."""
    firsts = first_person_zone(persons)
    return (evaluations.join(firsts, "frame_seq", "left")
            .withColumn("hit", F.coalesce(F.col("first_person_roi") <= F.col("roi_id"), F.lit(False)))
            .drop("first_person_roi"))


def sentinel_rows(marked: DataFrame) -> DataFrame:
    """Sentinel rows for the evaluations that are not hits."""
    points = F.array_repeat(F.array(*[F.lit(v) for v in SENTINEL_POINT]), SKELETON_POINTS)
    return marked.filter(~F.col("hit")).select(
        "frame_seq", F.col("roi_id").alias("zone"), *CAMERA, "ts",
        F.lit(SENTINEL_ROI).alias("roi_id"), F.lit(SENTINEL_LABEL).alias("label_type"),
        F.lit(SENTINEL_CONFIDENCE).alias("confidence"), points.alias("keypoints"),
        *[F.lit(SENTINEL_BOX).alias(c) for c in ("box_x1", "box_y1", "box_x2", "box_y2")])


def sentinel_fill(frames: DataFrame, zones: DataFrame, detections: DataFrame) -> DataFrame:
    """A 'nobody seen' row for each zone evaluated before the frame's first person."""
    evaluations = frame_zone_evaluations(frames, zones)
    return sentinel_rows(mark_hits(evaluations, person_filter(detections)))


def people_positions(frames: DataFrame, zones: DataFrame, detections: DataFrame, overlap: float = SAME_PERSON_IOU) -> DataFrame:
    """Every person once, with a box in frame coordinates.

    Zones overlap, so one person can be detected in several.  Within a frame persons are taken by confidence; one
    that overlaps a person kept from another zone by ``overlap`` or more is the same person.  A frame holds few
    persons, so its persons are settled in one array.
    """
    at = frame_zone_evaluations(frames, zones).select("frame_seq", "roi_id", *CAMERA, "ts", F.col("x1").alias("_x"), F.col("y1").alias("_y"))
    persons = person_filter(detections).select("det_id", "frame_seq", "roi_id", "confidence", "box_x1", "box_y1", "box_x2", "box_y2")
    edges = {"x1": "_x", "y1": "_y", "x2": "_x", "y2": "_y"}
    unsure = F.col("confidence").isNull() | F.isnan("confidence")
    person = F.struct(unsure.alias("_unsure"), F.when(unsure, 0.0).otherwise(-F.col("confidence")).alias("_order"), "det_id", "roi_id",
                      "confidence", *[(F.col(f"box_{e}").cast("long") + F.col(start)).alias(e) for e, start in edges.items()])
    by_frame = (persons.join(at, ["frame_seq", "roi_id"]).groupBy("frame_seq", *CAMERA, "ts")
                .agg(F.array_sort(F.collect_list(person)).alias("_persons")))

    def same(a: Column, b: Column) -> Column:
        has_area = (a["x2"] > a["x1"]) & (a["y2"] > a["y1"]) & (b["x2"] > b["x1"]) & (b["y2"] > b["y1"])
        return (a["roi_id"] != b["roi_id"]) & has_area & (iou(a, b) >= overlap)

    kept = F.aggregate("_persons", F.slice("_persons", 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: same(k, p)), kept).otherwise(F.concat(kept, F.array(p))))
    return (by_frame.select("frame_seq", *CAMERA, "ts", F.explode(kept).alias("p"))
            .select("p.det_id", "frame_seq", *CAMERA, "ts", "p.roi_id", "p.confidence", *[f"p.{e}" for e in edges]))
