"""Detection quality of candidate models and the best-so-far acceptance gate.

mAP at IoU 0.5: per model and class, predictions rank by score (ties lower
pred_id).  Each prediction in turn takes the still unmatched ground-truth
box of its image and class with the highest IoU (ties lower ann_id) when
that IoU is at least 0.5; otherwise it is a false positive.  AP is the mean
over the 101 recall levels 0, 0.01, ..., 1 of the best precision at a recall
at or above the level.  The model's map50 is the mean AP over the classes
that have ground truth on its node.

Matching only interacts inside one (model, image, class); the greedy pass
runs in pandas per model on its candidate pairs with IoU >= 0.5 (bounded by
the model's validation predictions), while ranking, precision, recall and
the 101-level sum are Spark window and aggregate work.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.geometry import corners_from_centre, iou

IOU_THRESHOLD = 0.5
RECALL_LEVELS = 101
# Predictions below this score don't count as shown to anyone.
LEAST_SCORE = 0.25


def annotation_corners(annotations: DataFrame) -> DataFrame:
    c = corners_from_centre(F.col("cx"), F.col("cy"), F.col("w"), F.col("h"))
    return annotations.select("ann_id", "node_id", "image_id", "class_id", c["x1"].alias("x1"),
                              c["y1"].alias("y1"), c["x2"].alias("x2"), c["y2"].alias("y2"))


def _corners(prefix: str) -> dict[str, F.Column]:
    return corners_from_centre(F.col(f"{prefix}cx"), F.col(f"{prefix}cy"), F.col(f"{prefix}w"),
                               F.col(f"{prefix}h"))


_MATCH_SCHEMA = T.StructType([T.StructField("pred_id", T.LongType()), T.StructField("ann_id", T.LongType())])


def _greedy(pdf: pd.DataFrame) -> pd.DataFrame:
    """Greedy one-to-one matching of candidate pairs, independently per (image, class).

    Within an image and class, predictions are taken by score (ties lower
    pred_id); each takes its best-IoU box (ties lower ann_id) among boxes not
    yet taken.  Only pairs with IoU >= 0.5 are present, so a prediction whose
    candidates are all taken is a false positive.
    """
    pdf = pdf.sort_values(["image_id", "class_id", "score", "pred_id", "iou", "ann_id"],
                          ascending=[True, True, False, True, False, True], kind="stable")
    taken: set = set()
    done: set = set()
    out_p, out_a = [], []
    for image, cls, pred, ann in zip(pdf["image_id"].tolist(), pdf["class_id"].tolist(),
                                     pdf["pred_id"].tolist(), pdf["ann_id"].tolist()):
        if pred in done or (image, cls, ann) in taken:
            continue
        done.add(pred)
        taken.add((image, cls, ann))
        out_p.append(pred)
        out_a.append(ann)
    return pd.DataFrame({"pred_id": pd.Series(out_p, dtype="int64"), "ann_id": pd.Series(out_a, dtype="int64")})


def match_predictions(predictions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Predictions with ``tp`` (matched to a ground-truth box at IoU >= 0.5).

    Candidate pairs (same node, image and class, IoU >= 0.5) are built with an
    equi-join; the greedy pass runs per model on its candidate pairs only.
    """
    gt = annotations.select("ann_id", "node_id", "image_id", "class_id",
                            *[F.col(c).alias(f"g_{c}") for c in ("cx", "cy", "w", "h")])
    pairs = (predictions.join(gt, ["node_id", "image_id", "class_id"])
             .withColumn("iou", iou(_corners(""), _corners("g_")))
             .filter(F.col("iou") >= IOU_THRESHOLD)
             .select("model_id", "image_id", "class_id", "pred_id", "score", "ann_id", "iou"))
    matched = pairs.groupBy("model_id").applyInPandas(_greedy, schema=_MATCH_SCHEMA)
    return (predictions.join(matched, "pred_id", "left")
            .withColumn("tp", F.col("ann_id").isNotNull()).drop("ann_id"))


def class_confusion(predictions: DataFrame, annotations: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Boxes per model, true class and predicted class; -1 stands for a box without a partner.

    Boxes of all classes are paired within an image by overlap, the best first, each box once.  An image holds few
    pairs that overlap enough, so its pairs are settled in one array.  Boxes without a partner are what is left of
    the totals per class.
    """
    gt = annotations.select("ann_id", "node_id", "image_id", F.col("class_id").alias("true_class"),
                            *[F.col(c).alias(f"g_{c}") for c in ("cx", "cy", "w", "h")])
    shown = predictions.where(F.col("score") >= least_score)
    pairs = (shown.join(gt, ["node_id", "image_id"]).withColumn("iou", iou(_corners(""), _corners("g_")))
             .where(F.col("iou") >= IOU_THRESHOLD)
             .groupBy("model_id", "image_id")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("iou")).alias("_order"), "ann_id", "pred_id", "true_class",
                                                       F.col("class_id").alias("predicted_class")))).alias("_pairs")))
    taken = F.aggregate("_pairs", F.slice("_pairs", 1, 0), lambda kept, pair: F.when(
        F.exists(kept, lambda k: (k["ann_id"] == pair["ann_id"]) | (k["pred_id"] == pair["pred_id"])), kept)
        .otherwise(F.concat(kept, F.array(pair))))
    matched = (pairs.select("model_id", F.explode(taken).alias("p"))
               .groupBy("model_id", "p.true_class", "p.predicted_class").agg(F.count("*").alias("boxes")))
    models = predictions.groupBy("model_id").agg(F.first("node_id").alias("node_id"))
    classes = annotations.groupBy("node_id", F.col("class_id").alias("true_class")).agg(F.count("*").alias("boxes"))
    missed = _left_over(models.join(classes, "node_id"), matched, "true_class").withColumn("predicted_class", F.lit(-1))
    given = shown.groupBy("model_id", F.col("class_id").alias("predicted_class")).agg(F.count("*").alias("boxes"))
    invented = _left_over(given, matched, "predicted_class").withColumn("true_class", F.lit(-1))
    return (matched.unionByName(missed).unionByName(invented).join(models, "model_id")
            .select("model_id", F.col("true_class").cast("int"), F.col("predicted_class").cast("int"), "node_id", "boxes"))


def _left_over(totals: DataFrame, matched: DataFrame, side: str) -> DataFrame:
    """Boxes per model and class of one side that ``matched`` leaves without a partner."""
    used = matched.groupBy("model_id", side).agg(F.sum("boxes").alias("_used"))
    left = totals.join(used, ["model_id", side], "left")
    return (left.select("model_id", side, (F.col("boxes") - F.coalesce("_used", F.lit(0))).alias("boxes")).where("boxes > 0"))


def average_precision(matched: DataFrame, annotations: DataFrame) -> DataFrame:
    """AP per model and class with ground truth on the model's node (0 without predictions)."""
    n_gt = annotations.groupBy("node_id", "class_id").agg(F.count("*").alias("n_gt"))
    rank = Window.partitionBy("model_id", "class_id").orderBy(F.desc("score"), "pred_id")
    ranked = (matched.withColumn("k", F.row_number().over(rank))
              .withColumn("tp_cum", F.sum(F.col("tp").cast("long")).over(
                  rank.rowsBetween(Window.unboundedPreceding, 0))))
    ranked = ranked.join(n_gt, ["node_id", "class_id"])
    ranked = ranked.withColumn("precision", F.col("tp_cum") / F.col("k"))
    after = rank.rowsBetween(0, Window.unboundedFollowing)
    ranked = ranked.withColumn("interp", F.max("precision").over(after))
    # Recall levels i/100 reached at rank k: i * n_gt <= 100 * tp_cum (exact integer test).
    levels = F.least(F.lit(RECALL_LEVELS), F.floor(F.col("tp_cum") * 100 / F.col("n_gt")) + 1)
    ranked = (ranked.withColumn("_levels", levels)
              .withColumn("served", F.col("_levels") - F.lag("_levels", 1, 0).over(rank)))
    return (ranked.groupBy("model_id", "node_id", "class_id")
            .agg((F.sum(F.col("served") * F.col("interp")) / RECALL_LEVELS).alias("ap")))


def map50(predictions: DataFrame, annotations: DataFrame) -> DataFrame:
    """map50 per model: mean AP over the classes with ground truth on its node."""
    models = predictions.groupBy("model_id").agg(F.first("node_id").alias("node_id"), F.first("round").alias("round"))
    classes = annotations.select("node_id", "class_id").distinct()
    ap = average_precision(match_predictions(predictions, annotations), annotations)
    per_class = (models.join(classes, "node_id", "left")
                 .join(ap.select("model_id", "class_id", "ap"), ["model_id", "class_id"], "left"))
    return (per_class.groupBy("model_id", "node_id", "round")
            .agg(F.avg(F.when(F.col("class_id").isNotNull(), F.coalesce("ap", F.lit(0.0)))).alias("map50"))
            .select("model_id", "node_id", F.col("round").cast("int"), "map50"))


def best_so_far(scores: DataFrame) -> DataFrame:
    """Candidates (round >= 1) with ``accepted``: score ties or beats the baseline and every earlier candidate."""
    base = scores.filter(F.col("round") == 0).groupBy("node_id").agg(F.max("map50").alias("baseline"))
    cands = scores.filter(F.col("round") >= 1)
    earlier = Window.partitionBy("node_id").orderBy("round", "model_id").rowsBetween(Window.unboundedPreceding, -1)
    bar = F.greatest(F.col("baseline"), F.max("map50").over(earlier))
    return (cands.join(base, "node_id", "left")
            .select("model_id", "node_id", "round", "map50",
                    F.coalesce(F.col("map50").isNotNull() & (F.col("map50") >= bar), F.lit(False)).alias("accepted")))


def acceptance_track(scores: DataFrame, gated: DataFrame) -> DataFrame:
    """Per node and round: decision, the model currently served and the best score so far."""
    base = (scores.filter(F.col("round") == 0)
            .select("node_id", "round", "model_id", "map50", F.lit(True).alias("accepted")))
    rows = base.unionByName(gated.select("node_id", "round", "model_id", "map50", "accepted"))
    upto = Window.partitionBy("node_id").orderBy("round", "model_id").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("node_id", "round", "model_id", "map50", "accepted",
                       F.last(F.when(F.col("accepted"), F.col("model_id")), ignorenulls=True).over(upto)
                       .alias("current_model_id"),
                       F.max(F.when(F.col("accepted"), F.col("map50"))).over(upto).alias("best_map50"))
