"""Jobs over delivered model updates: validation, averaging and per-round models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import federated as fed
from vigil.operators import roster as ros
from vigil.operators.dims import checked_broadcast
from vigil.operators.rounds import anchored_windows, keep_latest_in_window
from vigil.session import ensure_utc, materialize
from vigil.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, data_dir)


def weight_update_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered update's tensors checked for completeness and consistency."""
    checked = fed.validate(_tables(spark, data_dir).weight_updates)
    return checked.select("update_id", "tensor", "sender_node", "receiver_node", "size", "chunks", "ok", "update_ok")


def federated_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest model of every sender at each receiving node averaged into one model."""
    w = _tables(spark, data_dir).weight_updates
    kept = fed.latest_per_sender(fed.valid_updates(w), ["receiver_node"])
    return fed.average(kept, w, ["receiver_node"])


def weight_quorum(updates: DataFrame, roster: DataFrame, topology: DataFrame) -> DataFrame:
    """``passed`` per update: peers the receiving node knew at arrival meet its minimum."""
    nodes = checked_broadcast(topology.select(F.col("node_id").alias("receiver_node"), "min_peers"))
    peers = checked_broadcast(roster.select(F.col("receiver_node").alias("r_node"), "first_seen"))
    at_node = updates.select("update_id", "receiver_node", "arrival_ts").join(nodes, "receiver_node", "left")
    cond = (at_node["receiver_node"] == peers["r_node"]) & (peers["first_seen"] <= at_node["arrival_ts"])
    known = (at_node.join(peers, cond, "left").groupBy("update_id", "min_peers")
             .agg(F.count("r_node").alias("known")))
    return known.select("update_id", F.coalesce(F.col("known") >= F.col("min_peers"), F.lit(False)).alias("passed"))


def _round_members(t: Tables) -> DataFrame:
    # Update metadata feeds the quorum gate, the window scan and the member join: store it once.
    updates = materialize(fed.valid_updates(t.weight_updates))
    gate = weight_quorum(updates, ros.build_roster(t.announcements), t.topology)
    meta = (updates.join(gate, "update_id", "left")
            .select("receiver_node", F.col("update_id").alias("seq"),
                    F.unix_micros("arrival_ts").alias("arrival_us"), F.col("sender_node").alias("sender"),
                    F.col("ts").alias("sent_ts"), "passed"))
    windows = anchored_windows(meta, "receiver_node")
    members = (updates.withColumnRenamed("update_id", "seq").withColumnRenamed("ts", "sent_ts")
               .withColumn("sender", F.col("sender_node").cast("string")))
    return members.join(windows, ["receiver_node", "seq"])


def round_kept(t: Tables) -> DataFrame:
    """The update that each window keeps per sender."""
    kept = materialize(keep_latest_in_window(_round_members(t), ["receiver_node", "window_no"]))
    return kept.select("receiver_node", "window_no", "opened_at", "sender_node", F.col("seq").alias("update_id"), "arrival_ts")


def round_models(kept: DataFrame, weight_updates: DataFrame) -> DataFrame:
    """The kept updates of each window averaged into a model."""
    keys = ["receiver_node", "window_no"]
    model = fed.average(kept, weight_updates, keys)
    opened = kept.groupBy(*keys).agg(F.first("opened_at").alias("opened_at"))
    return model.join(opened, keys)


def weight_round_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored 5-second windows of model updates per aggregating node, each averaged into a model."""
    t = _tables(spark, data_dir)
    m = round_models(round_kept(t), t.weight_updates)
    return m.select("receiver_node", "window_no", "tensor", "chunk", "opened_at", "is_float", "shape",
                    "values", "int_values", "models")


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aggregating node's stored rounds, with the current (highest) round marked."""
    t = _tables(spark, data_dir)
    m = round_models(round_kept(t), t.weight_updates)
    rounds = (m.groupBy("receiver_node", "window_no")
              .agg(F.first("opened_at").alias("opened_at"), F.first("models").alias("models"),
                   F.count_distinct("tensor").cast("int").alias("tensors")))
    latest = F.max("window_no").over(Window.partitionBy("receiver_node"))
    return rounds.select("receiver_node", "window_no", "opened_at", "models", "tensors",
                         (F.col("window_no") == latest).alias("is_current"))


def round_windows(t: Tables) -> DataFrame:
    """One row per window of model updates: ``receiver_node``, ``window_no`` and ``opened_at``."""
    return round_kept(t).select("receiver_node", "window_no", "opened_at").distinct()


def update_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sender's model lies from the round average that it entered."""
    t, keys = _tables(spark, data_dir), ["receiver_node", "window_no"]
    kept = round_kept(t)
    averages = materialize(fed.average(kept.select(*keys, "update_id", "arrival_ts"), t.weight_updates, keys))
    return fed.divergence(kept.select(*keys, "sender_node", "update_id"), averages, t.weight_updates, keys)
