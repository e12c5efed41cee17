"""What nodes send each other after their rounds: one row per message and recipient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import roster as ros
from vigil.plans import evaluation, federated, messages
from vigil.session import ensure_utc
from vigil.sources.tables import Tables

# Seconds that a round collects updates for before it sends its result.
ROUND_SECONDS = 5


def _round_recipients(rounds: DataFrame, t: Tables) -> DataFrame:
    """``recipient_node`` for each round: peers its node knew by then, or those of them that it is to send to.

    A node outside a federation sends to the peers that its aggregation list names, or to all if it names none.
    """
    peers = (ros.build_roster(t.announcements).groupBy(F.col("receiver_node").alias("sender_node"), F.col("node_id").alias("recipient_node"))
             .agg(F.min("first_seen").alias("first_seen")).where("recipient_node != sender_node"))
    lists = t.topology.select(F.col("node_id").alias("sender_node"), (F.col("mode") == "federated").alias("_all"), "aggregation_topology")
    known = (rounds.join(peers, "sender_node").where("first_seen <= sent_at").join(lists, "sender_node", "left")
             .withColumn("_named", ~F.coalesce("_all", F.lit(False)) & F.coalesce(F.array_contains("aggregation_topology", F.col("recipient_node")), F.lit(False))))
    chosen = known.groupBy("kind", "sender_node", "item").agg(F.max("_named").alias("_some"))
    return known.join(chosen, ["kind", "sender_node", "item"]).where("_named or not _some")


def round_result_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round's combined parameters and model, and every accepted model, for each node that must receive them.

    Stored with ``python -m vigil.run``, a message already in the outgoing log isn't sent again.
    """
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    nodes = ros.node_keys(t.topology).select(F.col("node_id").alias("sender_node"), "node_key")
    sent_at = F.col("opened_at") + F.make_dt_interval(secs=F.lit(ROUND_SECONDS))
    parameters = (messages.param_round_aggregation(spark, data_dir).join(nodes, F.col("receiver") == F.col("node_key"))
                  .select(F.lit("agg_params").alias("kind"), "sender_node", F.col("window_no").cast("long").alias("item"),
                          sent_at.alias("sent_at"), F.col("mean_params").alias("params")))
    no_params = F.lit(None).cast("map<string,double>")
    models = federated.round_windows(t).select(
        F.lit("agg_weights").alias("kind"), F.col("receiver_node").alias("sender_node"), F.col("window_no").cast("long").alias("item"),
        sent_at.alias("sent_at"), no_params.alias("params"))
    columns = ["kind", "sender_node", "item", "recipient_node", "sent_at", "params"]
    rounds = _round_recipients(parameters.unionByName(models), t).select(*columns)
    accepted = (evaluation.model_acceptance(spark, data_dir).where("accepted")
                .select(F.col("node_id").alias("sender_node"), F.col("model_id").alias("item")).distinct())
    fanout = (ros.update_fanout(t.topology, ros.build_roster(t.announcements)).where("recipient_node != node_id")
              .select(F.col("node_id").alias("sender_node"), "recipient_node").distinct())
    weights = accepted.join(fanout, "sender_node").select(
        F.lit("weights").alias("kind"), "sender_node", "item", "recipient_node", F.lit(None).cast("timestamp").alias("sent_at"),
        no_params.alias("params"))
    ending = F.when(F.col("kind") == "weights", "/agg").otherwise("/train")
    return (rounds.unionByName(weights).join(nodes, "sender_node", "left")
            .select("kind", "sender_node", "item", "recipient_node", F.concat("node_key", ending).alias("topic"), "sent_at", "params"))
