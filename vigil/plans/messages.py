"""Jobs over the node message log, discovery announcements and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.grid import adaptive_candidates
from vigil.operators import messages as msg
from vigil.operators import roster as ros
from vigil.operators.rounds import anchored_windows, keep_latest_in_window
from vigil.session import ensure_utc, materialize
from vigil.sources.tables import Tables

PERCENTILE_ACCURACY = 10_000
AGGREGATORS = ("mean", "vote")


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, data_dir)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged message classified by topic, with its decoded envelope and drop reason."""
    return msg.decode_messages(_tables(spark, data_dir).messages).select(*msg.DECODED_COLUMNS)


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message routed to the consumer that subscribes to its topic."""
    routed = msg.route(msg.decode_messages(_tables(spark, data_dir).messages))
    return routed.select("msg_seq", "receiver", "topic", "consumer")


def envelope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed updates and label sets with whether their envelope is usable."""
    checked = msg.envelope_check(msg.route(msg.decode_messages(_tables(spark, data_dir).messages)))
    return checked.select("msg_seq", "receiver", "consumer", "kept", "reason")


def stale_update_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter updates with whether each beats every earlier one of its sender."""
    updates = msg.parameter_updates(_tables(spark, data_dir).messages)
    return msg.stale_filter(updates).select("msg_seq", "receiver", "sender_id", "sent_ts", "kept")


def update_replay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver and sender: updates, redelivered copies, stale drops and the dropped share."""
    t = _tables(spark, data_dir)
    # Payloads are compared by digest: they are long, and a join on them would move (or broadcast) every text.
    copy = F.sha2("payload", 256).alias("_copy")
    updates = msg.stale_filter(msg.parameter_updates(t.messages).select("msg_seq", "receiver", "sender_id", "sent_ts", copy))
    first_copy = t.messages.groupBy("receiver", copy).agg(F.min("msg_seq").alias("_first"))
    marked = updates.join(first_copy.hint("merge"), ["receiver", "_copy"], "left")
    out = (marked.groupBy("receiver", "sender_id")
           .agg(F.count("*").alias("updates"),
                F.count(F.when(F.col("msg_seq") > F.col("_first"), 1)).alias("redelivered"),
                F.count(F.when(~F.col("kept"), 1)).alias("stale")))
    return out.withColumn("dropped_share", F.col("stale") / F.col("updates"))


def _delays(messages: DataFrame) -> DataFrame:
    d = msg.decode_messages(messages).filter(F.col("kind").isin("agg", "dataset") & F.col("sent_ts").isNotNull())
    return d.withColumn("delay", F.unix_micros("arrival_ts") / F.lit(1e6) - F.col("sent_ts"))


def message_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay from sender time to arrival per receiving node and message kind."""
    d = _delays(_tables(spark, data_dir).messages)
    return (d.groupBy("receiver", "kind")
            .agg(F.count("*").alias("messages"), F.avg("delay").alias("mean_s"),
                 F.min("delay").alias("min_s"), F.max("delay").alias("max_s")))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail delay of parameter updates per receiving node."""
    d = _delays(_tables(spark, data_dir).messages).filter(F.col("kind") == "agg")
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = d.groupBy("receiver").agg(F.count("*").alias("messages"), q.alias("q"))
    return out.select("receiver", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def roster_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's peers heard in discovery announcements."""
    return ros.build_roster(_tables(spark, data_dir).announcements)


def quorum_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter updates with the peers their node knew at arrival and whether that meets its minimum."""
    t = _tables(spark, data_dir)
    return ros.quorum_gate(msg.parameter_updates(t.messages), ros.build_roster(t.announcements), t.topology)


def target_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's configured targets resolved to known peers."""
    t = _tables(spark, data_dir)
    return ros.resolve_targets(t.topology, ros.build_roster(t.announcements))


def update_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes that receive each node's updates."""
    t = _tables(spark, data_dir)
    return ros.update_fanout(t.topology, ros.build_roster(t.announcements))


def _latest_updates(t: Tables) -> DataFrame:
    return msg.latest_per_sender(msg.parameter_updates(t.messages), ["receiver"])


def param_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the senders' latest parameters at each receiver (missing values count as zero)."""
    return msg.mean_params(_latest_updates(_tables(spark, data_dir)), ["receiver"])


def param_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each parameter among the senders' latest updates at each receiver."""
    return msg.vote_params(_latest_updates(_tables(spark, data_dir)), ["receiver"])


def window_members(t: Tables) -> DataFrame:
    """Parameter updates assigned to their receiver's anchored windows."""
    # The decoded updates feed the gate, the window scan and the member join: store them once.
    updates = materialize(msg.parameter_updates(t.messages))
    gate = ros.quorum_gate(updates, ros.build_roster(t.announcements), t.topology).select("msg_seq", "passed")
    meta = (updates.join(gate, "msg_seq", "left")
            .select("receiver", F.col("msg_seq").alias("seq"), F.unix_micros("arrival_ts").alias("arrival_us"),
                    F.col("sender_id").alias("sender"), "sent_ts", "passed"))
    windows = anchored_windows(meta, "receiver")
    return (updates.withColumnRenamed("msg_seq", "seq").withColumn("sender", F.col("sender_id"))
            .join(windows, ["receiver", "seq"]))


def _window_kept(t: Tables) -> DataFrame:
    return keep_latest_in_window(window_members(t), ["receiver", "window_no"])


def latest_update_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update each window keeps per sender, with member counts and first-arrival order."""
    kept = _window_kept(_tables(spark, data_dir))
    return kept.select("receiver", "window_no", "sender_id", F.col("seq").alias("msg_seq"), "sent_ts",
                       "members", "sender_order")


def rounds_from_members(members: DataFrame) -> DataFrame:
    """One result row per window from its members: senders, mean and vote of the kept updates."""
    kept = keep_latest_in_window(members, ["receiver", "window_no"]).withColumnRenamed("seq", "msg_seq")
    keys = ["receiver", "window_no"]
    heads = kept.groupBy(*keys).agg(F.first("opened_at").alias("opened_at"),
                                    F.first("opener_seq").alias("opener_msg_seq"),
                                    F.count("*").cast("int").alias("senders"))
    means = (msg.mean_params(kept, keys).groupBy(*keys)
             .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("param", "value")))).alias("mean_params")))
    votes = (msg.vote_params(kept, keys).groupBy(*keys)
             .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("param", "value")))).alias("vote_params")))
    empty_d = F.create_map().cast("map<string,double>")
    empty_s = F.create_map().cast("map<string,string>")
    return (heads.join(means, keys, "left").join(votes, keys, "left")
            .select(*keys, "opened_at", "opener_msg_seq", "senders",
                    F.coalesce("mean_params", empty_d).alias("mean_params"),
                    F.coalesce("vote_params", empty_s).alias("vote_params")))


def _window_rounds(t: Tables) -> DataFrame:
    return rounds_from_members(window_members(t))


def param_round_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored 5-second parameter windows per aggregating node, combined by mean and by vote."""
    return _window_rounds(_tables(spark, data_dir))


def round_aggregate_by_method(spark: SparkSession, data_dir: str, method: str = "mean") -> DataFrame:
    """Each parameter window combined by the aggregator named ``method`` ('mean' or 'vote')."""
    if method not in AGGREGATORS:
        raise ValueError(f"unknown aggregator {method!r}; expected one of {AGGREGATORS}")
    rounds = _window_rounds(_tables(spark, data_dir))
    params = (F.transform_values("mean_params", lambda k, v: v.cast("string"))
              if method == "mean" else F.col("vote_params"))
    return rounds.select("receiver", "window_no", F.lit(method).alias("method"), params.alias("agg_params"))


def adaptive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next search grid around each window's voted parameters."""
    rounds = _window_rounds(_tables(spark, data_dir))
    entries = rounds.select("receiver", "window_no", F.explode("vote_params").alias("name", "value"))
    return entries.select("receiver", "window_no", F.concat(F.lit("classifier__"), "name").alias("param"),
                          adaptive_candidates(F.col("value")).alias("candidates"))


def _label_sets(t: Tables) -> DataFrame:
    """Per receiver and sender, the latest usable label set, and whether the receiver can fuse."""
    d = msg.decode_messages(t.messages)
    candidates = d.filter((F.col("kind") == "dataset") & F.col("valid_json") & F.col("sender_id").isNotNull()
                          & (F.coalesce(F.col("label_rows"), F.lit(0)) > 0))
    latest = (candidates.groupBy("receiver", "sender_id")
              .agg(F.max_by(F.struct("msg_seq", "label_rows", "own", "payload"), "msg_seq").alias("s"))
              .select("receiver", "sender_id", "s.*"))
    per_receiver = (latest.groupBy("receiver")
                    .agg((F.max(F.col("own").cast("int")).eqNullSafe(1)
                          & (F.count_distinct(F.when(~F.coalesce("own", F.lit(False)), F.col("sender_id"))) >= 2))
                         .alias("ready")))
    return latest.join(per_receiver, "receiver")


def label_set_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receiver's latest label set per device and whether it has enough peers' sets to fuse."""
    sets = _label_sets(_tables(spark, data_dir))
    return sets.select("receiver", "sender_id", "msg_seq", "label_rows", "own", "ready")


def _history(sets: DataFrame) -> DataFrame:
    from vigil.functions.timefmt import parse_exchange_text
    rows = F.try_variant_get(F.try_parse_json("payload"), "$.labelled_df", "array<map<string,string>>")
    exploded = sets.select("receiver", "sender_id", "own", "ready", F.posexplode(rows).alias("position", "entry"))
    flags = F.transform_values(F.map_filter("entry", lambda k, v: k != "ts"), lambda k, v: v.try_cast("int"))
    return exploded.select("receiver", "sender_id", "own", "ready", F.col("position").cast("int"),
                           parse_exchange_text(F.col("entry")["ts"]).alias("ts"),
                           F.map_from_entries(F.array_sort(F.map_entries(flags))).alias("flags"))


def labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept label sets unpacked into one row per labelled moment."""
    h = _history(_label_sets(_tables(spark, data_dir)))
    return h.select("receiver", "sender_id", "position", "ts", "flags")


def label_set_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A receiver's own label set fused with its peers' sets by nearest timestamp, with global status."""
    from vigil.operators.asof import nearest_asof
    from vigil.operators.fusion import merge_maps, sorted_map
    from vigil.operators.rules import load_rules

    t = _tables(spark, data_dir)
    rules = load_rules(t.safety_rules)
    h = _history(_label_sets(t)).filter(F.col("ready"))
    roster = h.groupBy("receiver").agg(F.array_sort(F.collect_set("sender_id")).alias("roster"))
    left = h.filter(F.col("own")).join(roster, "receiver")
    right = h.filter(~F.col("own"))
    m = nearest_asof(left.select("receiver", "position", "ts", "flags", "roster"),
                     right.select("receiver", "sender_id", "position", "ts", "flags"),
                     by=["receiver"], left_key=["position"], right_group="sender_id",
                     right_order=["position"], right_payload=["flags"], left_carry=["ts", "flags", "roster"])
    peers = right.select("receiver", "sender_id").distinct().groupBy("receiver").agg(F.count("*").alias("n_peers"))
    per_anchor = (m.groupBy("receiver", "_b", "position")
                  .agg(F.first("ts").alias("ts"), F.first("flags").alias("own_flags"),
                       F.first("roster").alias("roster"), F.count("*").alias("matched"),
                       F.collect_list("match.flags").alias("peer_flags"))
                  .join(peers, "receiver")
                  .filter(F.col("matched") == F.col("n_peers")))
    flags = sorted_map(F.map_concat(F.col("own_flags"), merge_maps(F.col("peer_flags"))))
    fused = per_anchor.select("receiver", "position", "ts", flags.alias("flags"), "roster")
    return fused.select("receiver", "position", "ts", "flags",
                        rules.status(F.col("flags"), F.col("roster")).alias("global_status"))
