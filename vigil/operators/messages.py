"""The node message log: classify, decode, route and filter messages.

Topics: ``{sender}/agg`` parameter updates, topics containing ``dataset``
label sets, ``system/peers`` and ``system/control/...``.  A node also logs
its own updates; consumers drop those.  Payloads are JSON envelopes
``{"id", "ts", ...}``; each payload is parsed once into a VARIANT and all
fields are read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.sequence import prior_max

NUMERIC_JSON = ("BIGINT", "DOUBLE", "INT", "SMALLINT", "TINYINT", "FLOAT")
CONSUMERS = {"agg": "aggregator", "dataset": "labeller", "control": "controller", "peers": "roster"}
MSG_BLOCK = 1 << 16
# A key with a bare number as its value.
NUMBER_FIELD = r'("(?:[^"\\]|\\.)*+"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def message_kind(topic: Column) -> Column:
    return (F.when(topic.rlike(r"^[^/]+/agg$"), F.lit("agg"))
            .when(topic.contains("dataset"), F.lit("dataset"))
            .when(topic == "system/peers", F.lit("peers"))
            .when(topic.startswith("system/control/"), F.lit("control"))
            .otherwise(F.lit("other")))


def _is_numeric(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*NUMERIC_JSON) | t.startswith("DECIMAL")


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message with its kind, sender, envelope fields and drop reason."""
    kind = message_kind(F.col("topic"))
    v = F.try_parse_json("payload")
    ts_v = F.try_variant_get(v, "$.ts", "variant")
    labelled = F.try_variant_get(v, "$.labelled_df", "array<variant>")
    # Numbers are quoted first, as the JSON functions would write them anew (0.10 as 0.1).
    quoted = F.when(F.col("payload").contains("trained_params"), F.regexp_replace("payload", NUMBER_FIELD, '$1"$2"'))
    params = F.from_json(F.get_json_object(quoted, "$.trained_params"), "map<string,string>")
    staged = messages.select(
        "msg_seq", "receiver", "arrival_ts", "topic", "payload", kind.alias("kind"),
        F.schema_of_variant(v).startswith("OBJECT").alias("_obj"),
        F.try_variant_get(v, "$.id", "string").alias("sender_id"),
        F.when(_is_numeric(ts_v), F.try_variant_get(v, "$.ts", "double")).alias("sent_ts"),
        F.when(labelled.isNotNull(), F.size(labelled)).alias("label_rows"),
        params.alias("params"))
    sender_key = F.when(F.col("kind").isin("agg", "dataset"), F.substring_index("topic", "/", 1))
    staged = (staged.withColumn("sender_key", sender_key)
              .withColumn("own", F.col("sender_key") == F.col("receiver"))
              .withColumn("valid_json", F.coalesce(F.col("_obj"), F.lit(False))))
    routed = F.col("kind").isin("agg", "dataset")
    reason = (F.when(~routed, F.lit(None))
              .when(~F.col("valid_json"), F.lit("bad_json"))
              .when(F.col("own"), F.lit("own"))
              .when(F.col("sender_id").isNull(), F.lit("no_id"))
              .when(F.col("sent_ts").isNull(), F.lit("no_ts"))
              .when((F.col("kind") == "dataset") & (F.coalesce(F.col("label_rows"), F.lit(0)) == 0),
                    F.lit("empty_set")))
    return staged.withColumn("reason", reason.cast("string"))


DECODED_COLUMNS = ["msg_seq", "receiver", "arrival_ts", "kind", "sender_key", "own", "valid_json",
                   "sender_id", "sent_ts", "params", "label_rows", "reason"]


def route(decoded: DataFrame) -> DataFrame:
    """Messages that have a consumer, with that consumer (own updates and label sets dropped)."""
    consumer = (F.when((F.col("kind") == "agg") & ~F.coalesce(F.col("own"), F.lit(False)), F.lit("aggregator"))
                .when((F.col("kind") == "dataset") & ~F.coalesce(F.col("own"), F.lit(False)), F.lit("labeller"))
                .when(F.col("kind") == "control", F.lit("controller"))
                .when(F.col("kind") == "peers", F.lit("roster")))
    return decoded.withColumn("consumer", consumer).filter(F.col("consumer").isNotNull())


def envelope_check(routed: DataFrame) -> DataFrame:
    """Aggregator and labeller messages with ``kept`` and the first failed check."""
    rows = routed.filter(F.col("consumer").isin("aggregator", "labeller"))
    reason = (F.when(~F.col("valid_json"), F.lit("bad_json"))
              .when(F.col("sender_id").isNull(), F.lit("no_id"))
              .when(F.col("sent_ts").isNull(), F.lit("no_ts"))
              .when((F.col("consumer") == "labeller") & (F.coalesce(F.col("label_rows"), F.lit(0)) == 0),
                    F.lit("empty_set")))
    return rows.withColumn("reason", reason.cast("string")).withColumn("kept", F.col("reason").isNull())


def parameter_updates(messages: DataFrame) -> DataFrame:
    """Aggregator messages that pass the envelope checks (the input of every parameter job)."""
    return (envelope_check(route(decode_messages(messages)))
            .filter((F.col("consumer") == "aggregator") & F.col("kept")))


def stale_filter(updates: DataFrame) -> DataFrame:
    """Add ``kept``: the update's time beats every earlier one of its sender at its receiver.

    The running maximum is computed in msg_seq blocks with a carried maximum
    from earlier blocks, so a busy receiver is not sorted in one task.
    """
    block = F.floor(F.col("msg_seq") / F.lit(MSG_BLOCK)).cast("long")
    marked = prior_max(updates, ["receiver", "sender_id"], "msg_seq", "sent_ts", block, out="_prior")
    return marked.withColumn("kept", F.col("_prior").isNull() | (F.col("sent_ts") > F.col("_prior"))).drop("_prior")


def latest_per_sender(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and sender, the update with the greatest sent_ts, ties the lower msg_seq."""
    best = F.max_by(F.struct(*updates.columns), F.struct(F.col("sent_ts"), -F.col("msg_seq")))
    return updates.groupBy(*keys, "sender_id").agg(best.alias("_u")).select("_u.*")


def param_entries(updates: DataFrame, keys: list[str]) -> DataFrame:
    """One row per update and parameter: keys, sender, msg_seq, param, value text, numeric value."""
    return (updates.select(*keys, "sender_id", "msg_seq", F.explode("params").alias("param", "value"))
            .withColumn("num", F.col("value").try_cast("double")))


def mean_params(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and parameter: sum of numeric values / number of updates (missing reads 0).

    Parameters with any non-numeric (or null) value are left out.
    """
    n = updates.groupBy(*keys).agg(F.count("*").alias("nodes"))
    entries = param_entries(updates, keys)
    sums = (entries.groupBy(*keys, "param")
            .agg(F.sum("num").alias("total"), F.count(F.when(F.col("num").isNull(), 1)).alias("bad")))
    return (sums.filter(F.col("bad") == 0).join(n, keys)
            .select(*keys, "param", F.col("nodes").cast("int"), (F.col("total") / F.col("nodes")).alias("value")))


def vote_params(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and parameter: the most frequent value text; ties to the earliest first holder."""
    entries = param_entries(updates, keys)
    counts = (entries.groupBy(*keys, "param", "value")
              .agg(F.count("*").alias("votes"), F.min("msg_seq").alias("first_seq")))
    best = F.max_by(F.struct("value", "votes"), F.struct(F.col("votes"), -F.col("first_seq")))
    return (counts.groupBy(*keys, "param").agg(best.alias("b"))
            .select(*keys, "param", F.col("b.value").alias("value"), F.col("b.votes").cast("int").alias("votes")))
