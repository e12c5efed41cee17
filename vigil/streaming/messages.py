"""Continuous message-log jobs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from vigil.operators import messages as msg
from vigil.session import run_folder
from vigil.sources.tables import read_stream

_KEPT = T.StructType([T.StructField("msg_seq", T.LongType()), T.StructField("receiver", T.StringType()),
                      T.StructField("sender_id", T.StringType()), T.StructField("sent_ts", T.DoubleType())])
_DECODED = ("msg_seq bigint, receiver string, arrival_ts timestamp, kind string, sender_key string, own boolean, valid_json boolean, "
            "sender_id string, sent_ts double, params map<string,string>, label_rows int, reason string")
_MARK = T.StructType([T.StructField("high_water", T.DoubleType())])


def _high_water(key, batches, state):
    """Keep updates whose time beats every earlier one of the (receiver, sender) key."""
    mark = state.get[0] if state.exists else None
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("msg_seq", kind="stable")
    keep = []
    for ts in pdf["sent_ts"].tolist():
        ok = mark is None or ts > mark
        keep.append(ok)
        if mark is None or ts > mark:
            mark = ts
    state.update((mark,))
    yield pdf.loc[keep, ["msg_seq", "receiver", "sender_id", "sent_ts"]]


def stale_filter_stream_query(updates: DataFrame, folder: str, available_now: bool = True):
    """Start the stale filter over a stream of parameter updates into a Parquet table in ``folder``."""
    kept = updates.select("msg_seq", "receiver", "sender_id", "sent_ts").groupBy("receiver", "sender_id") \
        .applyInPandasWithState(_high_water, _KEPT, _MARK, "append", GroupStateTimeout.NoTimeout)
    writer = (kept.writeStream.format("parquet").option("path", f"{folder}/kept")
              .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stale_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log as a stream through the stale filter and return the kept updates."""
    folder = run_folder(spark, "stale_filter_stream")
    updates = msg.parameter_updates(read_stream(spark, data_dir, "messages"))
    stale_filter_stream_query(updates, folder).awaitTermination()
    return spark.read.schema(_KEPT).parquet(f"{folder}/kept")


def message_decode_stream_query(messages: DataFrame, folder: str, available_now: bool = True):
    """Decode a message stream; accepted messages go to a table per kind, rejected ones to quarantine."""
    decoded = msg.decode_messages(messages).select(*msg.DECODED_COLUMNS)

    def write(batch: DataFrame, _batch_id: int) -> None:
        # Appends keyed by msg_seq; rows already stored (a replayed batch) are skipped.
        from vigil.streaming.ingest import _stored_keys
        spark = batch.sparkSession
        batch = batch.persist()
        for name, rows in (("accepted", batch.filter("reason IS NULL")), ("quarantine", batch.filter("reason IS NOT NULL"))):
            path = f"{folder}/{name}"
            stored = _stored_keys(spark, path, ["msg_seq"])
            if stored is not None:
                rows = rows.join(stored, "msg_seq", "left_anti")
            writer = rows.write.mode("append")
            if name == "accepted":
                writer = writer.partitionBy("kind")
            writer.parquet(path)
        batch.unpersist()

    w = decoded.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def decoded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and quarantined messages of a decoding stream, as one table."""
    accepted, rejected = (spark.read.schema(_DECODED).parquet(f"{folder}/{name}").select(*msg.DECODED_COLUMNS)
                          for name in ("accepted", "quarantine"))
    return accepted.unionByName(rejected)


def message_log_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Read the message log as a stream into a table per kind and a quarantine table; return both.

    Given the ``folder`` of an earlier run, it goes on from that run's checkpoint.
    """
    folder = folder or run_folder(spark, "message_log_stream")
    message_decode_stream_query(read_stream(spark, data_dir, "messages"), folder).awaitTermination()
    return decoded_tables(spark, folder)
