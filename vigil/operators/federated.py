"""Model updates: validation and tensor-by-tensor federated averaging.

An update is delivered as one row per tensor chunk of 256 row-major values
(``values`` for float tensors, ``int_values`` for the others).  Averaging
works on whole chunks: the chunks of the kept updates are grouped by
(round, tensor, chunk) and summed element-wise with array functions, so a
weight is never exploded into its own row and the work spreads over every
chunk of every tensor.

Among the kept updates the earliest arriving one fixes the tensors: a float
tensor is the element-wise mean over the kept updates holding it with the
same shape, other tensors are copied from that first update, and tensors it
lacks are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 256


def chunks_once(weight_updates: DataFrame) -> DataFrame:
    """One row per (update, tensor, chunk): redelivered copies of a chunk are identical."""
    return weight_updates.dropDuplicates(["update_id", "tensor", "chunk"])


def validate(weight_updates: DataFrame) -> DataFrame:
    """Per update and tensor: size, chunk count, ``ok`` and the update-wide ``update_ok``."""
    rows = chunks_once(weight_updates)
    row_ok = F.when(F.col("is_float"), F.col("values").isNotNull() & F.col("int_values").isNull()).otherwise(
        F.col("values").isNull() & F.col("int_values").isNotNull())
    count = F.when(F.col("is_float"), F.size("values")).otherwise(F.size("int_values"))
    per_tensor = (rows.groupBy("update_id", "tensor")
                  .agg(F.min_by("sender_node", "chunk").alias("sender_node"),
                       F.min_by("receiver_node", "chunk").alias("receiver_node"),
                       F.min_by("shape", "chunk").alias("shape"), F.count("*").cast("int").alias("chunks"),
                       F.min("chunk").alias("_min"), F.max("chunk").alias("_max"),
                       F.count_distinct("chunk").alias("_distinct"),
                       F.count_distinct("is_float").alias("_kinds"), F.count_distinct("shape").alias("_shapes"),
                       F.bool_and(F.coalesce(row_ok, F.lit(False))).alias("_rows_ok"),
                       F.sum(F.coalesce(count, F.lit(0))).alias("_values"),
                       F.bool_and(F.col("ts").isNotNull()).alias("_has_ts"),
                       F.max("ts").alias("_ts"), F.min("arrival_ts").alias("_arrival")))
    size = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, d: acc * d.cast("long"))
    ok = ((F.col("_min") == 0) & (F.col("_max") == F.col("chunks") - 1) & (F.col("_distinct") == F.col("chunks"))
          & (F.col("_kinds") == 1) & (F.col("_shapes") == 1) & F.col("_rows_ok") & (F.col("_values") == F.col("size")))
    per_tensor = per_tensor.withColumn("size", size).withColumn("ok", F.coalesce(ok, F.lit(False)))
    w = Window.partitionBy("update_id")
    update_ok = F.bool_and(F.col("ok") & F.col("_has_ts")).over(w)
    return per_tensor.select("update_id", "tensor", "sender_node", "receiver_node", "size", "chunks", "ok",
                             update_ok.alias("update_ok"), F.col("_ts").alias("ts"),
                             F.col("_arrival").alias("arrival_ts"))


def valid_updates(weight_updates: DataFrame) -> DataFrame:
    """One metadata row per update whose every tensor is complete and consistent."""
    return (validate(weight_updates).filter("update_ok")
            .groupBy("update_id")
            .agg(F.min_by("sender_node", "tensor").alias("sender_node"),
                 F.min_by("receiver_node", "tensor").alias("receiver_node"),
                 F.max("ts").alias("ts"), F.min("arrival_ts").alias("arrival_ts")))


def average(kept: DataFrame, weight_updates: DataFrame, keys: list[str]) -> DataFrame:
    """Average the kept updates of each ``keys`` group tensor by tensor.

    ``kept`` has ``keys``, ``update_id`` and ``arrival_ts``.  Returns keys,
    tensor, chunk, is_float, shape, values, int_values and models (the
    number of kept updates in the group).
    """
    first = (kept.groupBy(*keys)
             .agg(F.min_by("update_id", F.struct("arrival_ts", "update_id")).alias("first_id"),
                  F.count("*").cast("int").alias("models")))
    rows = chunks_once(weight_updates).select("update_id", "tensor", "chunk", "is_float", "shape", "values",
                                              "int_values")
    template = (rows.join(first.select(*keys, F.col("first_id").alias("update_id"), "models"), "update_id")
                .select(*keys, "tensor", "chunk", "is_float", "shape", "models",
                        F.col("values").alias("first_values"), "int_values"))
    floats = template.filter("is_float")
    members = (kept.select(*keys, "update_id").join(rows.filter("is_float"), "update_id")
               .select(*keys, "tensor", "chunk", F.col("shape").alias("m_shape"), "values"))
    joined = floats.join(members, [*keys, "tensor", "chunk"]).filter(F.col("shape") == F.col("m_shape"))
    arrays = F.collect_list(F.transform("values", lambda x: x.cast("double")))
    summed = (joined.groupBy(*keys, "tensor", "chunk")
              .agg(arrays.alias("_arrs"), F.count("*").alias("_n")))
    total = F.aggregate(F.slice("_arrs", 2, 1 << 30), F.get("_arrs", 0),
                        lambda acc, a: F.zip_with(acc, a, lambda p, q: p + q))
    means = summed.select(*keys, "tensor", "chunk",
                          F.transform(total, lambda s: (s / F.col("_n")).cast("float")).alias("values"))
    averaged = (floats.drop("first_values", "int_values").join(means, [*keys, "tensor", "chunk"])
                .withColumn("int_values", F.lit(None).cast("array<bigint>")))
    copied = (template.filter(~F.col("is_float")).drop("first_values")
              .withColumn("values", F.lit(None).cast("array<float>")))
    cols = [*keys, "tensor", "chunk", "is_float", "shape", "values", "int_values", "models"]
    return averaged.select(*cols).unionByName(copied.select(*cols))


def divergence(kept: DataFrame, averages: DataFrame, weight_updates: DataFrame, keys: list[str]) -> DataFrame:
    """Distance of every kept update from its group's average, over the float tensors that entered it.

    Chunks are compared one by one and only sums travel on.  ``relative`` is the distance over the average's own
    length, null where that is 0.  An update that shares no tensor with the average has distance 0 over 0 elements.
    """
    rows = chunks_once(weight_updates).where("is_float").select("update_id", "tensor", "chunk", F.col("shape").alias("_shape"), "values")
    means = averages.where("is_float").select(*keys, "tensor", "chunk", "shape", F.col("values").alias("_mean"))

    def squares(of: F.Column) -> F.Column:
        return F.aggregate(of, F.lit(0.0), lambda total, x: total + x * x)

    apart = F.zip_with("values", "_mean", lambda x, m: x.cast("double") - m.cast("double"))
    compared = (kept.join(rows, "update_id").join(means, [*keys, "tensor", "chunk"]).where("shape = _shape")
                .groupBy(*keys, "update_id")
                .agg(F.sum(F.size("values")).alias("elements"), F.sum(squares(apart)).alias("_apart"),
                     F.sum(squares(F.transform("_mean", lambda m: m.cast("double")))).alias("_length")))
    return kept.join(compared, [*keys, "update_id"], "left").select(
        *keys, "sender_node", "update_id", F.coalesce("elements", F.lit(0)).cast("long").alias("elements"),
        F.coalesce(F.sqrt("_apart"), F.lit(0.0)).alias("distance"),
        F.when(F.col("_length") > 0, F.sqrt("_apart") / F.sqrt("_length")).alias("relative"))


def latest_per_sender(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and sender the update with the greatest ts, ties the earlier (arrival_ts, update_id)."""
    best = F.max_by(F.struct(*updates.columns),
                    F.struct(F.col("ts"), -F.unix_micros("arrival_ts"), -F.col("update_id")))
    return updates.groupBy(*keys, "sender_node").agg(best.alias("_u")).select("_u.*")
