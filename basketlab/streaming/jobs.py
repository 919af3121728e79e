"""Streaming jobs over landing folders that receive table files.

Common pattern: read the folder as a file stream (oldest files first, in
batches of bounded size), drop exact repeated deliveries, then join, aggregate and write
through a checkpoint. ``run_available`` drains what is in the folder and stops;
running it again after a stop resumes from the checkpoint, so nothing is lost
or counted twice.

No watermark is set: a repeat is recognised and a line finds its order however
late either arrives. The state therefore holds every row seen. It lives in
RocksDB on the executors' disks and in the checkpoint, not in memory, and is
dealt out by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.functions.columns import EVAL_SETS, canonical_eval_set, weekday_name
from basketlab.operators.lines import dealt_by_order
from basketlab.sources.schemas import LINE_COLUMNS, LINES, ORDER_COLUMNS, ORDERS
from basketlab.streaming.batch_log import BatchLog
from basketlab.streaming.keyed_table import KeyedTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


BATCH_BYTES = 256 << 20
"""Bytes of files in a batch. Each batch has a fixed cost, so many small files should share one."""


def read_landing(spark: SparkSession, folder: str, schema: T.StructType,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over ``folder`` and its subfolders, oldest files first."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .option("recursiveFileLookup", True).parquet(folder))


def drop_repeats(stream: DataFrame) -> DataFrame:
    """Drop exact repeated deliveries (identical rows, arrival time included)."""
    return stream.dropDuplicates(stream.columns)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable)."""
    conf = SparkSession.getActiveSession().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


# -- orders -----------------------------------------------------------------

ORDER_TABLE = T.StructType([f for f in ORDERS.fields])
QUARANTINE = T.StructType([*ORDERS.fields, T.StructField("failed_rule", T.StringType())])


def ingest_orders_stream(spark: SparkSession, landing: str, out_root: str) -> None:
    """Stream orders into a canonical, de-duplicated table with quarantine.

    eval_set is trimmed and lower-cased; orders whose value is then not
    prior, train or test go to the quarantine part.
    """
    log = BatchLog(spark, f"{out_root}/log")

    def batch(df: DataFrame, batch_id: int) -> None:
        canon = df.withColumn("eval_set", canonical_eval_set("eval_set"))
        valid = F.col("eval_set").isin(*EVAL_SETS)
        log.write(batch_id, {
            "orders": canon.where(valid),
            "quarantine": canon.where(~valid | F.col("eval_set").isNull()).withColumn(
                "failed_rule", F.lit("eval_set not prior, train or test")),
        })

    stream = drop_repeats(read_landing(spark, landing, ORDERS))
    run_available(stream.writeStream.foreachBatch(batch), f"{out_root}/checkpoint")


def ingested_orders(spark: SparkSession, out_root: str) -> DataFrame:
    """The ingested orders: one row per order (copies across batches collapse)."""
    return BatchLog(spark, f"{out_root}/log").read("orders", ORDER_TABLE).distinct()


def quarantined_orders(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchLog(spark, f"{out_root}/log").read("quarantine", QUARANTINE).distinct()


# -- reorder rate per weekday and hour --------------------------------------

RATE_CELLS = T.StructType([
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("lines", T.LongType()),
    T.StructField("reorders", T.LongType()),
])


def reorder_rate_stream(spark: SparkSession, landing: str, orders: DataFrame,
                        out_root: str) -> None:
    """Keep per-cell line and reorder counts current as prior lines arrive.

    Lines are joined to the (static) orders table, so late lines still find
    their order. Each batch logs the counts of its own new lines, one row per
    weekday-hour cell, which add up; the stream's state is for repeats alone.
    """
    log = BatchLog(spark, f"{out_root}/log")
    o = orders.select(*ORDER_COLUMNS).distinct()

    def batch(lines: DataFrame, batch_id: int) -> None:
        cells = (lines.join(o, "order_id")
                 .groupBy("order_dow", "order_hour_of_day")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("reordered").alias("reorders")))
        log.write(batch_id, {"cells": cells})

    lines = drop_repeats(read_landing(spark, landing, LINES))
    run_available(lines.writeStream.foreachBatch(batch), f"{out_root}/checkpoint")


def streamed_reorder_rate(spark: SparkSession, out_root: str) -> DataFrame:
    """The cells of all batches together as (day, hour, reorder_rate)."""
    cells = (BatchLog(spark, f"{out_root}/log").read("cells", RATE_CELLS).groupBy("order_dow", "order_hour_of_day")
             .agg(F.sum("lines").alias("lines"), F.sum("reorders").alias("reorders")))
    return cells.select(weekday_name("order_dow").alias("day"), "order_hour_of_day",
                        (F.col("reorders") / F.col("lines")).alias("reorder_rate"))


# -- top product names -------------------------------------------------------

NAME_COUNTS = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("line_count", T.LongType()),
])


def top_products_stream(spark: SparkSession, landing: str, products: DataFrame,
                        out_root: str) -> None:
    """Keep line counts per product name current as prior lines arrive.

    Each batch logs the counts of its own new lines, which add up.
    """
    log = BatchLog(spark, f"{out_root}/log")
    names = products.select("product_id", "product_name")

    def batch(lines: DataFrame, batch_id: int) -> None:
        counts = (lines.join(names, "product_id").groupBy("product_name")
                  .agg(F.count(F.lit(1)).alias("line_count")))
        log.write(batch_id, {"counts": counts})

    lines = drop_repeats(read_landing(spark, landing, LINES))
    run_available(lines.writeStream.foreachBatch(batch), f"{out_root}/checkpoint")


def streamed_top_products(spark: SparkSession, out_root: str, k: int = 10) -> DataFrame:
    from basketlab.operators.explore import ranked_top

    counts = (BatchLog(spark, f"{out_root}/log").read("counts", NAME_COUNTS)
              .groupBy("product_name").agg(F.sum("line_count").alias("line_count")))
    return ranked_top(counts, "product_name", "line_count", k)


# -- line merge (upsert) -----------------------------------------------------

MERGED_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def merged_table(spark: SparkSession, out_root: str, buckets: int = 64) -> KeyedTable:
    """The line table that :func:`merge_lines_stream` keeps."""
    return KeyedTable(spark, f"{out_root}/table", MERGED_LINES, ["order_id", "product_id"], latest_per_line, buckets)


def merge_lines_stream(spark: SparkSession, landing: str, out_root: str, buckets: int = 64) -> None:
    """Upsert arriving lines into a table keyed by (order_id, product_id).

    Of several rows of a line the latest wins, then the larger cart position.
    Replays and repeats change nothing.
    """
    table = merged_table(spark, out_root, buckets)
    stream = read_landing(spark, landing, LINES)
    run_available(stream.writeStream.foreachBatch(lambda df, batch_id: table.upsert(batch_id, df) and None), f"{out_root}/checkpoint")


def latest_per_line(df: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): latest loaded_at, then larger cart position."""
    best = F.max(F.struct("loaded_at", "add_to_cart_order", "reordered"))
    return (df.groupBy("order_id", "product_id").agg(best.alias("_b"))
            .select("order_id", "product_id", "_b.add_to_cart_order", "_b.reordered",
                    "_b.loaded_at"))


def merged_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """The merged line table."""
    return merged_table(spark, out_root).read()


# -- user features from two streams ------------------------------------------

#: Per user what its features are made of; all parts of a row can be added up.
USER_STATE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("orders", T.ArrayType(T.LongType())),
    T.StructField("lines", T.LongType()),
    T.StructField("gaps", T.LongType()),
    T.StructField("gap_days", T.DoubleType()),
    T.StructField("reorders", T.LongType()),
    T.StructField("by_dow", T.ArrayType(T.LongType())),
    T.StructField("by_hour", T.ArrayType(T.LongType())),
])


def _counts(values: list) -> Column:
    return F.array(*[F.coalesce(v, F.lit(0).cast("long")) for v in values])


def line_states(details: DataFrame) -> DataFrame:
    """The state of each user over these lines alone."""
    count = lambda column, size: _counts([F.count_if(F.col(column) == k) for k in range(size)])
    return details.groupBy("user_id").agg(
        F.sort_array(F.collect_set("order_id")).alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.count("days_since_prior_order").alias("gaps"), F.coalesce(F.sum("days_since_prior_order"), F.lit(0.0)).alias("gap_days"),
        F.coalesce(F.sum("reordered"), F.lit(0)).alias("reorders"),
        count("order_dow", 7).alias("by_dow"), count("order_hour_of_day", 24).alias("by_hour"))


def add_states(states: DataFrame) -> DataFrame:
    """One state per user: sums of its states, and their orders together."""
    total = lambda column, size: _counts([F.sum(F.col(column)[k]) for k in range(size)])
    return states.groupBy("user_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("orders")))).alias("orders"),
        *[F.sum(c).alias(c) for c in ("lines", "gaps", "gap_days", "reorders")],
        total("by_dow", 7).alias("by_dow"), total("by_hour", 24).alias("by_hour"))


def state_features(states: DataFrame) -> DataFrame:
    """The features of each user, read off its state. Of equally frequent days or hours the first counts."""
    most = lambda column: (F.array_position(column, F.array_max(column)) - 1).cast("int")
    return states.select(
        "user_id", F.size("orders").cast("long").alias("user__order_count"), F.col("lines").alias("user__product_count"),
        F.try_divide("gap_days", "gaps").alias("user__days_since_prior_order_mean"), (F.col("reorders") / F.col("lines")).alias("user__reordered_mean"),
        most("by_dow").alias("user__most_dow"), most("by_hour").alias("user__most_hod"))


def user_state_table(spark: SparkSession, out_root: str, buckets: int = 64) -> KeyedTable:
    """The states that :func:`user_features_stream` keeps."""
    return KeyedTable(spark, f"{out_root}/users", USER_STATE, ["user_id"], add_states, buckets)


def first_seen(known: DataFrame, arrived: DataFrame, n_lines: int) -> DataFrame:
    """The rows of ``arrived`` that ``known`` lacks, once each."""
    rows = known.withColumn("_new", F.lit(False)).unionByName(arrived.withColumn("_new", F.lit(True)))
    rows = dealt_by_order(rows, n_lines)
    return rows.groupBy(*arrived.columns).agg(F.bool_and("_new").alias("_new")).where("_new").drop("_new")


def user_features_stream(spark: SparkSession, orders_landing: str, lines_landing: str,
                         out_root: str, buckets: int = 64) -> None:
    """Maintain per-user habits as orders and prior lines arrive.

    A log keeps every order and line once, so lines wait in it for their order
    and the other way round, however far apart they arrive. A batch pairs its new
    lines with all orders and its new orders with earlier lines, and adds these
    pairs to the states of their users.
    """
    log = BatchLog(spark, f"{out_root}/log")
    table = user_state_table(spark, out_root, buckets)
    kept = {"orders": T.StructType([f for f in ORDERS if f.name in ORDER_COLUMNS]),
            "lines": T.StructType([f for f in LINES if f.name in LINE_COLUMNS])}

    def batch(df: DataFrame, batch_id: int) -> None:
        before = {name: log.read(name, schema, range(batch_id)) for name, schema in kept.items()}
        arrived = {name: df.where(F.col("_table") == name).select(*schema.names) for name, schema in kept.items()}
        n_lines = before["lines"].count() + arrived["lines"].count()
        log.write(batch_id, {name: first_seen(before[name], arrived[name], n_lines) for name in kept})
        new = {name: log.read(name, schema, range(batch_id, batch_id + 1)) for name, schema in kept.items()}
        dealt = lambda rows: dealt_by_order(rows, n_lines)
        pairs = (dealt(new["lines"]).join(dealt(before["orders"].unionByName(new["orders"])), "order_id")
                 .unionByName(dealt(before["lines"]).join(dealt(new["orders"]), "order_id")))
        table.upsert(batch_id, line_states(pairs))

    landed = (read_landing(spark, orders_landing, ORDERS).withColumn("_table", F.lit("orders"))
              .unionByName(read_landing(spark, lines_landing, LINES).withColumn("_table", F.lit("lines")), allowMissingColumns=True))
    run_available(landed.writeStream.foreachBatch(batch), f"{out_root}/checkpoint")


def streamed_user_features(spark: SparkSession, out_root: str) -> DataFrame:
    """The current features of all users."""
    return state_features(user_state_table(spark, out_root).read())
