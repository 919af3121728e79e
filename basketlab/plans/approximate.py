"""Cheap approximate variants of popularity and rate reports.

They trade a bounded error for less work: sketches instead of exact
distinct counts, no de-duplication shuffle for heavy hitters, and a
sample of orders for a quick look at rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import explore
from basketlab.operators.lines import order_details
from basketlab.operators.sampling import HASH_BITS, key_hash
from basketlab.sources.tables import BasketTables

#: Relative standard deviation of the distinct-count sketches (HyperLogLog++).
REACH_RSD = 0.02


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users and orders per product (HyperLogLog++).

    One partially aggregated pass over the raw lines; repeats never change a
    sketch, so no de-duplication is needed for the estimates themselves.
    """
    t = BasketTables.load(spark, data_dir)
    owned = t.prior.select("order_id", "product_id").join(t.orders.select("order_id", "user_id"), "order_id")
    return owned.groupBy("product_id").agg(
        F.greatest(F.approx_count_distinct("user_id", REACH_RSD), F.lit(1)).alias("approx_users"),
        F.greatest(F.approx_count_distinct("order_id", REACH_RSD), F.lit(1)).alias(
            "approx_orders"))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most bought product ids by line count, in one pass over the raw lines.

    Counting raw lines skips the de-duplication shuffle: a repeated
    delivery adds at most the repeat rate (well under 1% of all lines) to
    a count, inside the allowed error. Counts are combined map-side, so
    only one row per product and partition is shuffled, and the hot
    product costs no more than any other.
    """
    lines = BasketTables.load(spark, data_dir).prior
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "product_id").limit(k)


def sampling_shares(details: DataFrame, fraction: float, bound: float, min_lines: int) -> DataFrame:
    """Per weekday and hour the share of orders to sample: order_dow, order_hour_of_day, share.

    ``details`` are the lines of a first sample of this fraction. How much the
    reorder rate varies between its orders tells how many a cell needs for an
    error of four standard deviations to stay within the bound. Cells that
    seem to have less than three quarters of ``min_lines`` are left as they are.
    """
    orders = details.groupBy("order_dow", "order_hour_of_day", "order_id").agg(
        F.count(F.lit(1)).cast("double").alias("m"), F.sum("reordered").cast("double").alias("r"))
    cells = orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("m").alias("lines"), (F.sum("r") / F.sum("m")).alias("p"),
        F.sum(F.col("m") * F.col("m")).alias("mm"), F.sum(F.col("m") * F.col("r")).alias("mr"), F.sum(F.col("r") * F.col("r")).alias("rr"))
    spread = (F.col("rr") - 2 * F.col("p") * F.col("mr") + F.col("p") * F.col("p") * F.col("mm")) / (F.col("n") - 1)
    needed = 16 * spread * F.col("n") * F.col("n") / (F.col("lines") * F.col("lines") * bound * bound)
    large = (F.col("n") > 1) & (F.col("lines") >= 0.75 * min_lines * fraction)
    share = F.when(large, F.greatest(F.lit(fraction), needed / (needed + F.col("n") / fraction))).otherwise(fraction)
    return cells.select("order_dow", "order_hour_of_day", share.alias("share"))


def sampled_rate(lines: DataFrame, orders: DataFrame, fraction: float = 0.1, seed: int = 42,
                 bound: float = 0.02, min_lines: int = 20_000) -> DataFrame:
    """Reorder rate per weekday and hour from a seeded sample of whole orders.

    An order is in the sample when a salted hash of its id falls under its
    cell's share, so lines and orders are cut before the join shuffles them.
    Cells of at least ``min_lines`` lines keep the error bound: where the first
    sample is too small for it, they are sampled again with a larger share.
    In large tables that is nowhere, and the first sample is all that is read.
    """
    place = key_hash(["order_id"], f"orders:{seed}") / F.lit(float(1 << HASH_BITS))
    first = order_details(lines.where(place < fraction), orders.where(place < fraction)).persist()
    shares = sampling_shares(first, fraction, bound, min_lines).collect()
    most = max((r["share"] for r in shares), default=fraction)
    if most <= fraction:
        return explore.reorder_rate_by_day_hour(first)
    first.unpersist()
    # At most one row per weekday and hour: a bounded broadcast.
    cells = F.broadcast(lines.sparkSession.createDataFrame(shares))
    chosen = (orders.where(place < most).join(cells, ["order_dow", "order_hour_of_day"], "left")
              .where(place < F.coalesce("share", F.lit(fraction))).select(*orders.columns))
    return explore.reorder_rate_by_day_hour(order_details(lines.where(place < most), chosen))


def sampled_reorder_rate_by_day_hour(spark: SparkSession, data_dir: str,
                                     fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Reorder rate per weekday and hour, estimated from a sample of orders."""
    t = BasketTables.load(spark, data_dir)
    return sampled_rate(t.prior, t.orders, fraction, seed)
