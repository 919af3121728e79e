"""Exploration tables: when people shop, what they buy, how often they rebuy.

Each function is one lazy aggregate plan over a detail table; counts are
partially aggregated before the shuffle, so a product on a tenth of all
lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.columns import WEEKDAY_NAMES, weekday_name
from basketlab.session import ensure_checkpoint_dir

HOURS = list(range(24))


def _weekdays(spark) -> DataFrame:
    """The seven weekdays: order_dow, name, and chart position (Monday = 1)."""
    rows = [F.struct(F.lit(dow).alias("order_dow"), F.lit(name).alias("day"),
                     F.lit((dow + 6) % 7 + 1).alias("position"))
            for dow, name in enumerate(WEEKDAY_NAMES)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def lines_by_weekday(details: DataFrame) -> DataFrame:
    """Lines (not orders) per weekday name, Monday first, zero-filled."""
    counts = details.groupBy("order_dow").agg(F.count(F.lit(1)).alias("line_count"))
    return (_weekdays(details.sparkSession).join(counts, "order_dow", "left")
            .select("day", F.col("position").cast("int"),
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Distinct orders per hour of day, over every eval set.

    An order's hour is the mean over its rows (which agree), so repeated
    rows count once.
    """
    per_order = orders.groupBy("order_id").agg(
        F.avg("order_hour_of_day").alias("order_hour_of_day"))
    return (per_order.groupBy(F.col("order_hour_of_day").cast("int").alias("order_hour_of_day"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def reorder_rate_by_day_hour(details: DataFrame) -> DataFrame:
    """Mean reorder flag per (weekday name, hour) over lines."""
    rates = details.groupBy("order_dow", "order_hour_of_day").agg(
        F.avg("reordered").alias("reorder_rate"))
    return rates.select(weekday_name("order_dow").alias("day"),
                        "order_hour_of_day", "reorder_rate")


def reorder_rate_matrix(details: DataFrame) -> DataFrame:
    """Reorder rate as a day-by-hour matrix, days in alphabetical order.

    One aggregate with a conditional mean per hour (a pivot with known
    values), so all 24 hour columns always exist and empty cells are NULL.
    """
    hour_cols = [F.avg(F.when(F.col("order_hour_of_day") == h, F.col("reordered")))
                 .alias(f"hour_{h}") for h in HOURS]
    wide = details.groupBy(weekday_name("order_dow").alias("day")).agg(*hour_cols)
    # At most seven rows remain, so a global ordering window is cheap here.
    position = F.row_number().over(Window.orderBy("day")).cast("int")
    return wide.select("day", position.alias("position"), *[f"hour_{h}" for h in HOURS])


def ranked_top(counts: DataFrame, name_col: str, count_col: str, k: int) -> DataFrame:
    """The k largest counts, ties by name ascending, with rank 1..k."""
    top = counts.orderBy(F.desc(count_col), F.asc(name_col)).limit(k)
    # The window runs over the k rows kept by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc(count_col), F.asc(name_col)))
    return top.select(rank.cast("int").alias("rank"), name_col, count_col)


def top_products(line_products: DataFrame, k: int = 10) -> DataFrame:
    """Most bought product names; ids sharing an exact name merge."""
    counts = line_products.groupBy("product_name").agg(F.count(F.lit(1)).alias("line_count"))
    return ranked_top(counts, "product_name", "line_count", k)


def top_aisles(line_products: DataFrame, aisles: DataFrame, k: int = 10) -> DataFrame:
    """Aisle names with the most lines; unknown aisle ids drop out."""
    per_id = line_products.groupBy("aisle_id").agg(F.count(F.lit(1)).alias("line_count"))
    counts = (per_id.join(aisles, "aisle_id").groupBy("aisle")
              .agg(F.sum("line_count").alias("line_count")))
    return ranked_top(counts, "aisle", "line_count", k)


def top_departments(line_products: DataFrame, departments: DataFrame,
                    k: int = 10) -> DataFrame:
    """Department names with the most lines; unknown department ids drop out."""
    per_id = line_products.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("line_count"))
    counts = (per_id.join(departments, "department_id").groupBy("department")
              .agg(F.sum("line_count").alias("line_count")))
    return ranked_top(counts, "department", "line_count", k)


def _reorder_rate_by(line_products: DataFrame, dim: DataFrame, key: str,
                     name: str) -> DataFrame:
    per_id = line_products.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("r"))
    return (per_id.join(dim, key).groupBy(name)
            .agg(F.sum("n").alias("line_count"), F.sum("r").alias("r"))
            .select(name, "line_count",
                    (F.col("r") / F.col("line_count")).alias("reorder_rate")))


def reorder_rate_by_department(line_products: DataFrame, departments: DataFrame) -> DataFrame:
    """Line count and share of reorders per department name."""
    return _reorder_rate_by(line_products, departments, "department_id", "department")


def reorder_rate_by_aisle(line_products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Line count and share of reorders per aisle name."""
    return _reorder_rate_by(line_products, aisles, "aisle_id", "aisle")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, ranked by count desc then value.

    Works for columns with any number of values: they are sorted over all
    tasks, and a value's rank is its place in its partition behind the sizes
    of the partitions before. The sorted counts are checkpointed, so that
    places and sizes are of the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc("value"))
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    sizes = counts.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort.
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return (counts.join(F.broadcast(offsets), part == F.col("_part"))
            .select(rank.cast("int").alias("rank"), "value", "count"))


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first n rows in key order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
