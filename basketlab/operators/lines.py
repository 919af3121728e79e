"""Line-level detail tables: order lines joined to their orders and products.

Exact repeated deliveries are dropped before any join, so every later count
and mean sees each line once. The big line table is hash-partitioned by
``order_id`` once; de-duplication and the join to orders then reuse that
partitioning instead of shuffling the lines twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.columns import canonical_eval_set
from basketlab.sources.schemas import LINE_COLUMNS, ORDER_COLUMNS

LINES_PER_TASK = 500_000
"""Lines that one task joins and aggregates; with all their hash maps they take about 500 MB."""


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders without exact repeats (arrival time not carried)."""
    return orders.select(*ORDER_COLUMNS).distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines without exact repeats (arrival time not carried)."""
    return lines.select(*LINE_COLUMNS).distinct()


def dealt_by_order(df: DataFrame, n_lines: int, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Partition rows by ``order_id`` for the work on ``n_lines`` lines.

    Lines compress so well that partitions merged by their shuffled size can
    hold far more of them than a task has memory for, so large tables get a
    number of tasks that follows their lines. Small ones are left to AQE.
    """
    tasks = 1 + n_lines // lines_per_task
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition("order_id")
    return df.repartition(tasks, "order_id")


def order_details(lines: DataFrame, orders: DataFrame, extra: tuple[str, ...] = (),
                  n_lines: int | None = None) -> DataFrame:
    """Distinct lines inner-joined to distinct orders on ``order_id``.

    Lines of unknown orders drop out; the order's eval_set is passed as
    delivered, and ``extra`` order columns (such as a user flag) are
    carried along. Both sides are partitioned by ``order_id`` before the
    de-duplication so the distinct and the join share one shuffle. ``n_lines``
    is an upper bound of the lines, for inputs that are costly to count.
    """
    order_cols = [*ORDER_COLUMNS, *extra]
    n_lines = lines.count() if n_lines is None else n_lines
    left = dealt_by_order(lines.select(*LINE_COLUMNS), n_lines).distinct()
    right = dealt_by_order(orders.select(*order_cols), n_lines).distinct()
    return left.join(right, "order_id").select(
        *LINE_COLUMNS, *[c for c in order_cols if c != "order_id"])


def train_pairs(train_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) of the lines of train orders.

    Each train line is joined to its order to find the user, whatever the
    order's eval_set; lines of unknown orders give no pair.
    """
    owners = orders.select("order_id", "user_id").distinct()
    return (train_lines.select("order_id", "product_id")
            .join(owners, "order_id")
            .select("user_id", "product_id").distinct())


def line_product_details(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with product name, aisle and department ids.

    Lines naming an unknown product drop out; orders are not consulted.
    The catalogue side is small and is broadcast by AQE when its measured
    size allows, which also keeps the hot product off a single reducer.
    """
    return distinct_lines(lines).join(
        products.select("product_id", "product_name", "aisle_id", "department_id"),
        "product_id").select(*LINE_COLUMNS, "product_name", "aisle_id", "department_id")


def product_catalogue(products: DataFrame, aisles: DataFrame,
                      departments: DataFrame) -> DataFrame:
    """Products with their aisle and department names (two inner lookups)."""
    return (products.join(aisles, "aisle_id").join(departments, "department_id")
            .select("product_id", "product_name", "aisle_id", "aisle",
                    "department_id", "department"))


def user_cohort(orders: DataFrame, below: int = 50000) -> DataFrame:
    """Order rows of users with ``user_id < below``; nothing else is removed."""
    return orders.where(F.col("user_id") < F.lit(below))


def canonical_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows with eval_set trimmed and lower-cased."""
    return orders.withColumn("eval_set", canonical_eval_set("eval_set")).distinct()


def orders_of_eval_set(orders: DataFrame, eval_set: str,
                       order_number: int | None = None) -> DataFrame:
    """Distinct orders of one canonical eval set, optionally one order number."""
    out = canonical_orders(orders).where(F.col("eval_set") == F.lit(eval_set))
    if order_number is not None:
        out = out.where(F.col("order_number") == F.lit(order_number))
    return out


def users_of_eval_set(orders: DataFrame, eval_set: str) -> DataFrame:
    """Distinct users having an order of the given canonical eval set."""
    return (orders.where(canonical_eval_set("eval_set") == F.lit(eval_set))
            .select("user_id").distinct())


def users_in_prior_and_train(orders: DataFrame) -> DataFrame:
    """Users with both a prior and a train order (canonical eval sets)."""
    return users_of_eval_set(orders, "prior").intersect(users_of_eval_set(orders, "train"))


def orders_missing_gap(orders: DataFrame) -> DataFrame:
    """Distinct orders whose days_since_prior_order is NULL."""
    return (orders.where(F.col("days_since_prior_order").isNull()).distinct()
            .withColumn("first_order", F.col("order_number") == 1))


def user_order_range(orders: DataFrame) -> DataFrame:
    """Per user, min/max order_number among prior and train orders, and overall.

    Rows whose canonical eval_set is not prior, train or test are ignored.
    One grouped aggregate with conditional min/max, no self-join.
    """
    o = orders.select("user_id", "order_number",
                      canonical_eval_set("eval_set").alias("es"))
    o = o.where(F.col("es").isin("prior", "train", "test"))

    def of(es: str):
        return F.when(F.col("es") == es, F.col("order_number"))

    return o.groupBy("user_id").agg(
        F.min(of("prior")).alias("min_prior"), F.max(of("prior")).alias("max_prior"),
        F.min(of("train")).alias("min_train"), F.max(of("train")).alias("max_train"),
        F.max("order_number").alias("max_order"))
