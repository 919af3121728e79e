"""Consistency checks of orders and lines, as one-row (or small) DataFrames.

Each check reports its counts and, where there is an invariant, a
``passed`` column. eval_set is compared exactly as delivered and rows are
counted as delivered (repeats included), because the checks describe the
raw data. Every check is a single aggregate plan; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.columns import EVAL_SETS


def dq_first_orders(orders: DataFrame) -> DataFrame:
    """Null gaps, distinct first-order rows and users should agree in number."""
    whole_row = F.struct(*[F.col(c) for c in orders.columns])
    out = orders.agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.col("days_since_prior_order").isNull()).alias("null_gaps"),
        F.count_distinct(F.when(F.col("order_number") == 1, whole_row)).alias("first_orders"),
        F.count_distinct("user_id").alias("users"))
    return out.withColumn(
        "passed", (F.col("null_gaps") == F.col("first_orders"))
        & (F.col("first_orders") == F.col("users")))


def dq_orders_per_eval_set(orders: DataFrame) -> DataFrame:
    """Distinct orders per eval_set value exactly as delivered."""
    return orders.groupBy("eval_set").agg(F.count_distinct("order_id").alias("order_count"))


def dq_users_per_eval_set(orders: DataFrame) -> DataFrame:
    """Distinct users per eval_set value exactly as delivered."""
    return orders.groupBy("eval_set").agg(F.count_distinct("user_id").alias("user_count"))


def eval_set_value_counts(orders: DataFrame) -> DataFrame:
    """Order rows per delivered eval_set value, flagging canonical ones."""
    return (orders.where(F.col("eval_set").isNotNull()).groupBy("eval_set")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("canonical", F.col("eval_set").isin(*EVAL_SETS)))


def order_line_counts(lines: DataFrame) -> DataFrame:
    """Line rows per referenced ``order_id``: one row per order, a small
    fraction of the lines, from which the coverage and overlap checks both
    work."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))


def coverage_of_counts(counts: DataFrame, orders: DataFrame) -> DataFrame:
    """:func:`dq_line_coverage` from :func:`order_line_counts`."""
    known = orders.select("order_id").distinct().withColumn("found", F.lit(1))
    marked = counts.select("order_id").join(known, "order_id", "left")
    return (marked.agg(F.count(F.lit(1)).alias("line_orders"),
                       F.count("found").alias("found"))
            .withColumn("passed", F.col("found") == F.col("line_orders")))


def overlap_of_counts(prior_counts: DataFrame, train_counts: DataFrame) -> DataFrame:
    """:func:`dq_prior_train_overlap` from two :func:`order_line_counts`."""
    shared = prior_counts.withColumnRenamed("n", "np").join(
        train_counts.withColumnRenamed("n", "nt"), "order_id")
    return (shared.agg(F.coalesce(F.sum(F.col("np") * F.col("nt")), F.lit(0))
                       .cast("long").alias("row_pairs"),
                       F.count(F.lit(1)).alias("shared_orders"))
            .withColumn("passed", F.col("row_pairs") == 0))


def dq_line_coverage(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order ids referenced by lines, and how many exist in orders."""
    return coverage_of_counts(order_line_counts(lines), orders)


def dq_prior_train_overlap(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Prior x train row pairs sharing an order (should be 0).

    Per-order row counts are joined instead of the rows themselves, so the
    check stays linear even if the overlap is large.
    """
    return overlap_of_counts(order_line_counts(prior), order_line_counts(train))


def user_order_summary(orders: DataFrame) -> DataFrame:
    """One row per user with what the per-user checks need: whether the user
    has prior and train orders, the train order rows, the last prior and
    the first train ``order_number``. One shuffle by user serves all three
    per-user checks."""
    return orders.groupBy("user_id").agg(
        F.bool_or(F.col("eval_set") == "prior").alias("has_prior"),
        F.bool_or(F.col("eval_set") == "train").alias("has_train"),
        F.count_if(F.col("eval_set") == "train").alias("train_rows"),
        F.max(F.when(F.col("eval_set") == "prior", F.col("order_number"))).alias("last_prior"),
        F.min(F.when(F.col("eval_set") == "train", F.col("order_number"))).alias("first_train"))


def user_overlap_of_summary(summary: DataFrame) -> DataFrame:
    """:func:`dq_user_overlap` from :func:`user_order_summary`."""
    return (summary.agg(F.count_if("has_prior").alias("prior_users"),
                        F.count_if("has_train").alias("train_users"),
                        F.count_if(F.col("has_prior") & F.col("has_train")).alias("both_users"))
            .withColumn("passed", F.col("both_users") == F.col("train_users")))


def train_orders_per_user_of_summary(summary: DataFrame) -> DataFrame:
    """:func:`dq_train_orders_per_user` from :func:`user_order_summary`."""
    per_user = summary.where(F.col("train_rows") > 0).select(F.col("train_rows").alias("n"))
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.min("n").alias("min_train_orders"),
        F.max("n").alias("max_train_orders"),
        F.count_if(F.col("n") > 1).alias("users_over_one"),
        F.coalesce(F.max("n") == 1, F.lit(True)).alias("passed"))


def prior_before_train_of_summary(summary: DataFrame) -> DataFrame:
    """:func:`dq_prior_before_train` from :func:`user_order_summary`."""
    return (summary.agg(F.count_if(F.col("last_prior") >= F.col("first_train")).alias("users"))
            .withColumn("passed", F.col("users") == 0))


def dq_user_overlap(orders: DataFrame) -> DataFrame:
    """Users with prior orders, with train orders, and with both."""
    return user_overlap_of_summary(user_order_summary(orders))


def dq_train_orders_per_user(orders: DataFrame) -> DataFrame:
    """Train order rows per user (repeats included); every one should be 1."""
    return train_orders_per_user_of_summary(user_order_summary(orders))


def dq_prior_before_train(orders: DataFrame) -> DataFrame:
    """Users whose last prior order_number is >= their first train one."""
    return prior_before_train_of_summary(user_order_summary(orders))


def dq_repeated_rows(table_name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Rows, distinct rows, repeats and keys held by two or more distinct rows.

    Rows are grouped by all columns (NULLs compare equal), then by key, so
    the counts come from two partial aggregates and no row is joined.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = copies.groupBy(*key).agg(F.sum("copies").alias("rows"),
                                       F.count(F.lit(1)).alias("distinct"))
    out = per_key.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
                      F.coalesce(F.sum("distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
                      F.count_if(F.col("distinct") > 1).alias("key_conflicts"))
    return out.select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
                      (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      "key_conflicts")


def dq_unknown_products(table_name: str, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct line products missing from the catalogue, and their lines."""
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    known = products.select("product_id").distinct().withColumn("known", F.lit(True))
    marked = per_product.join(known, "product_id", "left")
    unknown = F.col("known").isNull()
    return (marked.agg(F.count(F.lit(1)).alias("line_products"),
                       F.count_if(unknown).alias("unknown"),
                       F.coalesce(F.sum(F.when(unknown, F.col("lines"))), F.lit(0))
                       .cast("long").alias("unknown_lines"))
            .select(F.lit(table_name).alias("table_name"), "line_products", "unknown",
                    "unknown_lines", (F.col("unknown") == 0).alias("passed")))


def table_row_counts(table_name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Rows as delivered and distinct key values of one table."""
    if len(key) == 1:
        distinct_keys = F.count_distinct(key[0])
    else:
        distinct_keys = F.count_distinct(*key)
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  distinct_keys.alias("distinct_keys")).select(
        F.lit(table_name).alias("table_name"), "row_count", "distinct_keys")


def late_lines(source: str, lines: DataFrame, orders: DataFrame,
               threshold_seconds: int = 86400) -> DataFrame:
    """Distinct lines that arrived more than ``threshold_seconds`` after their order.

    Orders and lines are de-duplicated first; lines of unknown orders drop out.
    """
    o = orders.select("order_id", "user_id", F.col("loaded_at").alias("_order_at")).distinct()
    lag = F.unix_micros("loaded_at") - F.unix_micros("_order_at")
    return (lines.distinct().join(o, "order_id")
            .where(lag > F.lit(threshold_seconds * 1_000_000))
            .select(F.lit(source).alias("source"), "order_id", "product_id", "user_id",
                    F.floor(lag / 1_000_000).cast("long").alias("lateness_seconds")))
