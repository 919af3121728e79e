"""Data-quality jobs: consistency checks of the raw tables and the report."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.functions.columns import EVAL_SETS
from basketlab.operators import quality as q
from basketlab.session import new_run_dir
from basketlab.sources.schemas import TABLE_KEYS
from basketlab.sources.tables import BasketTables


def _tables(spark: SparkSession, data_dir: str) -> BasketTables:
    return BasketTables.load(spark, data_dir)


def dq_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null gaps, first orders and users should agree in number."""
    return q.dq_first_orders(_tables(spark, data_dir).orders)


DQ_FIRST_ORDERS_SQL = """
WITH a AS (SELECT count(*) AS order_rows,
                  count(*) FILTER (WHERE days_since_prior_order IS NULL) AS null_gaps,
                  count(DISTINCT user_id) AS users FROM basket_orders),
     f AS (SELECT count(*) AS first_orders
           FROM (SELECT DISTINCT * FROM basket_orders WHERE order_number = 1))
SELECT order_rows, null_gaps, first_orders, users,
       null_gaps = first_orders AND first_orders = users AS passed
FROM a, f"""


def dq_orders_per_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per eval_set value as delivered."""
    return q.dq_orders_per_eval_set(_tables(spark, data_dir).orders)


DQ_ORDERS_PER_EVAL_SET_SQL = """
SELECT eval_set, count(DISTINCT order_id) AS order_count FROM basket_orders GROUP BY eval_set"""


def dq_users_per_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per eval_set value as delivered."""
    return q.dq_users_per_eval_set(_tables(spark, data_dir).orders)


DQ_USERS_PER_EVAL_SET_SQL = """
SELECT eval_set, count(DISTINCT user_id) AS user_count FROM basket_orders GROUP BY eval_set"""


def eval_set_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per delivered eval_set spelling."""
    return q.eval_set_value_counts(_tables(spark, data_dir).orders)


EVAL_SET_VALUE_COUNTS_SQL = """
SELECT eval_set, count(*) AS row_count, eval_set IN ('prior', 'train', 'test') AS canonical
FROM basket_orders WHERE eval_set IS NOT NULL GROUP BY eval_set"""


def dq_prior_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders referenced by prior lines and how many exist."""
    t = _tables(spark, data_dir)
    return q.dq_line_coverage(t.prior, t.orders)


def _coverage_sql(table: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT order_id FROM {table}),
     k AS (SELECT DISTINCT order_id FROM basket_orders)
SELECT count(*) AS line_orders, count(k.order_id) AS found,
       count(*) = count(k.order_id) AS passed
FROM r LEFT JOIN k ON r.order_id = k.order_id"""


DQ_PRIOR_COVERAGE_SQL = _coverage_sql("order_products_prior")


def dq_train_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders referenced by train lines and how many exist."""
    t = _tables(spark, data_dir)
    return q.dq_line_coverage(t.train, t.orders)


DQ_TRAIN_COVERAGE_SQL = _coverage_sql("order_products_train")


def dq_prior_train_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior x train row pairs that share an order (should be 0)."""
    t = _tables(spark, data_dir)
    return q.dq_prior_train_overlap(t.prior, t.train)


DQ_PRIOR_TRAIN_OVERLAP_SQL = """
WITH p AS (SELECT order_id, count(*) AS np FROM order_products_prior GROUP BY order_id),
     t AS (SELECT order_id, count(*) AS nt FROM order_products_train GROUP BY order_id)
SELECT CAST(coalesce(sum(np * nt), 0) AS BIGINT) AS row_pairs, count(*) AS shared_orders,
       coalesce(sum(np * nt), 0) = 0 AS passed
FROM p JOIN t ON p.order_id = t.order_id"""


def dq_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with prior orders, train orders, and both."""
    return q.dq_user_overlap(_tables(spark, data_dir).orders)


DQ_USER_OVERLAP_SQL = """
WITH u AS (SELECT user_id, bool_or(eval_set = 'prior') AS p, bool_or(eval_set = 'train') AS t
           FROM basket_orders GROUP BY user_id)
SELECT count(*) FILTER (WHERE p) AS prior_users, count(*) FILTER (WHERE t) AS train_users,
       count(*) FILTER (WHERE p AND t) AS both_users,
       count(*) FILTER (WHERE p AND t) = count(*) FILTER (WHERE t) AS passed
FROM u"""


def dq_train_orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with a train order should have exactly one."""
    return q.dq_train_orders_per_user(_tables(spark, data_dir).orders)


DQ_TRAIN_ORDERS_PER_USER_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM basket_orders WHERE eval_set = 'train'
           GROUP BY user_id)
SELECT count(*) AS users, min(n) AS min_train_orders, max(n) AS max_train_orders,
       count(*) FILTER (WHERE n > 1) AS users_over_one, coalesce(max(n) = 1, true) AS passed
FROM u"""


def dq_prior_before_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose last prior order is not before their first train order."""
    return q.dq_prior_before_train(_tables(spark, data_dir).orders)


DQ_PRIOR_BEFORE_TRAIN_SQL = """
WITH u AS (SELECT user_id, max(order_number) FILTER (WHERE eval_set = 'prior') AS lp,
                  min(order_number) FILTER (WHERE eval_set = 'train') AS ft
           FROM basket_orders GROUP BY user_id)
SELECT count(*) FILTER (WHERE lp >= ft) AS users, count(*) FILTER (WHERE lp >= ft) = 0 AS passed
FROM u"""


def dq_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries and key conflicts of the order and line tables."""
    t = _tables(spark, data_dir).by_name()
    parts = [q.dq_repeated_rows(name, t[name], TABLE_KEYS[name])
             for name in ("basket_orders", "order_products_prior", "order_products_train")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _repeated_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
           AS repeated_rows,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                              GROUP BY {key} HAVING count(*) > 1)) AS key_conflicts"""


DQ_REPEATED_ROWS_SQL = "\nUNION ALL\n".join([
    _repeated_sql("basket_orders", "order_id"),
    _repeated_sql("order_products_prior", "order_id, product_id"),
    _repeated_sql("order_products_train", "order_id, product_id")])


def dq_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line products missing from the catalogue, per line table."""
    t = _tables(spark, data_dir)
    return (q.dq_unknown_products("order_products_prior", t.prior, t.products)
            .unionByName(q.dq_unknown_products("order_products_train", t.train, t.products)))


def _unknown_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(DISTINCT l.product_id) AS line_products,
       count(DISTINCT l.product_id) FILTER (WHERE p.product_id IS NULL) AS unknown,
       count(*) FILTER (WHERE p.product_id IS NULL) AS unknown_lines,
       count(DISTINCT l.product_id) FILTER (WHERE p.product_id IS NULL) = 0 AS passed
FROM {table} l LEFT JOIN products p ON l.product_id = p.product_id"""


DQ_UNKNOWN_PRODUCTS_SQL = (_unknown_sql("order_products_prior") + "\nUNION ALL\n"
                           + _unknown_sql("order_products_train"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys of every input table."""
    t = _tables(spark, data_dir).by_name()
    parts = [q.table_row_counts(name, df, TABLE_KEYS[name]) for name, df in t.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {name})) AS distinct_keys "
    f"FROM {name}"
    for name, key in TABLE_KEYS.items())

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("detail", T.StringType()),
])


def _all_canonical(per_eval_set: DataFrame) -> DataFrame:
    """passed = every delivered eval_set value is exactly canonical."""
    return per_eval_set.agg(
        F.coalesce(F.bool_and(F.col("eval_set").isin(*EVAL_SETS)), F.lit(True)).alias("passed"),
        F.to_json(F.collect_list(F.struct("*"))).alias("detail"))


def quality_checks(t: BasketTables, prior_counts: DataFrame | None = None,
                   train_counts: DataFrame | None = None,
                   user_summary: DataFrame | None = None) -> dict[str, DataFrame]:
    """The nine order and line consistency checks, each a small DataFrame.

    ``prior_counts`` and ``train_counts`` are the per-order line counts of
    the two line tables (:func:`~basketlab.operators.quality.order_line_counts`);
    passing them in, persisted, lets the coverage and overlap checks share
    one read of each line table; ``user_summary``
    (:func:`~basketlab.operators.quality.user_order_summary`) likewise serves
    the three per-user checks from one shuffle of the orders by user.
    """
    prior_counts = prior_counts if prior_counts is not None else q.order_line_counts(t.prior)
    train_counts = train_counts if train_counts is not None else q.order_line_counts(t.train)
    summary = user_summary if user_summary is not None else q.user_order_summary(t.orders)
    return {
        "dq_first_orders": q.dq_first_orders(t.orders),
        "dq_orders_per_eval_set": _all_canonical(q.dq_orders_per_eval_set(t.orders)),
        "dq_prior_coverage": q.coverage_of_counts(prior_counts, t.orders),
        "dq_train_coverage": q.coverage_of_counts(train_counts, t.orders),
        "dq_prior_train_overlap": q.overlap_of_counts(prior_counts, train_counts),
        "dq_users_per_eval_set": _all_canonical(q.dq_users_per_eval_set(t.orders)),
        "dq_user_overlap": q.user_overlap_of_summary(summary),
        "dq_train_orders_per_user": q.train_orders_per_user_of_summary(summary),
        "dq_prior_before_train": q.prior_before_train_of_summary(summary),
    }


def run_quality_report(spark: SparkSession, tables: BasketTables, out_dir: str) -> DataFrame:
    """Run every check, write the report table to ``out_dir`` and return it.

    Checks run one by one, so a check that fails, or even raises, is still
    reported (as not passed, with the error as detail) and the rest run.
    Each check returns one small row; only those rows reach the driver.
    """
    rows = []
    prior_counts = q.order_line_counts(tables.prior).persist(StorageLevel.MEMORY_AND_DISK)
    train_counts = q.order_line_counts(tables.train).persist(StorageLevel.MEMORY_AND_DISK)
    summary = q.user_order_summary(tables.orders).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, check in quality_checks(tables, prior_counts, train_counts,
                                          summary).items():
            try:
                row = check.first().asDict()
                passed = bool(row.pop("passed"))
                detail = row.pop("detail", None) or json.dumps(row, default=str,
                                                               sort_keys=True)
            except Exception as err:  # a broken check must not hide the others
                passed, detail = False, f"error: {type(err).__name__}: {err}"
            rows.append((name, passed, detail))
    finally:
        prior_counts.unpersist()
        train_counts.unpersist()
        summary.unpersist()
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    report.coalesce(1).write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(REPORT_SCHEMA).parquet(out_dir)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine checks on the raw tables, written under the shared folder."""
    return run_quality_report(spark, _tables(spark, data_dir),
                              new_run_dir(spark, "data_quality_report"))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior and train lines that arrived more than a day after their order."""
    t = _tables(spark, data_dir)
    return (q.late_lines("prior", t.prior, t.orders)
            .unionByName(q.late_lines("train", t.train, t.orders)))


def _late_sql(source: str, table: str) -> str:
    return f"""
SELECT '{source}' AS source, l.order_id, l.product_id, o.user_id,
       CAST(floor((epoch_us(l.loaded_at) - epoch_us(o.loaded_at)) / 1000000) AS BIGINT)
           AS lateness_seconds
FROM (SELECT DISTINCT * FROM {table}) l JOIN (SELECT DISTINCT * FROM basket_orders) o
  ON l.order_id = o.order_id
WHERE epoch_us(l.loaded_at) - epoch_us(o.loaded_at) > 86400000000"""


LATE_LINE_REPORT_SQL = (_late_sql("prior", "order_products_prior") + "\nUNION ALL\n"
                        + _late_sql("train", "order_products_train"))
