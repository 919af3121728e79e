"""Exploration jobs: detail tables, shopping times, best sellers, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.columns import weekday_name
from basketlab.operators import explore, lines
from basketlab.plans.sql_common import (
    CANONICAL_EVAL_SET, DETAILS_CTE, LINE_PRODUCTS_CTE, WEEKDAY_CASE)
from basketlab.sources.schemas import TABLE_KEYS
from basketlab.sources.tables import BasketTables

_DAY = WEEKDAY_CASE.format(col="order_dow")


def _tables(spark: SparkSession, data_dir: str) -> BasketTables:
    return BasketTables.load(spark, data_dir)


def prior_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prior lines joined to their (distinct) orders."""
    t = _tables(spark, data_dir)
    return lines.order_details(t.prior, t.orders)


PRIOR_ORDER_DETAILS_SQL = f"WITH {DETAILS_CTE} SELECT * FROM d"


def line_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prior lines with the product's name, aisle and department."""
    t = _tables(spark, data_dir)
    return lines.line_product_details(t.prior, t.products)


LINE_PRODUCT_DETAILS_SQL = f"WITH {LINE_PRODUCTS_CTE} SELECT * FROM lp"


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with aisle and department names."""
    t = _tables(spark, data_dir)
    return lines.product_catalogue(t.products, t.aisles, t.departments)


PRODUCT_CATALOGUE_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, dp.department
FROM products p JOIN aisles a ON p.aisle_id = a.aisle_id
JOIN departments dp ON p.department_id = dp.department_id"""


def weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order with its weekday name."""
    t = _tables(spark, data_dir)
    return lines.distinct_orders(t.orders).select(
        "order_id", "user_id", weekday_name("order_dow").alias("day"))


WEEKDAY_NAMES_SQL = f"""
SELECT order_id, user_id, {_DAY} AS day
FROM (SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow,
             order_hour_of_day, days_since_prior_order FROM basket_orders)"""


def lines_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior lines per weekday, Monday first, for the order-frequency chart."""
    return explore.lines_by_weekday(prior_order_details(spark, data_dir))


LINES_BY_WEEKDAY_SQL = f"""
WITH {DETAILS_CTE},
days AS (SELECT * FROM (VALUES (0, 'Sunday', 7), (1, 'Monday', 1), (2, 'Tuesday', 2),
         (3, 'Wednesday', 3), (4, 'Thursday', 4), (5, 'Friday', 5), (6, 'Saturday', 6))
         t(order_dow, day, position)),
c AS (SELECT order_dow, count(*) AS n FROM d GROUP BY order_dow)
SELECT day, CAST(position AS INTEGER) AS position, CAST(coalesce(n, 0) AS BIGINT) AS line_count
FROM days LEFT JOIN c ON days.order_dow = c.order_dow"""


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per hour of day over every eval set."""
    return explore.orders_by_hour(_tables(spark, data_dir).orders)


ORDERS_BY_HOUR_SQL = """
SELECT CAST(h AS INTEGER) AS order_hour_of_day, count(*) AS order_count
FROM (SELECT order_id, avg(order_hour_of_day) AS h FROM basket_orders GROUP BY order_id)
GROUP BY 1"""


def reorder_rate_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reorder flag per weekday name and hour over prior lines."""
    return explore.reorder_rate_by_day_hour(prior_order_details(spark, data_dir))


REORDER_RATE_BY_DAY_HOUR_SQL = f"""
WITH {DETAILS_CTE}
SELECT {_DAY} AS day, order_hour_of_day, avg(reordered) AS reorder_rate
FROM d GROUP BY order_dow, order_hour_of_day"""


def reorder_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate as a weekday x hour matrix for the heat map."""
    return explore.reorder_rate_matrix(prior_order_details(spark, data_dir))


REORDER_RATE_MATRIX_SQL = (
    f"WITH {DETAILS_CTE}, dd AS (SELECT {_DAY} AS day, order_hour_of_day, reordered FROM d)\n"
    "SELECT day, CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS position, "
    + ", ".join(f"avg(CASE WHEN order_hour_of_day = {h} THEN reordered END) AS hour_{h}"
                for h in range(24))
    + "\nFROM dd GROUP BY day")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most bought product names over all prior lines."""
    t = _tables(spark, data_dir)
    return explore.top_products(lines.line_product_details(t.prior, t.products))


TOP_PRODUCTS_SQL = f"""
WITH {LINE_PRODUCTS_CTE},
c AS (SELECT product_name, count(*) AS line_count FROM lp GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, product_name) AS INTEGER) AS rank,
       product_name, line_count
FROM c ORDER BY line_count DESC, product_name LIMIT 10"""


def top_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten aisle names with the most prior lines."""
    t = _tables(spark, data_dir)
    return explore.top_aisles(lines.line_product_details(t.prior, t.products), t.aisles)


TOP_AISLES_SQL = f"""
WITH {LINE_PRODUCTS_CTE},
c AS (SELECT a.aisle, count(*) AS line_count FROM lp JOIN aisles a ON lp.aisle_id = a.aisle_id
      GROUP BY a.aisle)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, aisle) AS INTEGER) AS rank,
       aisle, line_count
FROM c ORDER BY line_count DESC, aisle LIMIT 10"""


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten department names with the most prior lines."""
    t = _tables(spark, data_dir)
    return explore.top_departments(lines.line_product_details(t.prior, t.products),
                                   t.departments)


TOP_DEPARTMENTS_SQL = f"""
WITH {LINE_PRODUCTS_CTE},
c AS (SELECT dp.department, count(*) AS line_count
      FROM lp JOIN departments dp ON lp.department_id = dp.department_id
      GROUP BY dp.department)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, department) AS INTEGER) AS rank,
       department, line_count
FROM c ORDER BY line_count DESC, department LIMIT 10"""


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and reorder share per department name."""
    t = _tables(spark, data_dir)
    return explore.reorder_rate_by_department(
        lines.line_product_details(t.prior, t.products), t.departments)


REORDER_RATE_BY_DEPARTMENT_SQL = f"""
WITH {LINE_PRODUCTS_CTE}
SELECT dp.department, count(*) AS line_count, avg(lp.reordered) AS reorder_rate
FROM lp JOIN departments dp ON lp.department_id = dp.department_id GROUP BY dp.department"""


def reorder_rate_by_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and reorder share per aisle name."""
    t = _tables(spark, data_dir)
    return explore.reorder_rate_by_aisle(
        lines.line_product_details(t.prior, t.products), t.aisles)


REORDER_RATE_BY_AISLE_SQL = f"""
WITH {LINE_PRODUCTS_CTE}
SELECT a.aisle, count(*) AS line_count, avg(lp.reordered) AS reorder_rate
FROM lp JOIN aisles a ON lp.aisle_id = a.aisle_id GROUP BY a.aisle"""


def value_counts(spark: SparkSession, data_dir: str,
                 column: str = "days_since_prior_order") -> DataFrame:
    """Frequency table of one order attribute over distinct order rows."""
    orders = _tables(spark, data_dir).orders.distinct()
    return explore.value_counts(orders, column)


VALUE_COUNTS_SQL = """
WITH c AS (SELECT days_since_prior_order AS value, count(*) AS count
           FROM (SELECT DISTINCT * FROM basket_orders)
           WHERE days_since_prior_order IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count
FROM c"""

#: Sort keys of each table for previews (lines by order, then cart position).
PREVIEW_ORDER = {**TABLE_KEYS,
                 "order_products_prior": ["order_id", "add_to_cart_order", "product_id"],
                 "order_products_train": ["order_id", "add_to_cart_order", "product_id"]}


def table_preview(spark: SparkSession, data_dir: str, table: str = "basket_orders",
                  n: int = 5) -> DataFrame:
    """The first n rows of a table in key order."""
    df = _tables(spark, data_dir).by_name()[table]
    return explore.preview(df, PREVIEW_ORDER[table], n)


TABLE_PREVIEW_SQL = "SELECT * FROM basket_orders ORDER BY order_id LIMIT 5"


def user_cohort(spark: SparkSession, data_dir: str, below: int = 50000) -> DataFrame:
    """Order rows of users with user_id below the bound."""
    return lines.user_cohort(_tables(spark, data_dir).orders, below)


USER_COHORT_SQL = "SELECT * FROM basket_orders WHERE user_id < 50000"


def orders_of_eval_set(spark: SparkSession, data_dir: str, eval_set: str = "train",
                       order_number: int | None = None) -> DataFrame:
    """Distinct orders of one canonical eval set (optionally one order number)."""
    return lines.orders_of_eval_set(_tables(spark, data_dir).orders, eval_set, order_number)


ORDERS_OF_EVAL_SET_SQL = f"""
SELECT DISTINCT order_id, user_id, {CANONICAL_EVAL_SET} AS eval_set, order_number, order_dow,
       order_hour_of_day, days_since_prior_order, loaded_at
FROM basket_orders WHERE {CANONICAL_EVAL_SET} = 'train'"""


def orders_missing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders with a missing days_since_prior_order."""
    return lines.orders_missing_gap(_tables(spark, data_dir).orders)


ORDERS_MISSING_GAP_SQL = """
SELECT DISTINCT *, order_number = 1 AS first_order
FROM basket_orders WHERE days_since_prior_order IS NULL"""


def user_order_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, lowest and highest order number per eval set and overall."""
    return lines.user_order_range(_tables(spark, data_dir).orders)


USER_ORDER_RANGE_SQL = f"""
WITH o AS (SELECT user_id, order_number, {CANONICAL_EVAL_SET} AS es FROM basket_orders)
SELECT user_id,
       min(order_number) FILTER (WHERE es = 'prior') AS min_prior,
       max(order_number) FILTER (WHERE es = 'prior') AS max_prior,
       min(order_number) FILTER (WHERE es = 'train') AS min_train,
       max(order_number) FILTER (WHERE es = 'train') AS max_train,
       max(order_number) AS max_order
FROM o WHERE es IN ('prior', 'train', 'test') GROUP BY user_id"""


def users_of_eval_set(spark: SparkSession, data_dir: str, eval_set: str = "train") -> DataFrame:
    """Distinct users with an order of the given canonical eval set."""
    return lines.users_of_eval_set(_tables(spark, data_dir).orders, eval_set)


USERS_OF_EVAL_SET_SQL = (f"SELECT DISTINCT user_id FROM basket_orders "
                         f"WHERE {CANONICAL_EVAL_SET} = 'train'")


def users_in_prior_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with both prior history and a train order."""
    return lines.users_in_prior_and_train(_tables(spark, data_dir).orders)


USERS_IN_PRIOR_AND_TRAIN_SQL = f"""
SELECT user_id FROM basket_orders WHERE {CANONICAL_EVAL_SET} = 'prior'
INTERSECT
SELECT user_id FROM basket_orders WHERE {CANONICAL_EVAL_SET} = 'train'"""


def basket_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration flow as one long table: (section, item, position, value).

    Sections: lines per weekday, orders per hour, reorder rate per day and
    hour, and the top product, aisle and department names. Each section is
    a small aggregate; the union is evaluated in one job.
    """
    t = _tables(spark, data_dir)
    details = lines.order_details(t.prior, t.orders)
    line_products = lines.line_product_details(t.prior, t.products)

    def rows(section: str, df: DataFrame, item, position, value) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         position.cast("int").alias("position"),
                         value.cast("double").alias("value"))

    by_day = explore.lines_by_weekday(details)
    by_hour = explore.orders_by_hour(t.orders)
    rates = explore.reorder_rate_by_day_hour(details)
    parts = [
        rows("lines_by_weekday", by_day, F.col("day"), F.col("position"), F.col("line_count")),
        rows("orders_by_hour", by_hour, F.col("order_hour_of_day"),
             F.col("order_hour_of_day"), F.col("order_count")),
        rows("reorder_rate_by_day_hour", rates,
             F.concat_ws(" ", "day", F.col("order_hour_of_day").cast("string")),
             F.col("order_hour_of_day"), F.col("reorder_rate")),
        rows("top_products", explore.top_products(line_products), F.col("product_name"),
             F.col("rank"), F.col("line_count")),
        rows("top_aisles", explore.top_aisles(line_products, t.aisles), F.col("aisle"),
             F.col("rank"), F.col("line_count")),
        rows("top_departments", explore.top_departments(line_products, t.departments),
             F.col("department"), F.col("rank"), F.col("line_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
