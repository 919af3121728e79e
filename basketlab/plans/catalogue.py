"""Jobs over the catalogue's history: product periods, and sales by the category of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.operators.lines import order_details
from basketlab.plans.sql_common import DETAILS_CTE
from basketlab.sources.tables import BasketTables, read_product_versions

STATE = ["product_name", "aisle_id", "department_id"]


def catalogue_periods(versions: DataFrame) -> DataFrame:
    """One row per unbroken run of equal versions of a product, with its start and end.

    A product's last period has no end. Text is compared exactly.
    """
    by_time = Window.partitionBy("product_id").orderBy("loaded_at")
    state = F.struct(*STATE)
    changes = (versions.select("product_id", *STATE, "loaded_at").distinct()
               .withColumn("_before", F.lag(state).over(by_time))
               .where(~state.eqNullSafe(F.col("_before"))))
    return changes.select("product_id", *STATE, F.col("loaded_at").alias("valid_from"),
                          F.lead("loaded_at").over(by_time).alias("valid_to"))


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of every product's name, aisle and department."""
    return catalogue_periods(read_product_versions(spark, data_dir))


_PERIODS = """changes AS (SELECT * FROM (
  SELECT *, lag((product_name, aisle_id, department_id)) OVER w AS before
  FROM (SELECT DISTINCT * FROM product_versions) WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at))
  WHERE before IS NULL OR before <> (product_name, aisle_id, department_id))"""

CATALOGUE_HISTORY_SQL = f"""WITH {_PERIODS}
SELECT product_id, product_name, aisle_id, department_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) AS valid_to
FROM changes"""


def department_lines_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and reorder rate per month and department, by the category a product had when ordered.

    A product's first period reaches back to all earlier orders. A product has
    few periods, so the join on its id tests a line against few of them. Months
    are those of UTC, whatever the session's time zone.
    """
    t = BasketTables.load(spark, data_dir)
    sold = order_details(t.prior, t.orders, extra=("loaded_at",)).select(
        "product_id", "reordered", "loaded_at")
    first = F.row_number().over(Window.partitionBy("product_id").orderBy("valid_from")) == 1
    periods = catalogue_periods(read_product_versions(spark, data_dir)).select(
        "product_id", "department_id", F.when(~first, F.col("valid_from")).alias("valid_from"), "valid_to")
    at_the_time = sold.join(periods, "product_id").where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("loaded_at")))
        & (F.col("valid_to").isNull() | (F.col("loaded_at") < F.col("valid_to"))))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return at_the_time.groupBy(F.trunc(day, "month").alias("month"), "department_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.avg("reordered").alias("reorder_rate"))


DEPARTMENT_LINES_AS_SOLD_SQL = f"""WITH {DETAILS_CTE},
stamps AS (SELECT DISTINCT order_id, loaded_at FROM basket_orders),
sold AS (SELECT d.product_id, d.reordered, s.loaded_at,
                coalesce((SELECT arg_max(v.department_id, v.loaded_at) FROM product_versions v
                          WHERE v.product_id = d.product_id AND v.loaded_at <= s.loaded_at),
                         (SELECT arg_min(v.department_id, v.loaded_at) FROM product_versions v
                          WHERE v.product_id = d.product_id)) AS department_id
         FROM d JOIN stamps s ON d.order_id = s.order_id)
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, department_id,
       count(*) AS line_count, avg(reordered) AS reorder_rate
FROM sold WHERE department_id IS NOT NULL GROUP BY ALL"""
