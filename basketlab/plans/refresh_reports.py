"""Reports on what an incremental refresh of the features touches and how it moves them."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import features as fx
from basketlab.plans.features import FEATURE_CTES, save_feature_table, saved_feature_table
from basketlab.session import new_run_dir
from basketlab.sources.schemas import RAW_FEATURES
from basketlab.sources.tables import BasketTables, read_product_versions

SINCE_LAST_RUN = timedelta(days=7)


def last_run_time(orders: DataFrame, last_run: datetime | None) -> Column:
    """The given time, or a week before the latest order arrived."""
    if last_run is not None:
        return F.lit(last_run)
    latest = orders.agg(F.unix_micros(F.max("loaded_at")).alias("us")).first().us
    week = SINCE_LAST_RUN // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(None if latest is None else latest - week).cast("long"))


def touched_products(orders: DataFrame, prior: DataFrame, versions: DataFrame, since: Column) -> DataFrame:
    """Distinct products with a prior line that is new or in a new order, or with a new version."""
    ordered = orders.select("order_id", F.col("loaded_at").alias("_ordered_at"))
    lines = (prior.select("order_id", "product_id", "loaded_at").join(ordered, "order_id")
             .where((F.col("loaded_at") > since) | (F.col("_ordered_at") > since)))
    return (lines.select("product_id")
            .unionByName(versions.where(F.col("loaded_at") > since).select("product_id")).distinct())


def refresh_changed_users(spark: SparkSession, data_dir: str, last_run: datetime | None = None) -> DataFrame:
    """Users that a refresh rebuilds and products whose columns it updates, with their feature rows."""
    t = BasketTables.load(spark, data_dir)
    since = last_run_time(t.orders, last_run)
    table = saved_feature_table(spark, data_dir)
    touched = {"user": fx.changed_users(t.orders, t.prior, t.train, since),
               "product": touched_products(t.orders, t.prior, read_product_versions(spark, data_dir), since)}

    def rows(kind: str) -> DataFrame:
        key = f"{kind}_id"
        counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("feature_rows"))
        return counts.join(touched[kind], key, "left_semi").select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "feature_rows")

    return rows("user").unionByName(rows("product"))


REFRESH_CHANGED_USERS_SQL = f"""WITH {FEATURE_CTES},
since AS (SELECT max(loaded_at) - INTERVAL 7 DAY AS t FROM basket_orders),
lines AS (SELECT order_id, product_id, loaded_at, true AS prior FROM order_products_prior
          UNION ALL SELECT order_id, product_id, loaded_at, false FROM order_products_train),
fresh AS (SELECT b.user_id, x.product_id, x.prior, x.loaded_at > t OR b.loaded_at > t AS new
          FROM basket_orders b JOIN lines x ON b.order_id = x.order_id, since),
users AS (SELECT user_id FROM fresh WHERE new
          UNION SELECT user_id FROM basket_orders, since WHERE loaded_at > t),
items AS (SELECT product_id FROM fresh WHERE new AND prior
          UNION SELECT product_id FROM product_versions, since WHERE loaded_at > t)
SELECT 'user' AS kind, user_id AS id, count(*) AS feature_rows
FROM ft WHERE user_id IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL SELECT 'product', product_id, count(*)
FROM ft WHERE product_id IN (SELECT product_id FROM items) GROUP BY product_id"""


def feature_profile(run: DataFrame, suffix: str) -> DataFrame:
    """Mean and null share of every model feature of a run, one row per feature."""
    sums = run.agg(*[F.struct(F.avg(c).alias("mean"), F.avg(F.col(c).isNull().cast("int")).alias("nulls")).alias(c)
                     for c in RAW_FEATURES])
    return sums.unpivot([], RAW_FEATURES, "feature", "_p").select(
        "feature", F.col("_p.mean").alias(f"mean_{suffix}"), F.col("_p.nulls").alias(f"null_share_{suffix}"))


def model_drift_report(spark: SparkSession, data_dir: str, last_run: datetime | None = None) -> DataFrame:
    """Mean and null share of the model's features as of the last run and now, from saved runs."""
    t = BasketTables.load(spark, data_dir)
    since = last_run_time(t.orders, last_run)
    orders, prior, train = [x.where(F.col("loaded_at") <= since) for x in (t.orders, t.prior, t.train)]
    then = save_feature_table(spark, BasketTables(t.aisles, t.departments, t.products, orders, prior, train),
                              new_run_dir(spark, "feature_run"))
    now = saved_feature_table(spark, data_dir)
    return feature_profile(then, "before").join(feature_profile(now, "after"), "feature").select(
        "feature", "mean_before", "mean_after", "null_share_before", "null_share_after")


_NOW = ", ".join(f"('{c}', avg({c}), avg(CAST({c} IS NULL AS INTEGER)))" for c in RAW_FEATURES)
_PROFILE = f"SELECT unnest([{_NOW}]) AS p FROM ft"
_THEN = re.sub(r"(FROM|JOIN) (basket_orders|order_products_\w+)",
               r"\1 (SELECT * FROM \2 WHERE loaded_at <= "
               "(SELECT max(loaded_at) - INTERVAL 7 DAY FROM main.basket_orders))", FEATURE_CTES)

MODEL_DRIFT_REPORT_SQL = f"""WITH a AS (WITH {_THEN} {_PROFILE}), b AS (WITH {FEATURE_CTES} {_PROFILE})
SELECT a.p[1] AS feature, a.p[2] AS mean_before, b.p[2] AS mean_after,
       a.p[3] AS null_share_before, b.p[3] AS null_share_after
FROM a JOIN b ON a.p[1] = b.p[1]"""
