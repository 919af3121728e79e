"""Carry catalogue changes into a saved feature table.

A change of aisle or department, or a new product, moves no number that was
summed over orders. The saved run therefore also keeps the rows of products
that the catalogue lacked, and a refresh only looks up every row's product in
the new catalogue: no order and no line is read again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import features as fx
from basketlab.plans.features import FEATURE_CTES
from basketlab.plans.refresh_reports import last_run_time
from basketlab.session import new_run_dir
from basketlab.sources.schemas import FEATURE_TABLE
from basketlab.sources.tables import BasketTables, read_product_versions

CATEGORY = ["product__aisle_id", "product__department_id"]


def catalogue_at(versions: DataFrame, time: Column | None = None) -> DataFrame:
    """The latest version of each product that had arrived by then, or of all versions."""
    arrived = versions if time is None else versions.where(F.col("loaded_at") <= time)
    latest = F.max_by(F.struct("product_name", "aisle_id", "department_id"), "loaded_at").alias("latest")
    return arrived.groupBy("product_id").agg(latest).select("product_id", "latest.*")


def save_catalogue_run(tables: BasketTables, catalogue: DataFrame, run_dir: str) -> None:
    """Save the feature rows of all products, each marked by whether the catalogue has its product."""
    known = catalogue.select("product_id", "aisle_id", "department_id", F.lit(True).alias("known"))
    everything = (tables.prior.select("product_id").distinct().join(known, "product_id", "left")
                  .withColumn("product_name", F.lit(None).cast("string")))
    table = fx.feature_table(tables.orders, tables.prior, tables.train, everything)
    (table.join(known.select("product_id", "known"), "product_id", "left")
     .select(*FEATURE_TABLE.names, F.coalesce("known", F.lit(False)).alias("known")).write.parquet(run_dir))


def refresh_catalogue_run(spark: SparkSession, last_run: str, catalogue: DataFrame, run_dir: str) -> DataFrame:
    """Save the run anew with this catalogue; returns its table with ``refreshed``.

    A row is refreshed if the last run lacked it or had its product elsewhere.
    """
    saved = spark.read.parquet(last_run)
    now = catalogue.select("product_id", F.col("aisle_id").alias("_aisle"), F.col("department_id").alias("_department"), F.lit(True).alias("_listed"))
    same = F.col("known") & F.col("_aisle").eqNullSafe(F.col(CATEGORY[0])) & F.col("_department").eqNullSafe(F.col(CATEGORY[1]))
    moved = saved.join(now, "product_id", "left").withColumn("refreshed", ~same).withColumns(
        {CATEGORY[0]: F.col("_aisle"), CATEGORY[1]: F.col("_department"), "known": F.coalesce("_listed", F.lit(False))})
    moved.select(*FEATURE_TABLE.names, "known", "refreshed").write.parquet(run_dir)
    return spark.read.parquet(run_dir).where("known").drop("known")


def refresh_catalogue_features(spark: SparkSession, data_dir: str, last_run: datetime | None = None) -> DataFrame:
    """The feature table as of the last run's catalogue, brought to the current one."""
    t = BasketTables.load(spark, data_dir)
    versions = read_product_versions(spark, data_dir)
    before = new_run_dir(spark, "catalogue_run")
    save_catalogue_run(t, catalogue_at(versions, last_run_time(t.orders, last_run)), before)
    return refresh_catalogue_run(spark, before, catalogue_at(versions), new_run_dir(spark, "catalogue_run"))


def _ctes(until: str) -> str:
    latest = ("(SELECT product_id, arg_max(aisle_id, loaded_at) AS aisle_id, arg_max(department_id, loaded_at) AS department_id "
              f"FROM product_versions {until} GROUP BY product_id)")
    return FEATURE_CTES.replace("JOIN products p", f"JOIN {latest} p")


#: Both tables rebuilt from scratch and compared.
REFRESH_CATALOGUE_FEATURES_SQL = f"""WITH
a AS (WITH {_ctes("WHERE loaded_at <= (SELECT max(loaded_at) - INTERVAL 7 DAY FROM basket_orders)")} SELECT * FROM ft),
b AS (WITH {_ctes("")} SELECT * FROM ft)
SELECT b.*, a.user_id IS NULL OR a.product__aisle_id <> b.product__aisle_id
            OR a.product__department_id <> b.product__department_id AS refreshed
FROM b LEFT JOIN a ON a.user_id = b.user_id AND a.product_id = b.product_id"""
