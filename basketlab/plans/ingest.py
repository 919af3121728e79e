"""Landing-table ingestion: declared schemas, repeats dropped, eval_set made
canonical, invalid rows quarantined with the rule they broke.

Outputs go to a folder named by a fingerprint of the input (row counts and
an order-independent hash sum per table), so re-running on the same input
finds the clean tables already written and returns them unchanged, and a
changed input gets a folder of its own. Nothing is ever overwritten.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.functions.columns import EVAL_SETS, canonical_eval_set
from basketlab.session import shared_dir
from basketlab.sources.schemas import SCHEMAS
from basketlab.sources.tables import BasketTables

#: Columns that must never be NULL, per table.
REQUIRED = {
    "aisles": ["aisle_id", "aisle"],
    "departments": ["department_id", "department"],
    "products": ["product_id", "product_name", "aisle_id", "department_id"],
    "basket_orders": ["order_id", "user_id", "eval_set", "order_number", "order_dow",
                      "order_hour_of_day", "loaded_at"],
    "order_products_prior": ["order_id", "product_id", "add_to_cart_order", "reordered",
                             "loaded_at"],
    "order_products_train": ["order_id", "product_id", "add_to_cart_order", "reordered",
                             "loaded_at"],
}


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, NULL when it passes them all."""
    out = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        out = F.when(F.coalesce(broken, F.lit(True)), F.lit(name)).otherwise(out)
    return out


def _null_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"{c} is null", F.col(c).isNull()) for c in REQUIRED[table]]


def validate_tables(t: BasketTables) -> dict[str, DataFrame]:
    """Distinct rows of each table with ``failed_rule`` (NULL when valid).

    Lines are checked against the valid orders and the valid products, and
    products against the aisle and department tables (semi-join marks).
    """
    aisles = t.aisles.distinct()
    departments = t.departments.distinct()
    a_ok = aisles.select("aisle_id").distinct().withColumn("_a", F.lit(True))
    d_ok = departments.select("department_id").distinct().withColumn("_d", F.lit(True))
    products = (t.products.distinct().join(a_ok, "aisle_id", "left")
                .join(d_ok, "department_id", "left"))
    products = products.withColumn("failed_rule", _first_failure(
        _null_rules("products") + [("unknown aisle_id", F.col("_a").isNull()),
                                   ("unknown department_id", F.col("_d").isNull())]
    )).select(*SCHEMAS["products"].fieldNames(), "failed_rule")

    # Repeats are exact copies as delivered; eval_set is made canonical after.
    orders = t.orders.distinct().withColumn("eval_set", canonical_eval_set("eval_set"))
    orders = orders.withColumn("failed_rule", _first_failure(_null_rules("basket_orders") + [
        ("eval_set not prior, train or test", ~F.col("eval_set").isin(*EVAL_SETS)),
        ("order_number < 1", F.col("order_number") < 1),
        ("order_dow outside 0..6", ~F.col("order_dow").between(0, 6)),
        ("order_hour_of_day outside 0..23", ~F.col("order_hour_of_day").between(0, 23)),
        ("days_since_prior_order outside 0..30",
         F.col("days_since_prior_order").isNotNull()
         & ~F.col("days_since_prior_order").between(0, 30)),
    ]))
    good_orders = (orders.where(F.col("failed_rule").isNull()).select("order_id").distinct()
                   .withColumn("_o", F.lit(True)))
    # A product that failed a rule of its own is known all the same.
    known_products = products.select("product_id").distinct().withColumn("_p", F.lit(True))

    def lines(df: DataFrame, name: str) -> DataFrame:
        marked = (df.distinct().join(good_orders, "order_id", "left")
                  .join(known_products, "product_id", "left"))
        return marked.withColumn("failed_rule", _first_failure(_null_rules(name) + [
            ("unknown order_id", F.col("_o").isNull()),
            ("unknown product_id", F.col("_p").isNull()),
            ("add_to_cart_order < 1", F.col("add_to_cart_order") < 1),
            ("reordered not 0 or 1", ~F.col("reordered").isin(0, 1)),
        ])).select(*SCHEMAS[name].fieldNames(), "failed_rule")

    def plain(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("failed_rule", _first_failure(_null_rules(name)))

    return {
        "aisles": plain(aisles, "aisles"),
        "departments": plain(departments, "departments"),
        "products": products,
        "basket_orders": orders,
        "order_products_prior": lines(t.prior, "order_products_prior"),
        "order_products_train": lines(t.train, "order_products_train"),
    }


def input_fingerprint(t: BasketTables) -> tuple[str, dict[str, int]]:
    """A digest of the tables' row counts and order-independent hash sums, and the counts."""
    parts, counts = [], {}
    for name, df in t.by_name().items():
        row = df.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{name}:{row.n}:{row.h}")
        counts[name] = row.n
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16], counts


def committed_attempt(spark: SparkSession, root: str) -> str | None:
    """The attempt folder recorded as complete under ``root``, if any."""
    try:
        row = spark.read.text(f"{root}/_committed").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no complete run for this input
    return row.value if row else None


def ingest_tables(spark: SparkSession, t: BasketTables, out_root: str) -> DataFrame:
    """Write the checked tables plus a per-table summary, and return the summary.

    Each table is checked and written once, with its clean and its quarantined
    rows in partitions of their own. Runs for the same input share
    ``out_root/<fingerprint>``; each writes a fresh attempt folder and records
    it in a ``_committed`` marker last, so a re-run on the same input returns
    the recorded tables unchanged and an interrupted run is simply superseded
    by the next attempt.
    """
    fingerprint, rows_read = input_fingerprint(t)
    root = f"{out_root.rstrip('/')}/{fingerprint}"
    done = committed_attempt(spark, root)
    if done:
        return spark.read.parquet(f"{done}/_summary")
    attempt = f"{root}/attempt-{uuid.uuid4().hex[:12]}"
    summary = []
    for name, df in validate_tables(t).items():
        df.withColumn("clean", F.col("failed_rule").isNull()).write.partitionBy("clean").parquet(
            f"{attempt}/{name}")
        counts = {r.clean: r["count"] for r in
                  _checked_rows(spark, attempt, name).groupBy("clean").count().collect()}
        written, quarantined = counts.get(True, 0), counts.get(False, 0)
        summary.append((name, rows_read[name], rows_read[name] - written - quarantined, quarantined,
                        written))
    spark.createDataFrame(
        summary, "table_name string, rows_read long, repeats_dropped long, "
                 "rows_quarantined long, rows_written long"
    ).coalesce(1).write.parquet(f"{attempt}/_summary")
    # Appending lets a re-run finish a commit that a crash left without its file.
    spark.createDataFrame([(attempt,)], "value string").coalesce(1).write.mode("append").text(
        f"{root}/_committed")
    return spark.read.parquet(f"{attempt}/_summary")


def _checked_rows(spark: SparkSession, attempt: str, name: str) -> DataFrame:
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("failed_rule", T.StringType()),
                           T.StructField("clean", T.BooleanType())])
    return spark.read.schema(schema).parquet(f"{attempt}/{name}")


def clean_table(spark: SparkSession, attempt: str, name: str) -> DataFrame:
    """The valid rows of a table of a committed attempt."""
    return _checked_rows(spark, attempt, name).where("clean").drop("failed_rule", "clean")


def quarantined_rows(spark: SparkSession, attempt: str, name: str) -> DataFrame:
    """The rows of a table that broke a rule, with the first rule they broke."""
    return _checked_rows(spark, attempt, name).where("not clean").drop("clean")


def ingest_basket_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the six landing tables of ``data_dir`` into the shared folder."""
    return ingest_tables(spark, BasketTables.load(spark, data_dir),
                         f"{shared_dir(spark)}/basketlab/ingest")
