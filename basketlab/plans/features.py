"""Feature jobs: candidate pairs, labels, per-pair/product/user features,
the saved 24-column feature table and the model dataset read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.columns import percent
from basketlab.operators import features as fx
from basketlab.operators.lines import order_details, train_pairs, user_cohort
from basketlab.plans.sql_common import CANONICAL_EVAL_SET, DETAILS_CTE
from basketlab.session import new_run_dir
from basketlab.sources.schemas import FEATURE_TABLE
from basketlab.sources.tables import BasketTables, contents_id, csv_sink, read_feature_table


def _tables(spark: SparkSession, data_dir: str) -> BasketTables:
    return BasketTables.load(spark, data_dir)


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return order_details(t.prior, t.orders)


# Reference SQL building blocks for the feature jobs.
_MODE = """{name} AS (SELECT {keys}, v AS {out} FROM (
  SELECT {keys}, v, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, v) AS rn
  FROM (SELECT {keys}, {col} AS v, count(*) AS n FROM d GROUP BY {keys}, {col})) WHERE rn = 1)"""

FEATURE_CTES = f"""{DETAILS_CTE},
tu AS (SELECT DISTINCT user_id FROM basket_orders WHERE {CANONICAL_EVAL_SET} = 'train'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY order_id) AS rn
           FROM d WHERE user_id IN (SELECT user_id FROM tu)),
cand AS (SELECT user_id, product_id, order_number, order_dow, order_hour_of_day,
                days_since_prior_order,
                CAST(user_id AS VARCHAR) || '_' || CAST(product_id AS VARCHAR) AS unique_key
         FROM ranked WHERE rn = 1),
tp AS (SELECT DISTINCT o.user_id, t.product_id
       FROM order_products_train t JOIN basket_orders o ON t.order_id = o.order_id),
lab AS (SELECT c.*, CAST(CASE WHEN tp.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
        FROM cand c LEFT JOIN tp ON c.user_id = tp.user_id AND c.product_id = tp.product_id),
upf AS (SELECT user_id, product_id, count(order_id) AS user_product__total_orders,
               avg(add_to_cart_order) AS user_product__add_to_cart_order_mean,
               avg(reordered) AS user_product__reordered_mean
        FROM d GROUP BY user_id, product_id),
pf AS (SELECT product_id, count(DISTINCT order_id) AS product__total_orders,
              avg(add_to_cart_order) AS product__add_to_cart_order_mean,
              count(DISTINCT user_id) AS product__total_users,
              avg(reordered) AS product__reordered_mean,
              avg(days_since_prior_order) AS product__days_since_prior_order_mean
       FROM d GROUP BY product_id),
pcf AS (SELECT pf.*, p.aisle_id AS product__aisle_id, p.department_id AS product__department_id
        FROM pf JOIN products p ON pf.product_id = p.product_id),
{_MODE.format(name="udow", keys="user_id", col="order_dow", out="user__most_dow")},
{_MODE.format(name="uhod", keys="user_id", col="order_hour_of_day", out="user__most_hod")},
uf AS (SELECT a.user_id, count(DISTINCT order_id) AS user__order_count,
              count(order_id) AS user__product_count,
              avg(days_since_prior_order) AS user__days_since_prior_order_mean,
              avg(reordered) AS user__reordered_mean,
              CAST(any_value(udow.user__most_dow) AS INTEGER) AS user__most_dow,
              CAST(any_value(uhod.user__most_hod) AS INTEGER) AS user__most_hod
       FROM d a JOIN udow ON a.user_id = udow.user_id JOIN uhod ON a.user_id = uhod.user_id
       GROUP BY a.user_id),
ft AS (SELECT {", ".join(f.name for f in FEATURE_TABLE.fields)}
       FROM lab JOIN upf USING (user_id, product_id) JOIN pcf USING (product_id)
       JOIN uf USING (user_id))"""


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, product) bought in prior orders by a train user."""
    t = _tables(spark, data_dir)
    return fx.candidate_pairs(fx.flagged_details(t.orders, t.prior))


CANDIDATE_PAIRS_SQL = f"WITH {FEATURE_CTES} SELECT * FROM cand"


def reorder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs labelled 1 when in the user's train order."""
    t = _tables(spark, data_dir)
    cands = fx.candidate_pairs(fx.flagged_details(t.orders, t.prior))
    return fx.reorder_labels(cands, train_pairs(t.train, t.orders))


REORDER_LABELS_SQL = f"WITH {FEATURE_CTES} SELECT * FROM lab"


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, product) purchase activity over every user."""
    return fx.user_product_features(_details(spark, data_dir))


USER_PRODUCT_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM upf"


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product popularity over every user."""
    return fx.product_features(_details(spark, data_dir))


PRODUCT_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM pf"


def product_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product features of catalogue products with aisle and department ids."""
    t = _tables(spark, data_dir)
    return fx.product_category_features(
        fx.product_features(order_details(t.prior, t.orders)), t.products)


PRODUCT_CATEGORY_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM pcf"


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user shopping habits over prior lines."""
    return fx.user_features(_details(spark, data_dir))


USER_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM uf"


def user_product_time_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent weekday and hour per (user, product)."""
    return fx.user_product_time_modes(_details(spark, data_dir))


USER_PRODUCT_TIME_MODES_SQL = f"""WITH {DETAILS_CTE},
{_MODE.format(name="m1", keys="user_id, product_id", col="order_dow", out="user_product__most_dow")},
{_MODE.format(name="m2", keys="user_id, product_id", col="order_hour_of_day",
              out="user_product__most_hod")}
SELECT m1.user_id, m1.product_id, CAST(user_product__most_dow AS INTEGER) AS user_product__most_dow,
       CAST(user_product__most_hod AS INTEGER) AS user_product__most_hod
FROM m1 JOIN m2 ON m1.user_id = m2.user_id AND m1.product_id = m2.product_id"""


def product_time_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent weekday and hour per product."""
    return fx.product_time_modes(_details(spark, data_dir))


PRODUCT_TIME_MODES_SQL = f"""WITH {DETAILS_CTE},
{_MODE.format(name="m1", keys="product_id", col="order_dow", out="product__most_dow")},
{_MODE.format(name="m2", keys="product_id", col="order_hour_of_day", out="product__most_hod")}
SELECT m1.product_id, CAST(product__most_dow AS INTEGER) AS product__most_dow,
       CAST(product__most_hod AS INTEGER) AS product__most_hod
FROM m1 JOIN m2 ON m1.product_id = m2.product_id"""


def save_feature_table(spark: SparkSession, tables: BasketTables, out_dir: str,
                       fmt: str = "csv") -> DataFrame:
    """Build the feature table, write it to ``out_dir`` and read it back.

    ``csv`` writes headered files with no index column, as the modelling
    step expects; ``parquet`` is the faster choice for large runs. The
    returned DataFrame is the re-read table with the declared schema, so
    modelling restarts from the saved files and its plans start there.
    """
    table = fx.feature_table(tables.orders, tables.prior, tables.train, tables.products)
    if fmt == "csv":
        csv_sink(table, out_dir)
        return read_feature_table(spark, out_dir)
    table.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(FEATURE_TABLE).parquet(out_dir)


_SAVED: dict[tuple[str, str, int], str] = {}


def saved_feature_table(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """The feature table of ``data_dir``, built and saved once per application.

    Later modelling steps in the same application read the saved files
    instead of rebuilding the features, as long as the tables' files are the
    same; ``refresh`` forces a rebuild.
    """
    key = (spark.sparkContext.applicationId, data_dir, contents_id(spark, data_dir))
    if refresh or key not in _SAVED:
        out = new_run_dir(spark, "reorder_feature_table")
        save_feature_table(spark, _tables(spark, data_dir), out, "parquet")  # read many times
        _SAVED[key] = out
    return spark.read.schema(FEATURE_TABLE).parquet(_SAVED[key])


def arrival_watermark(tables: BasketTables) -> DataFrame:
    """One row, ``watermark``: the latest ``loaded_at`` over orders and lines."""
    stamps = [t.select(F.max("loaded_at").alias("t"))
              for t in (tables.orders, tables.prior, tables.train)]
    return stamps[0].unionByName(stamps[1]).unionByName(stamps[2]).select(
        F.max("t").alias("watermark"))


def save_feature_run(spark: SparkSession, tables: BasketTables, run_dir: str) -> DataFrame:
    """Save a feature run: the table in ``run_dir/table``, the arrival
    watermark it covers in ``run_dir/watermark`` and the additive product
    sums in ``run_dir/product_sums``; return the saved table.

    The watermark is taken from the same table reads as the features, so
    rows that land while the job runs are picked up by the next refresh.
    """
    arrival_watermark(tables).write.mode("errorifexists").parquet(f"{run_dir}/watermark")
    sums = fx.product_sums(fx.flagged_details(tables.orders, tables.prior))
    sums.write.mode("errorifexists").parquet(f"{run_dir}/product_sums")
    return save_feature_table(spark, tables, f"{run_dir}/table")


def refresh_feature_run(spark: SparkSession, last_run: str, tables: BasketTables,
                        run_dir: str) -> DataFrame:
    """Bring the feature run saved in ``last_run`` up to date with
    ``tables`` and save it as a new run in ``run_dir``.

    Only users whose orders or lines arrived after the last run's
    watermark are rebuilt, and product columns move by those users' share
    of the product sums; the last run's folder is read, never changed, so a
    failed refresh can be re-run from it. Rows are taken to land in
    ``loaded_at`` order: a row that lands after a run with a stamp at or
    before its watermark is not seen by the refresh and needs a rebuild.
    """
    micros = (spark.read.parquet(f"{last_run}/watermark")
              .select(F.unix_micros("watermark").alias("us")).first()["us"])
    if micros is None:
        return save_feature_run(spark, tables, run_dir)
    since = F.timestamp_micros(F.lit(micros))
    saved = read_feature_table(spark, f"{last_run}/table")
    sums = spark.read.parquet(f"{last_run}/product_sums")
    table, new_sums = fx.refresh_feature_table(saved, sums, tables.orders, tables.prior,
                                               tables.train, tables.products, since)
    arrival_watermark(tables).write.mode("errorifexists").parquet(f"{run_dir}/watermark")
    new_sums.write.mode("errorifexists").parquet(f"{run_dir}/product_sums")
    csv_sink(table, f"{run_dir}/table")
    return read_feature_table(spark, f"{run_dir}/table")


def build_reorder_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save (headered CSV) and re-read the labelled feature table."""
    return save_feature_table(spark, _tables(spark, data_dir),
                              new_run_dir(spark, "build_reorder_feature_table"))


BUILD_REORDER_FEATURE_TABLE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM ft"


def cohort_feature_table(spark: SparkSession, data_dir: str, below: int = 50000) -> DataFrame:
    """The feature table with orders first cut to users below the bound."""
    t = _tables(spark, data_dir)
    orders = user_cohort(t.orders, below)
    return fx.feature_table(orders, t.prior, t.train, t.products)


COHORT_FEATURE_TABLE_SQL = BUILD_REORDER_FEATURE_TABLE_SQL.replace(
    "FROM basket_orders", "FROM (SELECT * FROM basket_orders WHERE user_id < 50000)")


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, 18 raw features and label, from the saved feature table."""
    return fx.model_dataset(saved_feature_table(spark, data_dir))


_RAW = ("user_id, product_id, order_number, order_dow, order_hour_of_day, "
        "days_since_prior_order, user_product__total_orders, "
        "user_product__add_to_cart_order_mean, user_product__reordered_mean, "
        "product__total_orders, product__add_to_cart_order_mean, product__total_users, "
        "product__reordered_mean, product__days_since_prior_order_mean, user__order_count, "
        "user__product_count, user__days_since_prior_order_mean, user__reordered_mean, "
        "product__aisle_id, product__department_id, label")
MODEL_DATASET_SQL = f"WITH {FEATURE_CTES} SELECT {_RAW} FROM ft"


def label_balance(df: DataFrame) -> DataFrame:
    """Negative and positive label counts and the positive percentage."""
    out = df.agg(F.count_if(F.col("label") == 0).alias("negative_count"),
                 F.count_if(F.col("label") == 1).alias("positive_count"))
    return out.withColumn("positive_percent", percent(
        F.col("positive_count"), F.col("negative_count") + F.col("positive_count")))


def label_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label balance of the model dataset."""
    return label_balance(model_dataset(spark, data_dir))


LABEL_BALANCE_SQL = f"""WITH {FEATURE_CTES}
SELECT count(*) FILTER (WHERE label = 0) AS negative_count,
       count(*) FILTER (WHERE label = 1) AS positive_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE label = 1) / count(*) END AS positive_percent
FROM ft"""


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column, one row per column (one pass, then unpivot)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the model dataset."""
    return null_profile(model_dataset(spark, data_dir))


NULL_PROFILE_SQL = f"WITH {FEATURE_CTES}, md AS (SELECT {_RAW} FROM ft)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM md"
    for c in _RAW.split(", "))
