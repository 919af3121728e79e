"""Jobs over what customers put in their baskets: companion products, substitutes, restocking and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.operators.lines import distinct_orders, order_details
from basketlab.operators.recommend import purchase_histories, recommend_products
from basketlab.operators.segments import department_profiles, describe_segments, segment_customers
from basketlab.operators.substitutes import suggest_substitutes
from basketlab.plans.sql_common import DETAILS_CTE
from basketlab.session import new_run_dir
from basketlab.sources.tables import BasketTables


def companions(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Ordered pairs of products that share at least ``min_orders`` baskets.

    Products in fewer baskets can't be in such a pair and are left out before
    pairs are formed. Each pair is counted once and mirrored afterwards.
    """
    sales = lines.select("order_id", "product_id").repartition("order_id").distinct()
    baskets = sales.select("order_id").distinct().count()
    sizes = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    frequent = sales.join(sizes, "product_id", "left_semi")
    other = frequent.withColumnRenamed("product_id", "companion_id")
    pairs = (frequent.join(other, "order_id").where(F.col("product_id") < F.col("companion_id"))
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders)
             .join(sizes.withColumnRenamed("n", "_n"), "product_id")
             .join(sizes.select(F.col("product_id").alias("companion_id"), F.col("n").alias("_m")), "companion_id"))
    names = ["product_id", "companion_id", "orders_together", "_n", "_m"]
    mirrored = ["companion_id", "product_id", "orders_together", "_m", "_n"]
    both = pairs.select(F.inline(F.array(*[
        F.struct(*[F.col(c).alias(name) for c, name in zip(side, names)]) for side in (names, mirrored)])))
    together = F.col("orders_together")
    return both.select("product_id", "companion_id", "orders_together", (together / F.col("_n")).alias("confidence"),
                       (together * F.lit(float(baskets)) / (F.col("_n") * F.col("_m").cast("double"))).alias("lift"))


def frequently_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 10) -> DataFrame:
    """Companions of each product, with confidence and lift."""
    return companions(BasketTables.load(spark, data_dir).prior, min_orders)


FREQUENTLY_BOUGHT_TOGETHER_SQL = """WITH s AS (SELECT DISTINCT order_id, product_id FROM order_products_prior),
n AS (SELECT product_id, count(*) AS n FROM s GROUP BY product_id),
p AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
      FROM s a JOIN s b ON a.order_id = b.order_id AND a.product_id <> b.product_id
      GROUP BY ALL HAVING count(*) >= 10)
SELECT p.product_id, companion_id, orders_together, orders_together / x.n AS confidence,
       orders_together / x.n / (y.n / (SELECT count(DISTINCT order_id) FROM s)) AS lift
FROM p JOIN n x ON p.product_id = x.product_id JOIN n y ON p.companion_id = y.product_id"""


def restocking(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Products that a user bought at least twice: how often, and whether they are due again.

    An order's day counts from the user's first order. A product is due when the
    user's last order is at least its mean interval after its last purchase.
    """
    sequence = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    dated = distinct_orders(orders).select(
        "order_id", "user_id", F.row_number().over(sequence).alias("nth"),
        F.sum(F.coalesce("days_since_prior_order", F.lit(0.0))).over(
            sequence.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("day"))
    whole = Window.partitionBy("user_id").orderBy("nth").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    dated = dated.withColumn("today", F.last("day").over(whole))
    bought = lines.select("order_id", "product_id").distinct().join(dated, "order_id")
    items = bought.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min_by("day", "nth").alias("first"),
        F.max_by("day", "nth").alias("last"), F.max("today").alias("today"))
    return items.where(F.col("purchases") >= 2).select(
        "user_id", "product_id", "purchases",
        ((F.col("last") - F.col("first")) / (F.col("purchases") - 1)).alias("mean_interval"),
        (F.col("today") - F.col("last")).alias("days_since_last"),
    ).withColumn("due", F.col("days_since_last") >= F.col("mean_interval"))


def products_due_for_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restocking rows of all users."""
    t = BasketTables.load(spark, data_dir)
    return restocking(t.prior, t.orders)


PRODUCTS_DUE_FOR_REORDER_SQL = f"""WITH {DETAILS_CTE},
od AS (SELECT order_id, user_id, order_number,
             sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day
      FROM (SELECT DISTINCT * FROM basket_orders)),
u AS (SELECT user_id, arg_max(day, (order_number, order_id)) AS today FROM od GROUP BY user_id),
b AS (SELECT od.user_id, d.product_id, count(DISTINCT d.order_id) AS purchases,
             arg_min(day, (od.order_number, od.order_id)) AS first, arg_max(day, (od.order_number, od.order_id)) AS last
      FROM d JOIN od ON d.order_id = od.order_id GROUP BY ALL HAVING count(DISTINCT d.order_id) > 1)
SELECT user_id, product_id, purchases, (last - first) / (purchases - 1) AS mean_interval,
       today - last AS days_since_last, today - last >= (last - first) / (purchases - 1) AS due
FROM b JOIN u USING (user_id)"""


def recommend_new_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Ten products for every customer that they have never bought, best first."""
    t = BasketTables.load(spark, data_dir)
    histories = purchase_histories(t.prior, t.orders).persist()
    return recommend_products(histories, t.products, top)


def customer_segments(spark: SparkSession, data_dir: str, segments: int = 8, seed: int = 42) -> DataFrame:
    """The segment of every customer; the segments' sizes and mean profiles are written beside it."""
    t = BasketTables.load(spark, data_dir)
    folder = new_run_dir(spark, "customer_segments")
    department_profiles(order_details(t.prior, t.orders), t.products).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    segment_customers(profiles, segments, seed).write.parquet(f"{folder}/customers")
    segmented = spark.read.parquet(f"{folder}/customers")
    describe_segments(segmented, profiles).write.parquet(f"{folder}/segments")
    return segmented


def product_substitutes(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Five replacements for every product of the catalogue, should it be out of stock."""
    t = BasketTables.load(spark, data_dir)
    return suggest_substitutes(t.prior, t.orders, t.products, top)


PRODUCT_SUBSTITUTES_SQL = f"""WITH {DETAILS_CTE},
v AS (SELECT DISTINCT user_id, aisle_id, order_number, order_id, product_id FROM d JOIN products USING (product_id)),
n AS (SELECT user_id, aisle_id, order_id, lead(order_id) OVER (PARTITION BY user_id, aisle_id ORDER BY order_number, order_id) AS next_id
      FROM (SELECT DISTINCT user_id, aisle_id, order_number, order_id FROM v)),
gone AS (SELECT n.*, v.product_id FROM n JOIN v USING (aisle_id, order_id)
         WHERE next_id IS NOT NULL AND (next_id, v.product_id) NOT IN (SELECT (order_id, product_id) FROM v)),
come AS (SELECT n.*, v.product_id AS substitute_id FROM n JOIN v ON v.aisle_id = n.aisle_id AND v.order_id = n.next_id
         WHERE (n.order_id, v.product_id) NOT IN (SELECT (order_id, product_id) FROM v)),
s AS (SELECT product_id, substitute_id, count(*) AS switches FROM gone JOIN come USING (aisle_id, order_id, next_id) GROUP BY ALL),
g AS (SELECT product_id, count(*) AS occasions FROM gone GROUP BY ALL),
c AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM v GROUP BY ALL),
r AS (SELECT a.product_id, b.product_id AS substitute_id, coalesce(switches, 0) AS switches, coalesce(switches / occasions, 0) AS share,
             row_number() OVER (PARTITION BY a.product_id ORDER BY coalesce(switches, 0) DESC, coalesce(orders, 0) DESC, b.product_id) AS rank
      FROM products a JOIN products b ON a.aisle_id = b.aisle_id AND a.product_id <> b.product_id
      LEFT JOIN s ON s.product_id = a.product_id AND s.substitute_id = b.product_id
      LEFT JOIN g ON g.product_id = a.product_id LEFT JOIN c ON c.product_id = b.product_id)
SELECT product_id, rank, substitute_id, switches, share FROM r WHERE rank <= 5"""
