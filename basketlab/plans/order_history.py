"""Jobs over each customer's orders in sequence: wrong reorder flags, and examples from every past order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.operators.lines import distinct_orders, order_details
from basketlab.plans.sql_common import DETAILS_CTE
from basketlab.session import new_run_dir
from basketlab.sources.tables import BasketTables

SOURCES = {"prior": "order_products_prior", "train": "order_products_train"}


def wrong_reorder_flags(prior: DataFrame, train: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose flag contradicts the customer's earlier orders, with the flag they should have.

    A line is a reorder if its customer has the product in an order of smaller
    order_number, in either line table. Lines of unknown orders are left out.
    The window is what one customer bought of one product.
    """
    owners = distinct_orders(orders).select("order_id", "user_id", "order_number")
    lines = None
    for source, table in (("prior", prior), ("train", train)):
        part = table.select(F.lit(source).alias("source"), "order_id", "product_id", "reordered")
        lines = part if lines is None else lines.unionByName(part)
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    judged = lines.distinct().join(owners, "order_id").withColumn("expected", (F.col("order_number") > first).cast("int"))
    return judged.where("reordered <> expected").select("source", "order_id", "product_id", "user_id", "reordered", "expected")


def corrected_lines(lines: DataFrame, wrong: DataFrame) -> DataFrame:
    """The line table with every wrong flag set right; rows and other columns stay."""
    right = wrong.select("order_id", "product_id", "expected").distinct()
    return lines.join(right, ["order_id", "product_id"], "left").withColumn(
        "reordered", F.coalesce("expected", "reordered")).select(*lines.columns)


def correct_reorder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wrong flags of both line tables, whose corrected copies are written below the shared folder."""
    t = BasketTables.load(spark, data_dir)
    folder = new_run_dir(spark, "corrected_lines")
    wrong_reorder_flags(t.prior, t.train, t.orders).write.parquet(f"{folder}/wrong_flags")
    wrong = spark.read.parquet(f"{folder}/wrong_flags")
    for source, table in (("prior", t.prior), ("train", t.train)):
        corrected_lines(table, wrong.where(F.col("source") == source)).write.parquet(f"{folder}/{SOURCES[source]}.parquet")
    return wrong


CORRECT_REORDER_FLAGS_SQL = """WITH
o AS (SELECT DISTINCT order_id, user_id, order_number FROM basket_orders),
l AS (SELECT 'prior' AS source, order_id, product_id, reordered FROM order_products_prior
      UNION SELECT 'train', order_id, product_id, reordered FROM order_products_train),
d AS (SELECT * FROM l JOIN o USING (order_id)),
e AS (SELECT *, CAST(EXISTS (SELECT 1 FROM d x WHERE x.user_id = d.user_id AND x.product_id = d.product_id
                             AND x.order_number < d.order_number) AS INTEGER) AS expected FROM d)
SELECT source, order_id, product_id, user_id, reordered, expected FROM e WHERE reordered <> expected"""


def examples_of_orders(details: DataFrame) -> DataFrame:
    """A labelled row per order and product bought before it, with features of the earlier orders alone.

    Running totals are kept per customer and product; each purchase holds them
    until the next one, so an order finds those that were current before it.
    All joins and windows stay within one customer.
    """
    before = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(Window.unboundedPreceding, -1)
    orders = details.groupBy("user_id", "order_id", "order_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("r"),
        F.sum("days_since_prior_order").alias("days"), F.count("days_since_prior_order").alias("gaps"))
    orders = orders.select(
        "user_id", "order_id", "order_number", F.count(F.lit(1)).over(before).alias("user__order_count"), F.sum("n").over(before).alias("user__product_count"),
        F.try_divide(F.sum("days").over(before), F.sum("gaps").over(before)).alias("user__days_since_prior_order_mean"),
        (F.sum("r").over(before) / F.sum("n").over(before)).alias("user__reordered_mean")).where("user__order_count > 0")

    bought = details.groupBy("user_id", "product_id", F.col("order_number").alias("since")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("add_to_cart_order").alias("cart"), F.sum("reordered").alias("r"), F.collect_set("order_id").alias("orders"))
    in_turn = Window.partitionBy("user_id", "product_id").orderBy("since")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = bought.select(
        "user_id", "product_id", "since", F.lead("since").over(in_turn).alias("until"), F.lead("orders").over(in_turn).alias("next_orders"),
        F.sum("n").over(so_far).alias("user_product__total_orders"), (F.sum("cart").over(so_far) / F.sum("n").over(so_far)).alias("user_product__add_to_cart_order_mean"),
        (F.sum("r").over(so_far) / F.sum("n").over(so_far)).alias("user_product__reordered_mean"))
    current = (F.col("since") < F.col("order_number")) & (F.col("until").isNull() | (F.col("order_number") <= F.col("until")))
    label = F.coalesce(F.array_contains("next_orders", F.col("order_id")), F.lit(False)).cast("int").alias("label")
    return orders.join(totals, "user_id").where(current).select(
        "user_id", "order_id", "product_id", label, "user_product__total_orders", "user_product__add_to_cart_order_mean", "user_product__reordered_mean",
        "user__order_count", "user__product_count", "user__days_since_prior_order_mean", "user__reordered_mean")


def order_level_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples from every past order of every customer."""
    t = BasketTables.load(spark, data_dir)
    return examples_of_orders(order_details(t.prior, t.orders))


ORDER_LEVEL_EXAMPLES_SQL = f"""WITH {DETAILS_CTE},
orders AS (SELECT DISTINCT user_id, order_id, order_number FROM d),
up AS (SELECT n.user_id, n.order_id, d.product_id, count(*) AS total, avg(d.add_to_cart_order) AS cart, avg(d.reordered) AS again
       FROM orders n JOIN d ON d.user_id = n.user_id AND d.order_number < n.order_number GROUP BY ALL),
u AS (SELECT n.order_id, count(DISTINCT d.order_id) AS orders, count(*) AS lines, avg(d.days_since_prior_order) AS gap, avg(d.reordered) AS again
      FROM orders n JOIN d ON d.user_id = n.user_id AND d.order_number < n.order_number GROUP BY ALL)
SELECT up.user_id, up.order_id, up.product_id,
       CAST(EXISTS (SELECT 1 FROM d WHERE d.order_id = up.order_id AND d.product_id = up.product_id) AS INTEGER) AS label,
       total AS user_product__total_orders, cart AS user_product__add_to_cart_order_mean, up.again AS user_product__reordered_mean,
       orders AS user__order_count, lines AS user__product_count, gap AS user__days_since_prior_order_mean, u.again AS user__reordered_mean
FROM up JOIN u ON up.order_id = u.order_id"""
