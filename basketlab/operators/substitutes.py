"""Replacements for products that are out of stock, from what customers buy in their place.

Between two orders with products of an aisle, a customer leaves some of these
out and adds others: the added ones took the place of those left out. A
product's best substitutes are those that most often did so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.lines import order_details


def product_switches(details: DataFrame) -> DataFrame:
    """How often one product took another's place: product_id, substitute_id, switches, share.

    ``details`` holds the lines of all orders with user, order number and aisle.
    share is that of the occasions on which the product was left out.
    """
    visits = details.groupBy("user_id", "aisle_id", "order_number", "order_id").agg(
        F.collect_set("product_id").alias("now"))
    before = F.lag("now").over(Window.partitionBy("user_id", "aisle_id").orderBy("order_number", "order_id"))
    left_out = visits.withColumn("before", before).where("before is not null").select(
        F.explode(F.array_except("before", "now")).alias("product_id"), F.array_except("now", "before").alias("added"))
    # One more row without a substitute counts the occasion itself.
    counted = left_out.select("product_id", F.explode(
        F.array_append("added", F.lit(None).cast("long"))).alias("substitute_id")).groupBy(
        "product_id", "substitute_id").agg(F.count(F.lit(1)).alias("switches"))
    occasions = F.max(F.when(F.col("substitute_id").isNull(), F.col("switches"))).over(Window.partitionBy("product_id"))
    return counted.withColumn("share", F.col("switches") / occasions).where("substitute_id is not null")


def suggest_substitutes(lines: DataFrame, orders: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` best substitutes of every product: product_id, rank, substitute_id, switches, share.

    All are of the product's own aisle. Where too few products ever took its
    place, the aisle's best sellers follow with 0 switches. Ties go to the better
    seller, then to the smaller id.
    """
    catalogue = products.select("product_id", "aisle_id")
    details = order_details(lines, orders).join(catalogue, "product_id")
    sold = details.groupBy("product_id").agg(F.count_distinct("order_id").alias("orders"))
    sold = catalogue.join(sold, "product_id", "left").fillna(0, ["orders"])
    popular = Window.partitionBy("aisle_id").orderBy(F.desc("orders"), "product_id")
    # One more than asked for, as the product itself may be among them.
    sellers = sold.withColumn("nth", F.row_number().over(popular)).where(F.col("nth") <= top + 1).select(
        "aisle_id", F.col("product_id").alias("substitute_id"))
    others = catalogue.join(sellers, "aisle_id").where("product_id != substitute_id").select(
        "product_id", "substitute_id", F.lit(0).cast("long").alias("switches"), F.lit(0.0).alias("share"))
    found = product_switches(details).unionByName(others).groupBy("product_id", "substitute_id").agg(
        F.max("switches").alias("switches"), F.max("share").alias("share"))
    best = Window.partitionBy("product_id").orderBy(F.desc("switches"), F.desc("orders"), "substitute_id")
    return (found.join(sold.select(F.col("product_id").alias("substitute_id"), "orders"), "substitute_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("product_id", "rank", "substitute_id", "switches", "share"))
