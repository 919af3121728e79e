"""Recommend products that a customer has never bought, from what customers with shared purchases buy.

For every product the model keeps the products that its buyers most often buy
as well, with the share of buyers who do. A customer's candidates are the
neighbours of everything they bought; their shares add up to the score. The
shares are shrunk towards zero for products with few buyers, whose shared
purchases are mostly chance.

Histories are used whole. The model is the only thing that every task holds:
its links are bounded by ``MODEL_LINKS``, so a very large catalogue keeps fewer
neighbours per product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.lines import order_details

NEIGHBOURS = 100
MODEL_LINKS = 20_000_000
SHRINKAGE = 20
"""Buyers added to every product's own when shares are taken."""


def purchase_histories(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) over the lines of known orders."""
    return order_details(lines, orders).select("user_id", "product_id").distinct()


def related_products(histories: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each product those that most of its buyers buy too: product_id, other_id, share.

    Pairs are counted once per customer, with the smaller id first, and mirrored
    afterwards. Ties go to the smaller other_id.
    """
    buyers = histories.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    other = histories.withColumnRenamed("product_id", "other_id")
    pairs = (histories.join(other, "user_id").where(F.col("product_id") < F.col("other_id"))
             .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("shared")))
    both = pairs.select(F.inline(F.array(
        F.struct("product_id", "other_id", "shared"),
        F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "shared"))))
    share = (F.col("shared") / (F.col("buyers") + SHRINKAGE)).alias("share")
    closest = Window.partitionBy("product_id").orderBy(F.desc("share"), "other_id")
    return (both.join(buyers, "product_id").select("product_id", "other_id", share)
            .withColumn("nth", F.row_number().over(closest)).where(F.col("nth") <= neighbours).drop("nth"))


@dataclass
class Model:
    """Products by id, which of them may be recommended, all by falling popularity, and their links.

    The neighbours of product i are linked[first[i]:first[i + 1]].
    """

    products: np.ndarray
    offered: np.ndarray
    popular: np.ndarray
    first: np.ndarray
    linked: np.ndarray
    shares: np.ndarray

    def best(self, bought: np.ndarray, top: int) -> np.ndarray:
        """The best products that aren't among those bought, as places in products.

        Neighbours come first, then the neighbours of neighbours and so on,
        and only when no links lead further what most customers buy.
        """
        open_ = self.offered.copy()
        open_[bought] = False
        known = np.zeros(len(self.products), bool)
        known[bought] = True
        found, sources, weights = [], bought, np.ones(len(bought))
        while len(sources) and sum(map(len, found)) < top:
            sizes = self.first[sources + 1] - self.first[sources]
            links = np.repeat(self.first[sources] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            score = np.bincount(self.linked[links], self.shares[links] * np.repeat(weights, sizes), len(known))
            sources = np.flatnonzero((score > 0) & ~known)
            sources = sources[np.argsort(-score[sources], kind="stable")]
            weights = score[sources]
            known[sources] = True
            found.append(sources[open_[sources]])
            open_[sources] = False
        found.append(self.popular[: top + len(bought) + sum(map(len, found))])
        found[-1] = found[-1][open_[found[-1]]]
        return np.concatenate(found)[:top]


def fit_model(histories: DataFrame, products: DataFrame) -> Model:
    """Collect the bounded model; products that nobody bought or that left the catalogue aren't offered."""
    sold = histories.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    offered = products.select("product_id").distinct().withColumn("offered", F.lit(True))
    sold = sold.join(offered, "product_id", "left").orderBy("product_id").toArrow()
    ids = sold.column("product_id").to_numpy()
    links = related_products(histories, min(NEIGHBOURS, MODEL_LINKS // max(1, len(ids)))).toArrow()
    source = np.searchsorted(ids, links.column("product_id").to_numpy())
    other = np.searchsorted(ids, links.column("other_id").to_numpy())
    order = np.lexsort((other, source))
    allowed = sold.column("offered").fill_null(False).to_numpy()
    popular = np.argsort(-sold.column("buyers").to_numpy(), kind="stable")
    return Model(ids, allowed, popular[allowed[popular]], np.searchsorted(source[order], np.arange(len(ids) + 1)),
                 other[order].astype(np.int32), links.column("share").to_numpy()[order].astype(np.float32))


def recommend_products(histories: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best new products of every customer with a history: user_id, rank, product_id.

    There are fewer only if fewer products exist that the customer hasn't
    bought. Equal scores go to the smaller product_id.
    """
    spark = histories.sparkSession
    model = spark.sparkContext.broadcast(fit_model(histories, products))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            bought = batch.column("bought")
            places = np.searchsorted(model.value.products, bought.flatten().to_numpy())
            ends = np.cumsum(bought.value_lengths().to_numpy())
            found = [model.value.best(places[a:b], top) for a, b in zip([0, *ends[:-1]], ends)]
            sizes = np.array([len(x) for x in found])
            yield pa.RecordBatch.from_arrays([
                batch.column("user_id").take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                pa.array(np.concatenate([np.arange(1, n + 1) for n in sizes]).astype(np.int32)),
                pa.array(model.value.products[np.concatenate(found)])], ["user_id", "rank", "product_id"])

    customers = histories.groupBy("user_id").agg(F.sort_array(F.collect_set("product_id")).alias("bought"))
    return customers.mapInArrow(run, "user_id long, rank int, product_id long")
