"""Exact, seeded, partition-independent sampling.

pandas-style ``sample(frac)`` draws an exact number of rows. The Spark
equivalent here ranks rows by a salted hash of their key: the hash orders
the rows pseudo-randomly but identically on every run, and ranking by it
needs no global sort. Rows are cut into buckets by the hash's top bits,
bucket sizes are prefix-summed (a table of at most 2**bits rows per group),
and a row's rank is its bucket offset plus its position inside its bucket.
Each bucket is a bounded window, so no group ever lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def key_hash(cols: list[str], salt: str) -> Column:
    """A 60-bit hash of ``salt`` and the key columns as text."""
    text = F.concat_ws(":", F.lit(salt), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def hash_rank(df: DataFrame, key: list[str], salt: str, by: list[str] | None = None,
              bits: int = 14) -> DataFrame:
    """Add ``_rank``: 1.. within each ``by`` group, in salted-hash order of ``key``.

    The ranks do not depend on ``bits``; it only sets how many buckets a
    group is cut into: 2**14 keeps a window group of ten billion rows near
    600 thousand, while the offsets table stays at 16384 rows per group.
    """
    by = list(by or [])
    d = (df.withColumn("_h", key_hash(key, salt))
         .withColumn("_b", F.shiftrightunsigned(F.col("_h"), HASH_BITS - bits)))
    sizes = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_off"))
    # At most 2**bits rows per group: a proven bound, so broadcasting is safe.
    d = d.join(F.broadcast(offsets), [*by, "_b"])
    inside = Window.partitionBy(*by, "_b").orderBy("_h", *key)
    return (d.withColumn("_rank", F.col("_off") + F.row_number().over(inside))
            .select(*df.columns, "_rank"))


def sample_size(fraction: float, n: int) -> int:
    """round-half-to-even(fraction * n): 25% of 10 is 2."""
    return int(round(fraction * n))


def pick_users(df: DataFrame, fraction: float, seed: int, salt: str) -> DataFrame:
    """Exactly ``sample_size(fraction, n)`` of the n distinct users of ``df``."""
    users = df.select("user_id").distinct()
    k = sample_size(fraction, users.count())
    return hash_rank(users, ["user_id"], f"{salt}:{seed}").where(F.col("_rank") <= k).select(
        "user_id")


def split_by_user(df: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``split``: 'test' for a seeded quarter of users (all their rows)."""
    test_users = pick_users(df, test_fraction, seed, "split").withColumn("_test", F.lit(True))
    return (df.join(test_users, "user_id", "left")
            .withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_test").select(*df.columns, "split"))


def sample_users(df: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Every row of a seeded ``fraction`` of the users of ``df``."""
    return df.join(pick_users(df, fraction, seed, "tune"), "user_id", "left_semi").select(
        *df.columns)


def undersample(df: DataFrame, label: str = "label", seed: int = 42,
                key: list[str] | None = None) -> DataFrame:
    """Both label classes cut to the minority count, drawn without replacement.

    If either class is absent the result is empty.
    """
    key = key or ["user_id", "product_id"]
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}  # two rows at most
    m = min(counts.get(0, 0), counts.get(1, 0))
    ranked = hash_rank(df, key, f"undersample:{seed}", by=[label])
    return ranked.where(F.col("_rank") <= m).drop("_rank")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = "label",
                     key: list[str] | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1: per label, fold sizes differ by at most one."""
    key = key or ["user_id", "product_id"]
    ranked = hash_rank(df, key, f"folds:{seed}", by=[label])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def sample_orders(orders: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A Bernoulli sample of distinct order ids, each kept with ``fraction``.

    The decision is a hash of the order id, so an order's lines are kept or
    dropped together wherever they sit.
    """
    threshold = int(fraction * (1 << HASH_BITS))
    return (orders.select("order_id").distinct()
            .where(key_hash(["order_id"], f"orders:{seed}") < F.lit(threshold)))
