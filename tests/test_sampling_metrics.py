"""Exact seeded sampling and the classification metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from basketlab.operators import sampling

# A small scored set: 10 rows with known counts and an exact ROC area of 37/48.
SCORED = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.4), (0, 0.3), (1, 0.2), (0, 0.2),
          (0, 0.1), (0, 0.1)]


def _rows(spark, users=40, per_user=7):
    data = [(u, p, int((u * 7 + p * 3) % 5 == 0)) for u in range(users) for p in range(per_user)]
    return spark.createDataFrame(data, "user_id long, product_id long, label int")


def test_sample_size_rounds_half_to_even():
    assert sampling.sample_size(0.25, 10) == 2
    assert sampling.sample_size(0.25, 14) == 4
    assert sampling.sample_size(0.05, 30) == 2


def test_split_is_exact_repeatable_and_by_user(spark):
    df = _rows(spark)
    a = sampling.split_by_user(df, 0.25, seed=7)
    test_users = a.where("split = 'test'").select("user_id").distinct().count()
    assert test_users == 10
    assert a.groupBy("user_id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
    b = sampling.split_by_user(df.repartition(5), 0.25, seed=7)
    assert a.exceptAll(b).count() == 0
    c = sampling.split_by_user(df, 0.25, seed=8)
    assert a.exceptAll(c).count() > 0


def test_hash_rank_is_a_permutation(spark):
    df = _rows(spark, users=300, per_user=3)
    ranked = sampling.hash_rank(df, ["user_id", "product_id"], "t", by=["label"], bits=4)
    per = ranked.groupBy("label").agg(F.count("*").alias("n"), F.min("_rank").alias("lo"),
                                      F.max("_rank").alias("hi"),
                                      F.count_distinct("_rank").alias("d")).collect()
    for r in per:
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_undersample_balances_without_repeats(spark):
    df = _rows(spark)
    out = sampling.undersample(df, seed=3)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    minority = df.where("label = 1").count()
    assert counts == {0: minority, 1: minority}
    assert out.count() == out.distinct().count()
    assert out.exceptAll(df).count() == 0


def test_undersample_empty_when_a_label_is_missing(spark):
    df = _rows(spark).where("label = 0")
    assert sampling.undersample(df, seed=3).count() == 0


def test_folds_are_stratified(spark):
    df = _rows(spark, users=101, per_user=3)
    folds = sampling.stratified_folds(df, 5, seed=1)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        n = [r["count"] for r in sizes if r.label == label]
        assert max(n) - min(n) <= 1


def test_sample_users_takes_whole_users(spark):
    df = _rows(spark)
    s = sampling.sample_users(df, 0.1, seed=2)
    users = [r.user_id for r in s.select("user_id").distinct().collect()]
    assert len(users) == 4
    assert s.count() == 4 * 7
