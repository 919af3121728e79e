"""Boosted stumps and the classifier pipeline on planted-signal data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketlab.operators import adaboost as ab
from basketlab.operators.models import ReorderClassifier, fit_reorder_classifier
from basketlab.operators.sampling import stratified_folds


def planted(spark, users=200, products=20, features=8):
    """Hash-derived uniform features; the label is f0 + f1 > 1.5 (about 12.5%)."""
    base = spark.range(users * products).select(
        (F.col("id") / products).cast("long").alias("user_id"),
        (F.col("id") % products).alias("product_id"))
    cols = [(F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(f"f{i}"), F.col("user_id"),
                                                  F.col("product_id"))), 1, 8), 16, 10)
             .cast("double") / 4294967296.0).alias(f"f{i}") for i in range(features)]
    df = base.select("user_id", "product_id", *cols)
    df = df.withColumn("f6", F.lit(0.5))  # a constant column
    df = df.withColumn("f7", F.when(F.col("f7") < 0.1, None).otherwise(F.col("f7")))
    return df.withColumn("label", ((F.col("f0") + F.col("f1")) > 1.5).cast("int"))


FEATURES = [f"f{i}" for i in range(8)]


def test_one_round_matches_hand_computation(spark):
    df = spark.createDataFrame([(0.0, 0), (0.0, 0), (0.0, 0), (0.0, 1),
                                (1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)], "x double, label int")
    model = ab.fit_adaboost(df, ["x"], n_estimators=1)
    s = model.stumps[0]
    assert s.left == pytest.approx(-0.5 * math.log(3))
    assert s.right == pytest.approx(0.5 * math.log(3))
    probs = {r.x: r.probability for r in model.transform(df).select("x", "probability")
             .distinct().collect()}
    assert probs[0.0] == pytest.approx(0.25) and probs[1.0] == pytest.approx(0.75)


def test_best_stump_prefers_lower_gini():
    import numpy as np

    # Feature 0 separates the labels perfectly, feature 1 not at all.
    hist = np.array([[5, 0], [0, 5], [0, 0],
                     [3, 2], [2, 3], [0, 0]], dtype=float)
    stump, err = ab.best_stump(hist, [0, 3, 6])
    assert (stump.feature, stump.cut, err) == (0, 0, 0.0)


def test_rounds_over_the_cluster_give_the_stumps_of_one_task(spark):
    rows = planted(spark).select(*[F.coalesce(F.round(F.col(f) * 9), F.lit(-1.0)).alias(f) for f in FEATURES],
                                 "label", (F.col("user_id") % 2).alias("half")).repartition(6).cache()
    specs = [ab.BoosterSpec("slow", 0.3, 12, 0), ab.BoosterSpec("fast", 1.0, 7, 1), ab.BoosterSpec("none", 1.0, 3, 9)]
    alone = ab.fit_boosters(rows, FEATURES, specs, group="half")
    spread = ab.fit_boosters(rows, FEATURES, specs, group="half", fit_rows=500)
    assert [len(alone[k].stumps) for k in ("slow", "fast", "none")] == [12, 7, 0]
    for key, model in alone.items():
        assert spread[key].cuts == model.cuts
        assert [(s.feature, s.cut) for s in spread[key].stumps] == [(s.feature, s.cut) for s in model.stumps]
        assert [s.left for s in spread[key].stumps] == pytest.approx([s.left for s in model.stumps])


def test_a_task_fits_all_rounds_over_binned_rows(spark, monkeypatch):
    rows = planted(spark).na.fill(0.0).withColumn("half", F.col("user_id") % 2).cache()
    specs = [ab.BoosterSpec("slow", 0.3, 12, 0), ab.BoosterSpec("fast", 1.0, 7, 1), ab.BoosterSpec("faster", 1.5, 7, 1)]
    spread = ab.fit_boosters(rows, FEATURES, specs, group="half", fit_rows=100)
    monkeypatch.setattr(ab, "_fit_in_rounds", None)
    monkeypatch.setattr(ab, "BINNED", 1000)
    binned = ab.fit_boosters(rows, FEATURES, specs, group="half", fit_rows=100)
    for key, model in spread.items():
        assert binned[key].cuts == model.cuts
        assert [(s.feature, s.cut) for s in binned[key].stumps] == [(s.feature, s.cut) for s in model.stumps]


def test_a_round_over_the_cluster_is_one_stage(spark):
    rows = planted(spark).na.fill(0.0).cache()
    rows.count()

    def stages(rounds):
        group = f"boosting of {rounds} rounds"
        spark.sparkContext.setJobGroup(group, group)
        ab.fit_boosters(rows, FEATURES, [ab.BoosterSpec("m", 0.5, rounds)], fit_rows=400)
        tracker = spark.sparkContext.statusTracker()
        return sum(len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(group))

    try:
        assert stages(12) - stages(2) == 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_saved_model_scores_the_same(spark, tmp_path):
    df = planted(spark, users=60)
    model = fit_reorder_classifier(df, "adaboost", FEATURES, seed=1,
                                   params={"n_estimators": 10})
    path = model.save(spark, str(tmp_path / "model"))
    again = ReorderClassifier.load(spark, path)
    a = model.score(df).orderBy("user_id", "product_id").collect()
    b = again.score(df).orderBy("user_id", "product_id").collect()
    assert a == b
    lr = fit_reorder_classifier(df, "logistic_regression", FEATURES, seed=1)
    path = lr.save(spark, str(tmp_path / "lr"))
    assert ReorderClassifier.load(spark, path).score(df).count() == df.count()
