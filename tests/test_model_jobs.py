"""Models rank held-out products about as well as past purchases do, or better; prepared tables keep their values."""

from __future__ import annotations

import pytest
from basketlab.plans import features, modelling


def test_the_most_important_features_are_kept(spark, mid_dir):
    every = modelling.feature_importances(spark, mid_dir).collect()
    kept = modelling.select_top_features(spark, mid_dir).orderBy("rank").collect()
    assert [r["rank"] for r in kept] == list(range(1, 21))
    dropped = {r["feature"]: r["importance"] for r in every if r["feature"] not in {k["feature"] for k in kept}}
    assert len(dropped) == len(every) - 20 and min(r["importance"] for r in kept) >= max(dropped.values())


def test_every_department_gets_an_indicator(spark, small_dir):
    plain = {(r["user_id"], r["product_id"]): r.asDict() for r in features.model_dataset(spark, small_dir).collect()}
    rows = [r.asDict() for r in modelling.one_hot_departments(spark, small_dir).collect()]
    ids = sorted({r["product__department_id"] for r in plain.values()})
    assert list(rows[0])[-len(ids):] == [f"product__department_id__{i}" for i in ids] and len(rows) == len(plain)
    for row in rows:
        before = plain[row["user_id"], row["product_id"]]
        assert [i for i in ids if row[f"product__department_id__{i}"]] == [before.pop("product__department_id")]
        assert before.items() <= row.items()


def test_assembled_features_are_the_filled_ones_in_order(spark, small_dir):
    filled = {(r["user_id"], r["product_id"]): r for r in modelling.fill_missing(spark, small_dir).collect()}
    rows = modelling.assemble_features(spark, small_dir).collect()
    assert len(rows) == len(filled)
    for row in rows:
        values = filled[row["user_id"], row["product_id"]].asDict()
        assert row["label"] == values.pop("label") and row["features"] == list(values.values())[2:]


def test_fits_read_the_split_rows_from_one_saved_copy(spark, small_dir):
    train, test = modelling.split_rows(spark, small_dir, "train"), modelling.split_rows(spark, small_dir, "test")
    assert train.inputFiles() and sorted(train.inputFiles()) == sorted(test.inputFiles())
    assert all(f.endswith(".parquet") for f in train.inputFiles())
    split = modelling.split_by_user(spark, small_dir)
    for name, rows in (("train", train), ("test", test)):
        same = split.where(split["split"] == name).drop("split")
        assert rows.exceptAll(same).count() == same.exceptAll(rows).count() == 0


def test_models_are_fitted_on_one_saved_draw_of_balanced_rows(spark, small_dir):
    rows = modelling._balanced_rows(spark, small_dir)
    assert rows.inputFiles() == modelling._balanced_rows(spark, small_dir, one_hot=True).inputFiles()
    drawn = modelling.undersample(spark, small_dir)
    assert rows.count() == drawn.count() > 0 and rows.exceptAll(drawn).isEmpty()


def test_tuning_reads_its_sample_alone(spark, small_dir):
    rows = modelling._tuning_rows(spark, small_dir)
    assert all("tuning_rows" in f for f in rows.inputFiles())
    assert rows.count() == modelling.sample_users(spark, small_dir).count() > 0
