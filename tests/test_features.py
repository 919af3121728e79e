"""Feature jobs against reference SQL, plus hand-checked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlab.operators import features as fx
from basketlab.operators.lines import LINES_PER_TASK, order_details, train_pairs
from basketlab.plans import features as fp
from basketlab.sources.schemas import FEATURE_TABLE
from basketlab.sources.tables import BasketTables
from tests.oracle import assert_same_rows
from tests.test_quality import _frames

CASES = [
    (fp.candidate_pairs, fp.CANDIDATE_PAIRS_SQL),
    (fp.reorder_labels, fp.REORDER_LABELS_SQL),
    (fp.user_product_features, fp.USER_PRODUCT_FEATURES_SQL),
    (fp.product_features, fp.PRODUCT_FEATURES_SQL),
    (fp.product_category_features, fp.PRODUCT_CATEGORY_FEATURES_SQL),
    (fp.user_features, fp.USER_FEATURES_SQL),
    (fp.user_product_time_modes, fp.USER_PRODUCT_TIME_MODES_SQL),
    (fp.product_time_modes, fp.PRODUCT_TIME_MODES_SQL),
    (fp.build_reorder_feature_table, fp.BUILD_REORDER_FEATURE_TABLE_SQL),
    (fp.cohort_feature_table, fp.COHORT_FEATURE_TABLE_SQL),
    (fp.model_dataset, fp.MODEL_DATASET_SQL),
    (fp.label_balance_job, fp.LABEL_BALANCE_SQL),
    (fp.null_profile_job, fp.NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


PRODUCTS = [(101, "Banana", 24, 4), (102, "Milk, 2%", 84, 16), (103, 'Yogurt "Greek"', 120, 16),
            (104, "Banana", 100, 21), (105, "Never Sold", 24, 4)]


def test_hand_checked_feature_values(spark):
    o, p, t = _frames(spark)
    products = spark.createDataFrame(
        PRODUCTS, "product_id long, product_name string, aisle_id long, department_id long")
    table = fx.feature_table(o, p, t, products)
    assert [(f.name, f.dataType) for f in table.schema.fields] == [
        (f.name, f.dataType) for f in FEATURE_TABLE.fields]
    rows = {(r.user_id, r.product_id): r for r in table.collect()}
    assert {k: r.label for k, r in rows.items()} == {
        (1, 101): 1, (1, 102): 0, (1, 103): 0, (2, 104): 0}
    r = rows[(1, 101)]
    # First line by order_id is order 11 (order_number 2, gap 10).
    assert (r.order_number, r.days_since_prior_order, r.unique_key) == (2, 10.0, "1_101")
    assert r.user_product__total_orders == 3
    assert r.user_product__add_to_cart_order_mean == pytest.approx(4 / 3)
    assert r.user_product__reordered_mean == pytest.approx(2 / 3)
    # Product 101 over every user, user 3 included.
    assert (r.product__total_orders, r.product__total_users) == (5, 2)
    assert r.product__add_to_cart_order_mean == pytest.approx(1.2)
    assert r.product__reordered_mean == pytest.approx(0.6)
    assert r.product__days_since_prior_order_mean == pytest.approx(6.0)
    # User 1: means over lines (7.0, not 5.5); weekdays 0 and 3 tie, smallest wins.
    assert (r.user__order_count, r.user__product_count) == (3, 5)
    assert r.user__days_since_prior_order_mean == pytest.approx(7.0)
    assert r.user__reordered_mean == pytest.approx(0.4)
    assert (r.user__most_dow, r.user__most_hod) == (0, 8)
    # Product 104: all gaps missing, so its mean is null.
    assert rows[(2, 104)].product__days_since_prior_order_mean is None


def test_earliest_purchase_option(spark):
    o, p, t = _frames(spark)
    details = fx.flagged_details(o, p)
    row = fx.candidate_pairs(details, order_by="order_number").where(
        (F.col("user_id") == 1) & (F.col("product_id") == 101)).first()
    assert (row.order_number, row.days_since_prior_order) == (1, None)


def test_train_lines_change_labels_only(spark):
    o, p, t = _frames(spark)
    products = spark.createDataFrame(
        PRODUCTS, "product_id long, product_name string, aisle_id long, department_id long")
    base = fx.feature_table(o, p, t, products).drop("label")
    t2 = t.union(spark.createDataFrame([(13, 102, 3, 1)], t.schema))
    changed = fx.feature_table(o, p, t2, products)
    assert changed.drop("label").exceptAll(base).count() == 0
    assert changed.where((F.col("product_id") == 102) & (F.col("user_id") == 1)).first().label == 1
    assert train_pairs(t2, o).count() == 4


def test_feature_table_is_independent_of_partitioning(spark, small_dir):
    from basketlab.sources.tables import BasketTables
    t = BasketTables.load(spark, small_dir)
    a = fx.feature_table(t.orders, t.prior, t.train, t.products)
    b = fx.feature_table(t.orders.repartition(3), t.prior.repartition(5),
                         t.train.repartition(2), t.products)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_equals_full_rebuild(spark):
    from datetime import datetime

    old, new = datetime(2026, 1, 1), datetime(2026, 2, 1)
    cut = F.lit(datetime(2026, 1, 15))
    order_rows = [
        # user 1: train user; a prior line of order 11 arrives late.
        (10, 1, "prior", 1, 0, 9, None, old), (11, 1, "prior", 2, 1, 10, 7.0, old),
        (12, 1, "train", 3, 2, 11, 5.0, old),
        # user 2: unchanged, shares products 101 and 102 with the others.
        (20, 2, "prior", 1, 3, 8, None, old), (21, 2, " Train", 2, 4, 9, 3.0, old),
        # user 3: its train line arrives after the cut.
        (30, 3, "prior", 1, 5, 12, None, old), (31, 3, "train", 2, 6, 13, 4.0, old),
        # user 4: every row is new.
        (40, 4, "prior", 1, 0, 14, None, new), (41, 4, "train", 2, 1, 15, 2.0, new),
        # user 5: no train order; a new prior order touches product 102.
        (50, 5, "prior", 1, 2, 16, None, old), (51, 5, "prior", 2, 3, 17, 6.0, new),
        # user 6: a repeated copy of an old order arrives later.
        (60, 6, "prior", 1, 4, 18, None, old), (61, 6, "train", 2, 5, 19, 1.0, old),
        (60, 6, "prior", 1, 4, 18, None, new),
    ]
    orders = spark.createDataFrame(order_rows, (
        "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double, loaded_at timestamp"))
    prior_rows = [
        (10, 101, 1, 0, old), (10, 102, 2, 0, old), (11, 101, 1, 1, new),
        (20, 101, 1, 0, old), (20, 102, 2, 0, old), (20, 999, 3, 0, old),
        (30, 103, 1, 0, old), (40, 101, 1, 0, new), (40, 104, 2, 0, new),
        (50, 102, 1, 0, old), (51, 102, 1, 1, new),
        (60, 104, 1, 0, old), (60, 104, 1, 0, new),
    ]
    line_schema = ("order_id long, product_id long, add_to_cart_order int, reordered int, "
                   "loaded_at timestamp")
    prior = spark.createDataFrame(prior_rows, line_schema)
    train = spark.createDataFrame([(12, 101, 1, 1, old), (21, 102, 1, 1, old),
                                   (31, 103, 1, 1, new), (41, 104, 1, 1, new),
                                   (61, 104, 1, 1, old)], line_schema)
    products = spark.createDataFrame(
        PRODUCTS, "product_id long, product_name string, aisle_id long, department_id long")

    def before(df):
        return df.where(F.col("loaded_at") <= cut)

    saved = fx.feature_table(before(orders), before(prior), before(train), products)
    sums = fx.product_sums(fx.flagged_details(before(orders), before(prior)))
    refreshed, new_sums = fx.refresh_feature_table(saved, sums, orders, prior, train,
                                                   products, cut)
    full = fx.feature_table(orders, prior, train, products)
    assert refreshed.columns == full.columns
    assert sorted(refreshed.collect()) == sorted(full.collect())
    assert {r.user_id for r in fx.changed_users(orders, prior, train, cut).collect()} == {
        1, 3, 4, 5, 6}
    # The refreshed sums equal sums over every row.
    want_sums = fx.product_sums(fx.flagged_details(orders, prior))
    assert sorted(new_sums.collect()) == sorted(want_sums.collect())
    # The kept user 2 row of product 101 takes the new product values.
    row = {(r.user_id, r.product_id): r for r in refreshed.collect()}[(2, 101)]
    assert (row.product__total_orders, row.product__total_users) == (4, 3)


def test_feature_runs_refresh_and_repeat(spark):
    from datetime import datetime

    from basketlab.session import new_run_dir
    from basketlab.sources.tables import BasketTables

    old, new = datetime(2026, 3, 1, 8), datetime(2026, 3, 2, 9, 30, 0, 123456)
    orders = spark.createDataFrame([
        (1, 7, "prior", 1, 0, 9, None, old), (2, 7, "train", 2, 1, 10, 3.0, old),
        (3, 8, "prior", 1, 2, 11, None, old), (4, 8, "prior", 2, 3, 12, 2.0, new),
        (5, 8, "train", 3, 4, 13, 1.0, new),
    ], ("order_id long, user_id long, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double, loaded_at timestamp"))
    line_schema = ("order_id long, product_id long, add_to_cart_order int, reordered int, "
                   "loaded_at timestamp")
    prior = spark.createDataFrame([(1, 101, 1, 0, old), (1, 102, 2, 0, old),
                                   (3, 101, 1, 0, old), (4, 101, 1, 1, new),
                                   (4, 103, 2, 0, new)], line_schema)
    train = spark.createDataFrame([(2, 101, 1, 1, old), (5, 103, 1, 1, new)], line_schema)
    products = spark.createDataFrame(
        PRODUCTS, "product_id long, product_name string, aisle_id long, department_id long")
    empty = spark.createDataFrame([], "x int")
    full = BasketTables(empty, empty, products, orders, prior, train)
    cut = F.lit(datetime(2026, 3, 2))
    before = BasketTables(empty, empty, products, orders.where(F.col("loaded_at") <= cut),
                          prior.where(F.col("loaded_at") <= cut),
                          train.where(F.col("loaded_at") <= cut))

    first = new_run_dir(spark, "feature_run_test")
    fp.save_feature_run(spark, before, first)
    second = new_run_dir(spark, "feature_run_test")
    refreshed = fp.refresh_feature_run(spark, first, full, second)
    want = sorted(fx.feature_table(orders, prior, train, products).collect())
    assert sorted(refreshed.collect()) == want
    # The watermark keeps the microseconds of the latest arrival.
    stamp = spark.read.parquet(f"{second}/watermark").first()["watermark"]
    assert stamp.microsecond == 123456
    # Nothing new arrived: a further refresh changes no row.
    again = fp.refresh_feature_run(spark, second, full, new_run_dir(spark, "feature_run_test"))
    assert sorted(again.collect()) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_product_sums_give_product_features(spark, folder):
    """The additive sums a refresh maintains rebuild the product features."""
    import os

    from basketlab.sources.tables import BasketTables
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    t = BasketTables.load(spark, data_dir)
    sums = fx.product_sums(fx.flagged_details(t.orders, t.prior))
    assert_same_rows(fx.features_from_sums(sums), fp.PRODUCT_FEATURES_SQL, data_dir)


def test_the_tasks_of_line_details_follow_the_number_of_lines(spark, small_dir):
    t = BasketTables.load(spark, small_dir)
    details = order_details(t.prior, t.orders, n_lines=40 * LINES_PER_TASK)
    assert details.rdd.getNumPartitions() > 40
    assert details.count() == order_details(t.prior, t.orders).count()


def test_modes_of_a_user_count_lines_not_orders(spark):
    rows = [(1, 9, p, 5, 20, 2.0) for p in range(3)] + [(2, 9, 1, 4, 8, None), (3, 9, 1, 4, 7, 6.0), (4, 9, 1, 3, 8, 6.0), (4, 9, 2, 3, 8, 6.0)]
    details = spark.createDataFrame([(*r, 1) for r in rows], "order_id long, user_id long, product_id long, order_dow int, order_hour_of_day int, "
                                    "days_since_prior_order double, reordered int")
    found = fx.user_features(details).first()
    assert (found["user__order_count"], found["user__product_count"], found["user__days_since_prior_order_mean"]) == (4, 7, 4.0)
    assert (found["user__most_dow"], found["user__most_hod"]) == (5, 8)  # twenty and eight have three lines each


def test_modelling_reads_the_saved_features_from_columnar_files(spark, small_dir):
    from basketlab.plans.features import model_dataset

    found = model_dataset(spark, small_dir).inputFiles()
    assert found and all(f.endswith(".parquet") for f in found)
