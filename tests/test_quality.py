"""Quality checks against reference SQL, and each check failing on its own defect."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlab.operators import quality as q
from basketlab.plans import quality as qp
from tests.oracle import assert_same_rows

CASES = [
    (qp.dq_first_orders, qp.DQ_FIRST_ORDERS_SQL),
    (qp.dq_orders_per_eval_set, qp.DQ_ORDERS_PER_EVAL_SET_SQL),
    (qp.dq_users_per_eval_set, qp.DQ_USERS_PER_EVAL_SET_SQL),
    (qp.eval_set_value_counts, qp.EVAL_SET_VALUE_COUNTS_SQL),
    (qp.dq_prior_coverage, qp.DQ_PRIOR_COVERAGE_SQL),
    (qp.dq_train_coverage, qp.DQ_TRAIN_COVERAGE_SQL),
    (qp.dq_prior_train_overlap, qp.DQ_PRIOR_TRAIN_OVERLAP_SQL),
    (qp.dq_user_overlap, qp.DQ_USER_OVERLAP_SQL),
    (qp.dq_train_orders_per_user, qp.DQ_TRAIN_ORDERS_PER_USER_SQL),
    (qp.dq_prior_before_train, qp.DQ_PRIOR_BEFORE_TRAIN_SQL),
    (qp.dq_repeated_rows, qp.DQ_REPEATED_ROWS_SQL),
    (qp.dq_unknown_products, qp.DQ_UNKNOWN_PRODUCTS_SQL),
    (qp.table_row_counts, qp.TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


ORDER_COLS = "order_id long, user_id long, eval_set string, order_number int, " \
    "order_dow int, order_hour_of_day int, days_since_prior_order double"
LINE_COLS = "order_id long, product_id long, add_to_cart_order int, reordered int"

# A hand-made shop: three users, one with a held-out test order.
ORDERS = [(12, 1, "prior", 1, 0, 8, None), (11, 1, "prior", 2, 3, 8, 10.0),
          (14, 1, "prior", 3, 4, 9, 1.0), (13, 1, "train", 4, 3, 9, 30.0),
          (21, 2, "prior", 1, 6, 23, None), (22, 2, "train", 2, 6, 23, 0.0),
          (31, 3, "prior", 1, 0, 8, None), (32, 3, "prior", 2, 0, 14, 7.0),
          (33, 3, "test", 3, 5, 14, 5.0)]
PRIOR = [(11, 101, 1, 1), (11, 103, 2, 0), (12, 102, 1, 0), (12, 101, 2, 0),
         (14, 101, 1, 1), (21, 104, 1, 0), (31, 101, 1, 0), (32, 101, 1, 1), (32, 102, 2, 0)]
TRAIN = [(13, 101, 1, 1), (13, 104, 2, 0), (22, 102, 1, 0)]


def _frames(spark, orders=ORDERS, prior=PRIOR, train=TRAIN):
    return (spark.createDataFrame(orders, ORDER_COLS), spark.createDataFrame(prior, LINE_COLS),
            spark.createDataFrame(train, LINE_COLS))


def test_clean_shop_passes_every_check(spark):
    o, p, t = _frames(spark)
    for df in [q.dq_first_orders(o), q.dq_line_coverage(p, o), q.dq_line_coverage(t, o),
               q.dq_prior_train_overlap(p, t), q.dq_user_overlap(o),
               q.dq_train_orders_per_user(o), q.dq_prior_before_train(o)]:
        assert df.first().passed


def test_each_defect_fails_its_check(spark):
    gap = [r if r[0] != 11 else r[:6] + (None,) for r in ORDERS]
    o, p, t = _frames(spark, orders=gap)
    row = q.dq_first_orders(o).first()
    assert (row.null_gaps, row.users, row.passed) == (4, 3, False)

    o, p, t = _frames(spark, prior=PRIOR + [(99, 101, 1, 0)])
    row = q.dq_line_coverage(p, o).first()
    assert (row.line_orders, row.found, row.passed) == (7, 6, False)

    o, p, t = _frames(spark, train=TRAIN + [(11, 101, 1, 1)])
    row = q.dq_prior_train_overlap(p, t).first()
    assert (row.row_pairs, row.shared_orders, row.passed) == (2, 1, False)

    o, p, t = _frames(spark, orders=ORDERS + [(51, 5, "train", 1, 0, 0, None)])
    row = q.dq_user_overlap(o).first()
    assert (row.train_users, row.both_users, row.passed) == (3, 2, False)

    o, p, t = _frames(spark, orders=ORDERS + [(15, 1, "train", 5, 4, 9, 1.0)])
    row = q.dq_train_orders_per_user(o).first()
    assert (row.max_train_orders, row.users_over_one, row.passed) == (2, 1, False)

    late = [r if r[0] != 13 else (13, 1, "train", 3, 3, 9, 30.0) for r in ORDERS]
    o, p, t = _frames(spark, orders=late)
    row = q.dq_prior_before_train(o).first()
    assert (row.users, row.passed) == (1, False)


def test_no_train_orders_reports_nulls_and_passes(spark):
    o, _, _ = _frames(spark, orders=[r for r in ORDERS if r[2] != "train"])
    row = q.dq_train_orders_per_user(o).first()
    assert (row.users, row.min_train_orders, row.max_train_orders, row.passed) == (
        0, None, None, True)


def test_report_writes_nine_checks(spark, odd_dir):
    rep = qp.data_quality_report(spark, odd_dir)
    rows = {r.check_name: r.passed for r in rep.collect()}
    assert len(rows) == 9
    # The odd tables carry non-canonical eval_set spellings.
    assert rows["dq_orders_per_eval_set"] is False
    assert rep.where(F.col("detail").isNull()).count() == 0
