"""Exploration jobs against their reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from basketlab.plans import exploration as ex
from tests.oracle import assert_same_rows

CASES = [
    (ex.prior_order_details, ex.PRIOR_ORDER_DETAILS_SQL),
    (ex.line_product_details, ex.LINE_PRODUCT_DETAILS_SQL),
    (ex.product_catalogue, ex.PRODUCT_CATALOGUE_SQL),
    (ex.weekday_names, ex.WEEKDAY_NAMES_SQL),
    (ex.lines_by_weekday, ex.LINES_BY_WEEKDAY_SQL),
    (ex.orders_by_hour, ex.ORDERS_BY_HOUR_SQL),
    (ex.reorder_rate_by_day_hour, ex.REORDER_RATE_BY_DAY_HOUR_SQL),
    (ex.reorder_rate_matrix, ex.REORDER_RATE_MATRIX_SQL),
    (ex.top_products, ex.TOP_PRODUCTS_SQL),
    (ex.top_aisles, ex.TOP_AISLES_SQL),
    (ex.top_departments, ex.TOP_DEPARTMENTS_SQL),
    (ex.reorder_rate_by_department, ex.REORDER_RATE_BY_DEPARTMENT_SQL),
    (ex.reorder_rate_by_aisle, ex.REORDER_RATE_BY_AISLE_SQL),
    (ex.value_counts, ex.VALUE_COUNTS_SQL),
    (ex.table_preview, ex.TABLE_PREVIEW_SQL),
    (ex.user_cohort, ex.USER_COHORT_SQL),
    (ex.orders_of_eval_set, ex.ORDERS_OF_EVAL_SET_SQL),
    (ex.orders_missing_gap, ex.ORDERS_MISSING_GAP_SQL),
    (ex.user_order_range, ex.USER_ORDER_RANGE_SQL),
    (ex.users_of_eval_set, ex.USERS_OF_EVAL_SET_SQL),
    (ex.users_in_prior_and_train, ex.USERS_IN_PRIOR_AND_TRAIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_lines_by_weekday_sums_to_details(spark, small_dir):
    days = ex.lines_by_weekday(spark, small_dir)
    assert [r.day for r in days.orderBy("position").collect()] == [
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    total = sum(r.line_count for r in days.collect())
    assert total == ex.prior_order_details(spark, small_dir).count()


def test_matrix_has_every_hour_column(spark, small_dir):
    m = ex.reorder_rate_matrix(spark, small_dir)
    assert m.columns == ["day", "position"] + [f"hour_{h}" for h in range(24)]


def test_value_counts_ranks_keys_too(spark, small_dir):
    sql = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INT) AS rank,
                    user_id AS value, count(*) AS count
             FROM (SELECT DISTINCT * FROM basket_orders) GROUP BY user_id"""
    assert assert_same_rows(ex.value_counts(spark, small_dir, "user_id"), sql, small_dir) > 50


def test_exploration_report_sections(spark, small_dir):
    rep = ex.basket_exploration_report(spark, small_dir)
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert sections == {"lines_by_weekday", "orders_by_hour", "reorder_rate_by_day_hour",
                        "top_products", "top_aisles", "top_departments"}
