"""Catalogue history, companion products, restocking and refresh reports, against SQL and small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from basketlab.operators.substitutes import product_switches
from basketlab.plans import baskets, catalogue, refresh_reports
from basketlab.sources.schemas import PRODUCT_VERSIONS
from tests.oracle import assert_same_rows

JOBS = [
    (catalogue.catalogue_history, catalogue.CATALOGUE_HISTORY_SQL),
    (catalogue.department_lines_as_sold, catalogue.DEPARTMENT_LINES_AS_SOLD_SQL),
    (baskets.frequently_bought_together, baskets.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    (baskets.products_due_for_reorder, baskets.PRODUCTS_DUE_FOR_REORDER_SQL),
    (baskets.product_substitutes, baskets.PRODUCT_SUBSTITUTES_SQL),
    (refresh_reports.refresh_changed_users, refresh_reports.REFRESH_CHANGED_USERS_SQL),
    (refresh_reports.model_drift_report, refresh_reports.MODEL_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    assert assert_same_rows(job(spark, small_dir), sql, small_dir) > 0
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_a_reversed_change_gives_three_periods(spark):
    days = [datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    rows = [(1, name, 1, 1, day) for name, day in zip(["tea", "tea", "Tea", "tea"], days)]
    found = catalogue.catalogue_periods(spark.createDataFrame(rows[::-1] + rows[:2], PRODUCT_VERSIONS))
    periods = [(r.valid_from, r.valid_to, r.product_name) for r in found.orderBy("valid_from").collect()]
    assert periods[:2] == [(days[0], days[2], "tea"), (days[2], days[3], "Tea")]
    assert found.where("valid_to is null").first().valid_from == days[3] and len(periods) == 3


def test_added_products_take_the_place_of_those_left_out(spark):
    orders = {1: [10, 11], 2: [10, 12], 3: [12], 4: [11, 13]}
    rows = [(7, 1, n, 100 - n, product) for n, products in orders.items() for product in products]
    rows += [(8, 1, 1, 200, 11), (8, 2, 2, 201, 20), (8, 1, 3, 202, 12)]
    lines = spark.createDataFrame(rows, "user_id long, aisle_id long, order_number int, order_id long, product_id long")
    found = {(r["product_id"], r["substitute_id"]): (r["switches"], r["share"]) for r in product_switches(lines).collect()}
    assert found == {(11, 12): (2, 1.0), (12, 11): (1, 1.0), (12, 13): (1, 1.0)}
