"""Jobs over customers' orders in sequence, against SQL and on rows made up for the tests."""

import pytest

from basketlab.operators.lines import order_details
from basketlab.plans import order_history as oh
from basketlab.sources.tables import BasketTables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [(oh.correct_reorder_flags, oh.CORRECT_REORDER_FLAGS_SQL), (oh.order_level_examples, oh.ORDER_LEVEL_EXAMPLES_SQL)])
def test_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    assert assert_same_rows(job(spark, small_dir), sql, small_dir) > 0
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_corrected_lines_have_no_wrong_flags(spark, small_dir):
    t = BasketTables.load(spark, small_dir)
    wrong = oh.wrong_reorder_flags(t.prior, t.train, t.orders).cache()
    prior, train = (oh.corrected_lines(x, wrong.where(f"source = '{s}'")) for s, x in (("prior", t.prior), ("train", t.train)))
    assert prior.count() == t.prior.count() and prior.schema == t.prior.schema
    assert prior.drop("reordered").exceptAll(t.prior.drop("reordered")).count() == 0
    assert oh.wrong_reorder_flags(prior, train, t.orders).count() == 0


def test_later_orders_change_no_example(spark, small_dir):
    t = BasketTables.load(spark, small_dir)
    details = order_details(t.prior, t.orders).cache()
    before = oh.examples_of_orders(details.where("order_number <= 4"))
    assert before.exceptAll(oh.examples_of_orders(details)).count() == 0 < before.count()
