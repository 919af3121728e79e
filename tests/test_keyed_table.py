"""Upserts into bucketed tables and mergeable user states, on lines made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from basketlab.operators.features import user_features
from basketlab.operators.lines import order_details
from basketlab.session import new_run_dir
from basketlab.sources.tables import BasketTables
from basketlab.streaming import jobs
from tests.oracle import assert_same_rows
from basketlab.plans.features import USER_FEATURES_SQL

NOON = datetime(2026, 3, 1, 12)


def lines(spark, rows):
    return spark.createDataFrame([(o, p, cart, 0, NOON + timedelta(hours=h)) for o, p, cart, h in rows], jobs.MERGED_LINES)


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root.removeprefix("file:")) for f in names if "_commits" not in d}


def test_batches_rewrite_only_the_buckets_they_change(spark):
    root = new_run_dir(spark, "keyed")
    table = jobs.merged_table(spark, root, buckets=16)
    first = lines(spark, [(o, 1, 1, 0) for o in range(200)])
    assert table.read().count() == 0 and table.upsert(0, first) == list(range(16))
    before = files(root)
    assert table.upsert(0, lines(spark, [(5, 5, 5, 5)])) == []  # a batch that was merged before
    assert table.upsert(1, first.union(first)) == []  # the same rows in another batch
    assert table.upsert(2, lines(spark, [(7, 1, 9, -1)])) == []  # older than the known row
    assert files(root) == before
    assert len(table.upsert(3, lines(spark, [(7, 1, 2, 3), (7, 1, 4, 3), (7, 1, 9, 2)]))) == 1
    found = {(r["order_id"], r["product_id"]): r["add_to_cart_order"] for r in table.read().collect()}
    assert len(found) == 200 and found[7, 1] == 4
    assert {k: v for k, v in files(root).items() if k in before} == before


def test_states_of_parts_add_up_to_the_features_of_all(spark, small_dir):
    t = BasketTables.load(spark, small_dir)
    details = order_details(t.prior, t.orders)
    parts = [jobs.line_states(details.where(f"(order_id + product_id) % 3 = {k}")) for k in range(3)]
    found = jobs.state_features(jobs.add_states(parts[0].union(parts[1]).union(parts[2])))
    assert found.columns == user_features(details).columns
    assert assert_same_rows(found, USER_FEATURES_SQL, small_dir) > 0


def test_a_batch_writes_one_file_for_each_bucket(spark):
    root = new_run_dir(spark, "keyed")
    table = jobs.merged_table(spark, root, buckets=16)
    for batch in range(2):
        table.upsert(batch, lines(spark, [(o, p, batch, batch) for o in range(200) for p in range(3)]).repartition(7))
    written = [f for f in files(root) if f.endswith(".parquet")]
    assert len(written) == 2 * 16
    assert table.read().count() == 600


def test_a_batch_is_reduced_in_one_pass(spark):
    table, passes = jobs.merged_table(spark, new_run_dir(spark, "keyed"), buckets=4), []
    reduce = table.reduce
    table.reduce = lambda rows: passes.append(1) or reduce(rows)
    table.upsert(0, lines(spark, [(1, 1, 1, 0), (1, 1, 2, 0)]))
    assert len(passes) == 1 and table.read().count() == 1
