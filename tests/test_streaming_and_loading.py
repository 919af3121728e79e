"""Streams with rows out of order, an interrupted commit, boosted stumps on rare
indicators, changed tables and CSV input. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from basketlab.operators.adaboost import fit_adaboost
from basketlab.session import new_run_dir
from basketlab.sources.schemas import LINES, ORDERS
from basketlab.sources.tables import BasketTables, contents_id
from basketlab.streaming import jobs
from basketlab.streaming.batch_log import BatchLog

NOON = datetime(2026, 3, 1, 12)


def order(spark, order_id, user_id, days):
    row = {"order_id": order_id, "user_id": user_id, "eval_set": "prior", "order_number": 1, "order_dow": 1,
           "order_hour_of_day": 9, "days_since_prior_order": None, "loaded_at": NOON + timedelta(days=days)}
    return spark.createDataFrame([tuple(row[f.name] for f in ORDERS)], ORDERS)


def line(spark, order_id, days):
    row = {"order_id": order_id, "product_id": 7, "add_to_cart_order": 1, "reordered": 0,
           "loaded_at": NOON + timedelta(days=days)}
    return spark.createDataFrame([tuple(row[f.name] for f in LINES)], LINES)


def test_lines_wait_for_their_order_and_come_late(spark):
    root = new_run_dir(spark, "stream_test")
    run = lambda: jobs.user_features_stream(spark, f"{root}/orders", f"{root}/lines", f"{root}/out")
    order(spark, 1, 1, 0).write.parquet(f"{root}/orders/a")
    line(spark, 2, 8).write.parquet(f"{root}/lines/a")
    run()
    order(spark, 2, 2, 10).write.parquet(f"{root}/orders/b")  # two days after its line
    line(spark, 1, 40).write.parquet(f"{root}/lines/b")  # forty days after its order
    order(spark, 3, 3, -20).write.parquet(f"{root}/orders/c")  # lands after later ones
    line(spark, 3, -20).write.parquet(f"{root}/lines/c")
    run()
    found = jobs.streamed_user_features(spark, f"{root}/out")
    assert {r.user_id for r in found.collect()} == {1, 2, 3}


def test_small_files_share_a_batch(spark):
    root = new_run_dir(spark, "stream_test")
    for k in range(5):
        order(spark, k, k, k).write.parquet(f"{root}/orders/{k}")
    jobs.ingest_orders_stream(spark, f"{root}/orders", f"{root}/out")
    assert jobs.ingested_orders(spark, f"{root}/out").count() == 5
    assert len(BatchLog(spark, f"{root}/out/log").committed()) == 1


def test_batch_log_resumes_after_a_crash_in_the_commit(spark):
    log = BatchLog(spark, new_run_dir(spark, "log_test"))
    assert log.committed() == {}
    spark.createDataFrame([], "value string").write.text(f"{log.root}/_commits/batch=0")  # a commit without its mark
    assert log.write(0, {"rows": spark.range(3)}) and not log.write(0, {"rows": spark.range(9)})
    assert log.read("rows", spark.range(1).schema).count() == 3


def test_a_rare_indicator_can_decide(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 100 == 0).cast("int").alias("rare"), F.rand(1).alias("noise"),
        (F.col("id") % 100 == 0).cast("int").alias("label"))
    assert fit_adaboost(rows, ["noise", "rare"], 5).feature_importances() == [0.0, 1.0]


def test_changed_tables_have_another_id(spark, small_dir):
    folder = new_run_dir(spark, "changed")
    for name in ("products", "basket_orders", "order_products_prior", "order_products_train"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = contents_id(spark, folder)
    assert before == contents_id(spark, folder)
    order(spark, 10**9, 10**9, 0).write.mode("append").parquet(f"{folder}/basket_orders.parquet")
    assert contents_id(spark, folder) != before


def test_csv_tables_equal_parquet(spark, small_dir):
    folder = new_run_dir(spark, "csv")
    tables = BasketTables.load(spark, small_dir)
    for name, table in tables.by_name().items():
        (table.write.option("header", True).option("escape", '"').option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}.csv"))
    for name, table in BasketTables.load(spark, folder, "csv").by_name().items():
        same = tables.by_name()[name]
        assert table.exceptAll(same).count() == same.exceptAll(table).count() == 0


def test_counts_of_batches_add_up_and_only_repeats_need_state(spark, tmp_path):
    lines = [(1, 7, 1, 0, NOON), (1, 8, 2, 1, NOON), (2, 7, 1, 1, NOON)]
    orders = spark.createDataFrame([(1, 5, "prior", 1, 3, 9, None, NOON), (2, 5, "prior", 2, 3, 9, 4.0, NOON)], ORDERS)
    products = spark.createDataFrame([(7, "tea"), (8, "jam")], "product_id long, product_name string")
    for start in (0, 1):  # the second delivery repeats a line of the first
        spark.createDataFrame(lines[start:start + 2], LINES).write.parquet(f"{tmp_path}/landing/{start}")
        jobs.top_products_stream(spark, f"{tmp_path}/landing", products, f"{tmp_path}/top")
        jobs.reorder_rate_stream(spark, f"{tmp_path}/landing", orders, f"{tmp_path}/rate")
    top = jobs.streamed_top_products(spark, f"{tmp_path}/top").collect()
    assert {r["product_name"]: r["line_count"] for r in top} == {"tea": 2, "jam": 1}
    assert [r["reorder_rate"] for r in jobs.streamed_reorder_rate(spark, f"{tmp_path}/rate").collect()] == [2 / 3]
    for stream in ("top", "rate"):
        assert os.listdir(f"{tmp_path}/{stream}/checkpoint/state") == ["0"]


def test_orders_and_lines_that_come_again_later_count_once(spark):
    root = new_run_dir(spark, "stream_test")
    for k in range(2):  # the second run brings the same order and line with a later arrival time
        order(spark, 1, 1, k).write.parquet(f"{root}/orders/{k}")
        line(spark, 1, k).write.parquet(f"{root}/lines/{k}")
        jobs.user_features_stream(spark, f"{root}/orders", f"{root}/lines", f"{root}/out")
    found = jobs.streamed_user_features(spark, f"{root}/out").first()
    assert (found["user__order_count"], found["user__product_count"]) == (1, 1)
