"""Ingestion, late lines and the approximate reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from basketlab.functions.columns import weekday_name
from basketlab.plans import approximate as ap
from basketlab.plans import exploration as ex
from basketlab.plans import features as fp
from basketlab.plans import ingest
from basketlab.plans import quality as qp
from basketlab.sources.schemas import SCHEMAS
from basketlab.sources.tables import BasketTables
from tests.oracle import assert_same_rows


def test_late_line_report_matches_sql(spark, odd_dir):
    assert assert_same_rows(qp.late_line_report(spark, odd_dir), qp.LATE_LINE_REPORT_SQL,
                            odd_dir) > 0


def test_ingest_counts_and_rerun(spark, odd_dir, tmp_path):
    t = BasketTables.load(spark, odd_dir)
    out = str(tmp_path / "ingest")
    first = {r.table_name: r for r in ingest.ingest_tables(spark, t, out).collect()}
    assert set(first) == {"aisles", "departments", "products", "basket_orders",
                          "order_products_prior", "order_products_train"}
    for r in first.values():
        assert r.rows_written == r.rows_read - r.repeats_dropped - r.rows_quarantined
    orders = first["basket_orders"]
    assert orders.repeats_dropped == t.orders.count() - t.orders.distinct().count()
    # The odd orders include an empty eval_set, which must be quarantined.
    assert orders.rows_quarantined >= 1
    again = {r.table_name: r for r in ingest.ingest_tables(spark, t, out).collect()}
    assert again == first


def test_each_rule_quarantines_its_rows(spark, tmp_path):
    # Rows made up for the test; every bad row breaks one rule.
    now = datetime(2026, 3, 1)
    good, line = (1, 1, " Prior", 1, 0, 9, None, now), (1, 1, 1, 0, now)
    bad_orders = {
        "user_id is null": (2, None, "prior", 1, 0, 9, 1.0, now),
        "eval_set not prior, train or test": (3, 1, "other", 1, 0, 9, 1.0, now),
        "order_number < 1": (4, 1, "prior", 0, 0, 9, 1.0, now),
        "order_dow outside 0..6": (5, 1, "prior", 1, 7, 9, 1.0, now),
        "order_hour_of_day outside 0..23": (6, 1, "prior", 1, 0, 24, 1.0, now),
        "days_since_prior_order outside 0..30": (7, 1, "prior", 1, 0, 9, 31.0, now),
    }
    bad_lines = {
        "reordered is null": (1, 1, 1, None, now),
        "unknown order_id": (7, 1, 1, 0, now),
        "unknown product_id": (1, 4, 1, 0, now),
        "add_to_cart_order < 1": (1, 1, 0, 0, now),
        "reordered not 0 or 1": (1, 1, 1, 2, now),
    }
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    products = [(1, "tea", 1, 1), (2, "rice", 9, 1), (3, "oats", 1, 9)]
    of_bad_product = (1, 2, 2, 0, now)  # rice breaks a rule of its own, but is known
    t = BasketTables(
        make("aisles", [(1, "a")]), make("departments", [(1, "d")]), make("products", products),
        make("basket_orders", [good, good, *bad_orders.values()]),
        make("order_products_prior", [line, of_bad_product, *bad_lines.values()]), make("order_products_train", []))
    out = str(tmp_path / "rules")
    ingest.ingest_tables(spark, t, out)
    attempt = ingest.committed_attempt(spark, f"{out}/{ingest.input_fingerprint(t)[0]}")
    broken = lambda name: sorted(r.failed_rule for r in ingest.quarantined_rows(spark, attempt, name).collect())
    assert broken("basket_orders") == sorted(bad_orders)
    assert broken("order_products_prior") == sorted(bad_lines)
    assert broken("products") == ["unknown aisle_id", "unknown department_id"]
    assert [r.eval_set for r in ingest.clean_table(spark, attempt, "basket_orders").collect()] == ["prior"]
    assert ingest.clean_table(spark, attempt, "order_products_prior").count() == 2
    assert ingest.clean_table(spark, attempt, "order_products_train").count() == 0


def test_ingest_canonicalises_eval_set(spark, odd_dir, tmp_path):
    t = BasketTables.load(spark, odd_dir)
    checked = ingest.validate_tables(t)["basket_orders"]
    values = {r.eval_set for r in checked.where(F.col("failed_rule").isNull())
              .select("eval_set").distinct().collect()}
    assert values <= {"prior", "train", "test"}


def test_approx_reach_within_error(spark, mid_dir):
    exact = fp.product_features(spark, mid_dir)
    approx = ap.approx_product_reach(spark, mid_dir)
    both = exact.join(approx, "product_id", "full")
    assert both.where(F.col("approx_users").isNull() | F.col("product__total_users").isNull()
                      ).count() == 0
    def rel(a, b):
        return F.abs(F.col(a) - F.col(b)) / F.col(b)

    n = both.count()
    good_users = both.where(rel("approx_users", "product__total_users") <= 0.05).count()
    good_orders = both.where(rel("approx_orders", "product__total_orders") <= 0.05).count()
    assert good_users >= 0.95 * n and good_orders >= 0.95 * n


def test_approx_top_products_within_error(spark, mid_dir):
    lines = BasketTables.load(spark, mid_dir).prior
    exact = lines.distinct().groupBy("product_id").count()
    total = lines.distinct().count()
    top = sorted(ap.approx_top_products(spark, mid_dir).join(exact, "product_id").collect(),
                 key=lambda r: -r.approx_count)
    assert len(top) == 10
    assert all(abs(r.approx_count - r["count"]) <= 0.01 * total for r in top)
    assert top[0].product_id == exact.orderBy(F.desc("count")).first().product_id


def test_sampled_rate_close_to_exact(spark, mid_dir):
    exact = ex.reorder_rate_by_day_hour(spark, mid_dir)
    sampled = ap.sampled_reorder_rate_by_day_hour(spark, mid_dir, fraction=0.5)
    extra = sampled.join(exact, ["day", "order_hour_of_day"], "left_anti").count()
    assert extra == 0
    # The error bound is stated for well-populated cells only.
    sizes = (ex.prior_order_details(spark, mid_dir).groupBy("order_dow", "order_hour_of_day")
             .count().where(F.col("count") >= 1000)
             .select(weekday_name("order_dow").alias("day"), "order_hour_of_day"))
    joined = (sampled.withColumnRenamed("reorder_rate", "s")
              .join(exact, ["day", "order_hour_of_day"]).join(sizes, ["day", "order_hour_of_day"]))
    assert joined.count() > 0
    assert joined.where(F.abs(F.col("s") - F.col("reorder_rate")) > 0.15).count() == 0


def test_sampled_rate_keeps_its_bound_for_every_seed(spark):
    # Made-up orders of 1 to 19 lines whose reorder rates differ widely: about 22,000 lines in each of two cells.
    orders = spark.range(4400).select(
        F.col("id").alias("order_id"), F.col("id").alias("user_id"), F.lit("prior").alias("eval_set"), F.lit(2).alias("order_number"),
        (F.col("id") % 2).cast("int").alias("order_dow"), F.lit(9).alias("order_hour_of_day"), F.lit(7.0).alias("days_since_prior_order"))
    rate = F.pmod(F.xxhash64("order_id"), F.lit(101)) / 100
    lines = (orders.select("order_id", F.explode(F.sequence(F.lit(1), 1 + (F.col("order_id") * 7 % 19).cast("int"))).alias("add_to_cart_order"))
             .withColumn("product_id", F.col("add_to_cart_order").cast("long"))
             .withColumn("reordered", (F.pmod(F.xxhash64("order_id", "product_id"), F.lit(100)) / 100 < rate).cast("int")).cache())
    details = lines.join(orders, "order_id").groupBy("order_dow").agg(F.avg("reordered").alias("rate"), F.count("*").alias("n")).collect()
    exact = {["Sunday", "Monday"][r["order_dow"]]: r["rate"] for r in details}
    assert all(r["n"] >= 20_000 for r in details)
    plain_misses = 0
    for seed in range(12):
        found = {r["day"]: r["reorder_rate"] for r in ap.sampled_rate(lines, orders, seed=seed).collect()}
        assert found.keys() == exact.keys() and all(abs(found[d] - exact[d]) <= 0.02 for d in exact), seed
        plain = {r["day"]: r["reorder_rate"] for r in ap.sampled_rate(lines, orders, seed=seed, min_lines=10**9).collect()}
        plain_misses += sum(abs(plain[d] - exact[d]) > 0.02 for d in exact)
    assert plain_misses > 0  # so the bound isn't met by chance
