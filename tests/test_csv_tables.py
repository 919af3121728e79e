"""CSV copies of the tables hold every value unchanged."""

from datetime import datetime

from basketlab.plans.csv_tables import LOAD_CSV_TABLES_SQL, column_profile, export_csv_tables, load_csv_tables
from basketlab.plans.exploration import REORDER_RATE_BY_DAY_HOUR_SQL
from basketlab.operators.explore import reorder_rate_by_day_hour
from basketlab.operators.lines import order_details
from basketlab.session import new_run_dir
from basketlab.sources.schemas import ORDERS, PRODUCTS
from basketlab.sources.tables import BasketTables, read_csv_table, write_csv_table
from tests.oracle import assert_same_rows

#: Names that CSV readers like to change, made up for the test.
NAMES = ["", " ", None, "NA", "null", "NULL", '"', '""', 'say "hi"', "a,b", "\\", "back\\slash\\", '\\"', "two\nlines", "\n", "wind\r\nows", "old\rmac",
         "  outer  ", "\ttab\t", "crème brûlée", "\U0001f34c", "#5", "'", "x" * 5000, '",', "1.0", "a\n\n\"b\"\n"]


def test_every_text_comes_back(spark):
    folder = new_run_dir(spark, "names")
    rows = [(i, name, 1, None) for i, name in enumerate(NAMES)] * 2
    write_csv_table(spark.createDataFrame(rows, PRODUCTS).repartition(3), folder, "products")
    found = [tuple(r) for r in read_csv_table(spark, folder, "products").collect()]
    assert sorted(found, key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])


def test_times_keep_microseconds_and_missing_numbers(spark):
    folder = new_run_dir(spark, "orders")
    rows = [(1, 2, " Prior", 1, 0, 5, None, datetime(2026, 3, 29, 1, 30, 0, 123456)), (2, 2, "", 2, 0, 5, 7.0, None)]
    write_csv_table(spark.createDataFrame(rows, ORDERS), folder, "basket_orders")
    assert [tuple(r) for r in read_csv_table(spark, folder, "basket_orders").orderBy("order_id").collect()] == rows


def test_loaded_tables_have_the_profile_of_the_originals(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same_rows(load_csv_tables(spark, folder), LOAD_CSV_TABLES_SQL, folder) == 26


def test_jobs_give_the_same_rows_on_loaded_tables(spark, small_dir):
    folder = new_run_dir(spark, "copies")
    original = BasketTables.load(spark, small_dir)
    export_csv_tables(original, folder)
    loaded = BasketTables.load(spark, folder, "csv")
    for name, df in original.by_name().items():
        copy = loaded.by_name()[name]
        assert copy.schema == df.schema
        assert copy.exceptAll(df).count() == df.exceptAll(copy).count() == 0
    assert_same_rows(reorder_rate_by_day_hour(order_details(loaded.prior, loaded.orders)), REORDER_RATE_BY_DAY_HOUR_SQL, small_dir)


def test_public_files_lack_arrival_times(spark):
    folder = new_run_dir(spark, "public")
    orders = spark.createDataFrame([(1, 2, "prior", 1, 0, 5, 7.0, datetime(2026, 1, 1))], ORDERS).drop("loaded_at")
    write_csv_table(orders, folder, "basket_orders")
    assert read_csv_table(spark, folder, "basket_orders").first()["loaded_at"] is None


def test_profile_of_an_empty_table(spark):
    found = [tuple(r)[1:] for r in column_profile(spark.createDataFrame([], PRODUCTS), "products").collect()]
    assert sorted(found) == [("aisle_id", 0, 0, 0, None), ("department_id", 0, 0, 0, None), ("product_id", 0, 0, 0, None), ("product_name", 0, 0, 0, 0)]
