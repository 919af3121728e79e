"""Feature runs that follow the catalogue equal full rebuilds."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basketlab.plans import catalogue_refresh as cr
from basketlab.sources.tables import read_product_versions
from tests.oracle import assert_same_rows


def test_refreshed_table_equals_a_rebuild(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same_rows(cr.refresh_catalogue_features(spark, folder), cr.REFRESH_CATALOGUE_FEATURES_SQL, folder) > 0


@pytest.mark.parametrize("days", [0, 200])
def test_what_counts_as_refreshed(spark, small_dir, days):
    last = read_product_versions(spark, small_dir).agg(F.max("loaded_at")).first()[0]
    found = cr.refresh_catalogue_features(spark, small_dir, last - timedelta(days=days))
    moved = found.where("refreshed").count()
    assert moved == 0 if not days else 0 < moved < found.count()


def test_latest_version_counts(spark):
    rows = [(1, "a", 1, 1, datetime(2026, 1, d)) for d in (1, 2)] + [(1, "b", 2, 2, datetime(2026, 1, 3)), (2, "c", 3, 3, datetime(2026, 1, 4))]
    versions = spark.createDataFrame(rows, "product_id long, product_name string, aisle_id long, department_id long, loaded_at timestamp")
    at = lambda day: {tuple(r) for r in cr.catalogue_at(versions, F.lit(datetime(2026, 1, day))).collect()}
    assert at(2) == {(1, "a", 1, 1)} and at(3) == {(1, "b", 2, 2)}
    assert {tuple(r) for r in cr.catalogue_at(versions).collect()} == {(1, "b", 2, 2), (2, "c", 3, 3)}
