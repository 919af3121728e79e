"""Export the shop tables as CSV, load them again and profile what came back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.session import new_run_dir
from basketlab.sources.schemas import SCHEMAS
from basketlab.sources.tables import BasketTables, write_csv_table


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values and, for text, characters.

    All columns are profiled in one pass: values are counted by column first, so
    a frequent value takes one row per task from there on.
    """
    names = df.columns
    value = F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(names)]))
    counted = df.select(value).groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("place").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.sum(F.length("value") * F.col("n")).alias("characters"))
    is_text = [isinstance(f.dataType, T.StringType) for f in df.schema]
    columns = df.sparkSession.createDataFrame(list(zip(range(len(names)), names, is_text)), "place int, column_name string, is_text boolean")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return columns.join(found, "place", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", count("rows"), count("nulls"), count("distinct_values"),
        F.when(F.col("is_text"), F.coalesce("characters", F.lit(0))).alias("characters"))


def profile_tables(tables: BasketTables) -> DataFrame:
    """The column profile of all six tables."""
    return reduce(DataFrame.union, [column_profile(df, name) for name, df in tables.by_name().items()])


def export_csv_tables(tables: BasketTables, folder: str) -> None:
    """Write the six tables as headered CSV below ``folder``, repeated rows included."""
    for name, df in tables.by_name().items():
        write_csv_table(df, folder, name)


def load_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tables as CSV below the shared folder, load them from there and profile every column."""
    folder = new_run_dir(spark, "csv_tables")
    export_csv_tables(BasketTables.load(spark, data_dir), folder)
    return profile_tables(BasketTables.load(spark, folder, "csv"))


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    characters = f"coalesce(sum(length({column})), 0)" if is_text else "NULL"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls, "
            f"count(DISTINCT {column}) AS distinct_values, CAST({characters} AS BIGINT) AS characters FROM {table}")


#: The same profile, taken from the tables themselves.
LOAD_CSV_TABLES_SQL = "\nUNION ALL ".join(
    _profile_sql(name, f.name, isinstance(f.dataType, T.StringType)) for name, schema in SCHEMAS.items() for f in schema)
