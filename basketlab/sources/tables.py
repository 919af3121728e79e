"""Readers and writers for the shop tables.

Tables are Parquet (one file or folder per table) read with declared
schemas; the feature table can also be saved and reloaded as headered CSV.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.sources.schemas import FEATURE_TABLE, PRODUCT_VERSIONS, SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as it arrived: one row each time a product was loaded or changed."""
    return spark.read.schema(PRODUCT_VERSIONS).parquet(f"{data_dir.rstrip('/')}/product_versions.parquet")


def contents_id(spark: SparkSession, data_dir: str) -> int:
    """A number that changes when a file of the shop tables is added, removed or rewritten."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet"
             for name in ("products", "basket_orders", "order_products_prior", "order_products_train")]
    # Only the listing is read, one row per file, as long as the content isn't selected.
    files = None
    for path in paths:
        found = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
        files = found if files is None else files.union(found)
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return int(files.agg(total).first()[0] or 0)


#: What the CSV reader holds for a field without any character, quotes included, before it becomes NULL.
ABSENT = "\0absent"


@dataclass(frozen=True)
class BasketTables:
    """The six input tables as lazily read DataFrames."""

    aisles: DataFrame
    departments: DataFrame
    products: DataFrame
    orders: DataFrame
    prior: DataFrame
    train: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "BasketTables":
        """Load from ``<table>.parquet`` or, with fmt ``csv``, headered ``<table>.csv``.

        CSV columns are matched by name; one that a file lacks is NULL.
        """
        def read(name: str) -> DataFrame:
            if fmt == "csv":
                return read_csv_table(spark, data_dir, name)
            return read_table(spark, data_dir, name)

        return cls(read("aisles"), read("departments"), read("products"),
                   read("basket_orders"), read("order_products_prior"),
                   read("order_products_train"))

    def by_name(self) -> dict[str, DataFrame]:
        return {"aisles": self.aisles, "departments": self.departments,
                "products": self.products, "basket_orders": self.orders,
                "order_products_prior": self.prior,
                "order_products_train": self.train}


def csv_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headered CSV; with no schema the column types are inferred."""
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_csv_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read headered ``<name>.csv`` with the table's declared column types.

    Text comes back as it stands in the file, outer spaces and line breaks
    included; ``""`` is an empty text and nothing at all is NULL. Only a table
    with text columns can hold line breaks, so the files of others can be split.
    """
    schema = SCHEMAS[name]
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema)
    text = (spark.read.option("header", True).option("escape", '"').option("multiLine", has_text)
            .option("lineSep", "\n").option("nullValue", ABSENT).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(f"{data_dir.rstrip('/')}/{name}.csv"))
    return text.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema])


def write_csv_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table so that :func:`read_csv_table` gives back every value unchanged.

    Times are written in UTC with their microseconds.
    """
    df = df.select(*[F.date_format(F.to_utc_timestamp(f.name, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(f.name)
                     if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema])
    (df.write.option("header", True).option("escape", '"').option("lineSep", "\n").option("nullValue", "")
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{data_dir.rstrip('/')}/{name}.csv"))


def csv_sink(df: DataFrame, path: str) -> str:
    """Write ``df`` as headered CSV files (no index column) to a new folder."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    return path


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved feature table with its declared schema."""
    return csv_scan(spark, path, FEATURE_TABLE)
