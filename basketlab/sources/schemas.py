"""Declared schemas of the six shop tables and of the saved feature table.

Tables are always read with these schemas, never inferred, so a column
that changes type upstream fails at read time instead of mid-job.
"""

from __future__ import annotations

from pyspark.sql import types as T

AISLES = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PRODUCT_VERSIONS = T.StructType([*PRODUCTS.fields, T.StructField("loaded_at", T.TimestampType())])

SCHEMAS: dict[str, T.StructType] = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "basket_orders": ORDERS,
    "order_products_prior": LINES,
    "order_products_train": LINES,
}

#: Key columns of each table (a line is identified by order and product).
TABLE_KEYS: dict[str, list[str]] = {
    "aisles": ["aisle_id"],
    "departments": ["department_id"],
    "products": ["product_id"],
    "basket_orders": ["order_id"],
    "order_products_prior": ["order_id", "product_id"],
    "order_products_train": ["order_id", "product_id"],
}

ORDER_COLUMNS = [f.name for f in ORDERS.fields if f.name != "loaded_at"]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]

#: The labelled feature table, in its saved column order.
FEATURE_TABLE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
    T.StructField("unique_key", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("user_product__total_orders", T.LongType()),
    T.StructField("user_product__add_to_cart_order_mean", T.DoubleType()),
    T.StructField("user_product__reordered_mean", T.DoubleType()),
    T.StructField("product__total_orders", T.LongType()),
    T.StructField("product__add_to_cart_order_mean", T.DoubleType()),
    T.StructField("product__total_users", T.LongType()),
    T.StructField("product__reordered_mean", T.DoubleType()),
    T.StructField("product__days_since_prior_order_mean", T.DoubleType()),
    T.StructField("product__aisle_id", T.LongType()),
    T.StructField("product__department_id", T.LongType()),
    T.StructField("user__order_count", T.LongType()),
    T.StructField("user__product_count", T.LongType()),
    T.StructField("user__days_since_prior_order_mean", T.DoubleType()),
    T.StructField("user__reordered_mean", T.DoubleType()),
    T.StructField("user__most_dow", T.IntegerType()),
    T.StructField("user__most_hod", T.IntegerType()),
])

#: The eighteen raw model features, in model-dataset order.
RAW_FEATURES = [
    "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
    "user_product__total_orders", "user_product__add_to_cart_order_mean",
    "user_product__reordered_mean",
    "product__total_orders", "product__add_to_cart_order_mean",
    "product__total_users", "product__reordered_mean",
    "product__days_since_prior_order_mean",
    "user__order_count", "user__product_count",
    "user__days_since_prior_order_mean", "user__reordered_mean",
    "product__aisle_id", "product__department_id",
]

KEYS = ["user_id", "product_id"]
