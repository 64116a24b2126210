"""Typed exports: the order book, the order items and the product catalogue.

Each loader maps a typed export to its canonical schema:

* orders: ``order_id bigint, order_date timestamp_ntz, order_customer_id bigint,
  order_status string`` -- ``order_date`` is the UTC wall-clock time of the
  stored epoch milliseconds;
* order items: ids and quantity unchanged, money as ``decimal(18,2)``;
* products: ``product_price`` as ``decimal(18,2)``, text as stored.

Loaders only project and cast, so Catalyst keeps pruning columns and pushing
filters down to the Parquet scan through them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions import epoch_millis_to_utc, money

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]
ITEM_COLUMNS = [
    "order_item_id",
    "order_item_order_id",
    "order_item_product_id",
    "order_item_quantity",
    "order_item_subtotal",
    "order_item_product_price",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_category_id",
    "product_name",
    "product_description",
    "product_price",
    "product_image",
]


# The stored layout of each export. Reading with the declared layout skips
# schema discovery (a footer-reading job per table) and fails fast if an
# export changes shape.
STORED_SCHEMAS = {
    "shop_orders": "order_id bigint, order_date bigint, order_customer_id bigint, order_status string",
    "order_items": (
        "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
        "order_item_quantity int, order_item_subtotal float, order_item_product_price float"
    ),
    "products": (
        "product_id bigint, product_category_id int, product_name string, product_description string, "
        "product_price float, product_image string"
    ),
    "order_feed": (
        "order_id bigint, order_date bigint, order_customer_id bigint, order_status string, exported_at bigint"
    ),
    "item_feed": (
        "order_item_id bigint, order_item_order_id bigint, order_item_quantity int, order_item_subtotal float, "
        "exported_at bigint"
    ),
    "order_lines": "value string",
    "product_lines": "value string",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet exports."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Export ``name`` from a folder of Parquet exports, read with its declared layout."""
    reader = spark.read.schema(STORED_SCHEMAS[name]) if name in STORED_SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def canonical_orders(raw: DataFrame) -> DataFrame:
    """Typed order export (epoch milliseconds) to the canonical order schema."""
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        epoch_millis_to_utc(F.col("order_date").cast("bigint")).alias("order_date"),
        F.col("order_customer_id").cast("bigint").alias("order_customer_id"),
        F.col("order_status").cast("string").alias("order_status"),
    )


def canonical_items(raw: DataFrame) -> DataFrame:
    """Typed item export to the canonical item schema with exact money."""
    return raw.select(
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("order_item_order_id").cast("bigint").alias("order_item_order_id"),
        F.col("order_item_product_id").cast("bigint").alias("order_item_product_id"),
        F.col("order_item_quantity").cast("int").alias("order_item_quantity"),
        money("order_item_subtotal").alias("order_item_subtotal"),
        money("order_item_product_price").alias("order_item_product_price"),
    )


def canonical_products(raw: DataFrame) -> DataFrame:
    """Typed catalogue export to the canonical product schema with exact prices."""
    return raw.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("product_category_id").cast("int").alias("product_category_id"),
        F.col("product_name").cast("string").alias("product_name"),
        F.col("product_description").cast("string").alias("product_description"),
        money("product_price").alias("product_price"),
        F.col("product_image").cast("string").alias("product_image"),
    )


def load_shop_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed order export (Parquet file or folder) into the canonical schema."""
    return canonical_orders(spark.read.parquet(path))


def load_order_items(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed order item export into the canonical schema."""
    return canonical_items(spark.read.parquet(path))


def load_products(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed product catalogue export into the canonical schema."""
    return canonical_products(spark.read.parquet(path))
