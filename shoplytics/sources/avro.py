"""Avro exports of orders and order items.

The Avro data source ships with Spark; it is addressed by its class name,
which works whether or not the short name 'avro' is registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.sources.tables import canonical_items, canonical_orders

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO).load(path)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.format(AVRO).mode(mode).save(path)


def read_orders_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro order export (``order_date`` in epoch milliseconds) in the canonical schema."""
    return canonical_orders(read_avro(spark, path))


def read_items_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro order item export in the canonical schema, money as exact decimals."""
    return canonical_items(read_avro(spark, path))
