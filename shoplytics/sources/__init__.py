"""Readers for the typed (Parquet, Avro) and text exports."""

from shoplytics.sources.avro import read_items_avro, read_orders_avro, write_avro
from shoplytics.sources.tables import (
    canonical_items,
    canonical_orders,
    canonical_products,
    load_order_items,
    load_products,
    load_shop_orders,
    read_table,
    table_path,
)
from shoplytics.sources.text_lines import (
    checked_order_lines,
    checked_product_lines,
    parse_order_lines,
    parse_product_lines,
    quarantine_order_lines,
    quarantine_product_lines,
    read_lines,
)

__all__ = [
    "canonical_items",
    "canonical_orders",
    "canonical_products",
    "checked_order_lines",
    "checked_product_lines",
    "load_order_items",
    "load_products",
    "load_shop_orders",
    "parse_order_lines",
    "parse_product_lines",
    "quarantine_order_lines",
    "quarantine_product_lines",
    "read_items_avro",
    "read_lines",
    "read_orders_avro",
    "read_table",
    "table_path",
    "write_avro",
]
