"""Checks on what the inner join silently loses and what repeats inflate.

* ``orders_without_items``: orders no item names; they vanish from revenue.
* ``orphan_order_items``: items whose order does not exist; the join drops them.
* ``repeated_key_report``: keys held by more than one row of a typed export.

Repeated rows are collapsed map-side wherever only distinct ones count. Where
all item rows must be kept, they join straight from their shuffle, so adaptive
execution can split a bulk order between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import cents, cents_to_money


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per distinct order with no item. Columns: order_id, order_date, order_status."""
    named = items.select(F.col("order_item_order_id").alias("order_id")).distinct()
    # Distinct before the join: an order exported very often reaches it as one row.
    return orders.select("order_id", "order_date", "order_status").distinct().join(named, "order_id", "left_anti")


def orphan_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows whose order id names no order; repeated rows stay repeated.

    Columns: order_item_id, order_item_order_id, order_item_subtotal.
    """
    named = F.col("order_item_order_id") == F.col("order_id")
    absent = items.join(orders.select("order_id"), named, "left_anti")
    return absent.select("order_item_id", "order_item_order_id", "order_item_subtotal")


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys of ``df`` held by at least two rows: (table_name, key_value, copies)."""
    counts = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), "key_value", "copies"
    )


def repeated_key_report(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated keys of the three typed exports: shop_orders (order_id),
    order_items (order_item_id) and products (product_id)."""
    return (
        repeated_keys(orders, "order_id", "shop_orders")
        .unionByName(repeated_keys(items, "order_item_id", "order_items"))
        .unionByName(repeated_keys(products, "product_id", "products"))
    )


def subtotal_mismatch_items(items: DataFrame) -> DataFrame:
    """Item rows whose subtotal is not quantity times unit price, to the cent.

    Refunds (negative subtotals) and discounts applied to the line show up
    here; rows missing any of the three values cannot be checked and are
    left out. Repeated rows stay repeated. Columns: order_item_id,
    order_item_order_id, order_item_quantity, order_item_subtotal,
    order_item_product_price, expected_subtotal, difference (decimals).
    """
    subtotal_type = items.schema["order_item_subtotal"].dataType
    price_type = items.schema["order_item_product_price"].dataType
    subtotal = cents("order_item_subtotal", subtotal_type)
    expected = cents("order_item_product_price", price_type) * F.col("order_item_quantity")
    checked = items.where(
        F.col("order_item_subtotal").isNotNull()
        & F.col("order_item_product_price").isNotNull()
        & F.col("order_item_quantity").isNotNull()
    ).select(
        "order_item_id",
        "order_item_order_id",
        "order_item_quantity",
        subtotal.alias("_subtotal"),
        cents("order_item_product_price", price_type).alias("_price"),
        expected.alias("_expected"),
    )
    return checked.where(F.col("_subtotal") != F.col("_expected")).select(
        "order_item_id",
        "order_item_order_id",
        "order_item_quantity",
        cents_to_money("_subtotal", 18).alias("order_item_subtotal"),
        cents_to_money("_price", 18).alias("order_item_product_price"),
        cents_to_money("_expected", 18).alias("expected_subtotal"),
        cents_to_money(F.col("_subtotal") - F.col("_expected"), 18).alias("difference"),
    )


def late_orders(orders: DataFrame, block: int = 1000, min_days: float = 20) -> DataFrame:
    """Orders dated at least ``min_days`` days before the orders with nearby
    numbers: the rows a streaming lateness allowance has to absorb.

    Nearby numbers are the same block of ``block`` consecutive order ids.
    Each order is first reduced to one row (repeated copies collapse in the
    partial aggregation), so a block's median date is taken over at most
    ``block`` distinct orders, a bounded group however often one order is
    repeated. Orders without a date are left out. Columns: order_id,
    order_date, order_status, order_block, days_late (days before the
    block's median order time).
    """
    distinct_orders = orders.where(F.col("order_date").isNotNull()).groupBy(
        "order_id", "order_date", "order_status"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = distinct_orders.select(
        "order_id",
        "order_date",
        "order_status",
        F.floor(F.col("order_id") / block).alias("order_block"),
        F.timestamp_diff("MILLISECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col("order_date")).alias("_ms"),
    )
    medians = keyed.groupBy("order_block").agg(F.median("_ms").alias("_median_ms"))
    days_late = (F.col("_median_ms") - F.col("_ms")) / 86_400_000
    return (
        keyed.join(medians, "order_block")
        .select("order_id", "order_date", "order_status", "order_block", days_late.alias("days_late"))
        .where(F.col("days_late") >= min_days)
    )
