"""Joining orders to their items without letting one hot order sink a task.

One order (a bulk order) may own a large share of all item rows, and one
order may be exported many times over.

* ``order_revenue`` aggregates items per order *before* the join. The partial
  (map-side) aggregation reduces a hot order to one row per input split, so
  neither the shuffle nor the join sees the hot key's rows. Repeated order
  rows are likewise collapsed to one keyed row with a ``copies`` count.
* ``orders_with_items`` must return every pair. It is one shuffle join whose
  inputs come straight from their shuffles, the form in which adaptive
  execution splits the partition of a hot order between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import cents, sum_cents


def item_amounts_per_order(items: DataFrame) -> DataFrame:
    """One row per order id named by items: ``items_cents``, the exact sum of
    the item amounts in whole cents (null when every amount is null).

    ``order_item_subtotal`` may be the stored float or the canonical decimal;
    either way each amount is rounded half up to cents before summing.
    """
    subtotal = items.schema["order_item_subtotal"].dataType
    return items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        sum_cents(cents("order_item_subtotal", subtotal)).alias("items_cents")
    )


def order_revenue(
    orders: DataFrame, items: DataFrame, attributes: tuple[str, ...] = ("order_date", "order_status")
) -> DataFrame:
    """Revenue per order, the shared input of every revenue report.

    One row per distinct (order_id, *attributes) of ``orders`` that has at
    least one item. ``amount_cents`` is the sum over all its (order row,
    item row) pairs: the item sum times the number of copies of the order
    row. Orders without items and items without orders drop out, as in an
    inner join; null keys never match. The result is hash partitioned by
    ``order_id``, so per-order regrouping needs no shuffle.
    """
    order_keys = orders.groupBy("order_id", *attributes).agg(F.count(F.lit(1)).alias("copies"))
    joined = order_keys.join(item_amounts_per_order(items), "order_id")
    return joined.select(
        "order_id",
        *attributes,
        (F.col("items_cents") * F.col("copies")).cast("decimal(38,0)").alias("amount_cents"),
    )


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every (order row, item row) pair with ``order_id = order_item_order_id``.

    Repeated rows are kept, so a repeated order or item row yields its pairs
    again. Columns: order_id, order_date, order_customer_id, order_status,
    order_item_id, order_item_product_id, order_item_quantity,
    order_item_subtotal, order_item_product_price.
    """
    return orders.join(items, F.col("order_id") == F.col("order_item_order_id")).select(
        "order_id",
        "order_date",
        "order_customer_id",
        "order_status",
        "order_item_id",
        "order_item_product_id",
        "order_item_quantity",
        "order_item_subtotal",
        "order_item_product_price",
    )
