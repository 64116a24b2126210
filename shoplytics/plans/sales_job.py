"""The sales load: one clean table of sold item lines for all later reports.

Repeated rows of the exports count once. Items get the columns of their order
and the category and name of their product; items without an order are set
aside with a reason. Both tables are replaced on every run, so running the job
again on the same exports leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.session import reliable_checkpoint

SALES_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "order_customer_id",
    "order_status",
    "order_item_product_id",
    "product_category_id",
    "product_name",
    "order_item_quantity",
    "order_item_subtotal",
    "order_item_product_price",
)


def run(
    spark: SparkSession, orders: DataFrame, items: DataFrame, products: DataFrame, sales: str, quarantine: str
) -> DataFrame:
    """Write the table to ``sales`` and items without an order to ``quarantine``; returns the written table.

    Takes canonical orders, items and products.
    """
    ordered = F.col("order_item_order_id") == F.col("order_id")
    # Both outputs need this join, so it is stored once.
    matched = reliable_checkpoint(items.distinct().join(orders.distinct(), ordered, "left"))
    catalogue = products.select(
        F.col("product_id").alias("order_item_product_id"), "product_category_id", "product_name"
    ).distinct()
    sold = matched.where("order_id IS NOT NULL").join(catalogue, "order_item_product_id", "left")
    sold.select(*SALES_COLUMNS).write.mode("overwrite").parquet(sales)
    orphans = matched.where("order_id IS NULL").select(*items.columns, F.lit("order does not exist").alias("reason"))
    orphans.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(sales)
