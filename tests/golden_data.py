"""Small typed exports built in the tests, with known answers.

Order 5 has no items, order 7 is not at midnight, item order 99 does not
exist; the products hold a repeated row, a price exactly on the cap, a
half-cent mean, a category with nothing under the cap and a negative price.
"""

import datetime as dt

from pyspark.sql import SparkSession

ORDER_SCHEMA = "order_id bigint, order_date bigint, order_customer_id bigint, order_status string"
ITEM_SCHEMA = (
    "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
    "order_item_quantity int, order_item_subtotal float, order_item_product_price float"
)
PRODUCT_SCHEMA = (
    "product_id bigint, product_category_id int, product_name string, product_description string, "
    "product_price float, product_image string"
)


def millis(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


# Made-up orders, items and products for the tests.
ORDERS = [
    (1, millis("2013-12-31 00:00:00"), 11, "CLOSED"),
    (2, millis("2014-07-01 00:00:00"), 12, "COMPLETE"),
    (3, millis("2014-07-01 00:00:00"), 13, "COMPLETE"),
    (4, millis("2014-07-01 00:00:00"), 11, "PENDING"),
    (5, millis("2014-07-02 00:00:00"), 14, "CLOSED"),
    (6, millis("2014-08-01 00:00:00"), 12, "COMPLETE"),
    (7, millis("2014-07-01 12:00:00"), 15, "COMPLETE"),
]

ITEM_AMOUNTS = [(1, 10.00), (2, 19.99), (2, 5.01), (3, 100.00), (4, 0.10), (4, 0.20), (6, 49.50), (7, 1.25), (99, 7.00)]
ITEMS = [(i + 1, order, 1000 + i, 1, amount, amount) for i, (order, amount) in enumerate(ITEM_AMOUNTS)]

PRODUCTS = [
    (1, 2, "Trail shoe", "", 59.98, "img/1"),
    (2, 2, "Cap, wool", "", 10.00, "img/2"),
    (2, 2, "Cap, wool", "", 10.00, "img/2"),
    (3, 2, "Tent", "", 100.00, "img/3"),
    (4, 3, '"Pro" bat', "ash", 1.00, "img/4"),
    (5, 3, "Ball", "", 1.01, "img/5"),
    (6, 4, "Kayak", "", 499.99, "img/6"),
    (7, 5, "Voucher", "", -5.00, "img/7"),
]


def raw_orders(spark: SparkSession, rows=ORDERS):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def raw_items(spark: SparkSession, rows=ITEMS):
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def raw_products(spark: SparkSession, rows=PRODUCTS):
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


def write_tables(spark: SparkSession, folder: str, orders=ORDERS, items=ITEMS, products=PRODUCTS) -> str:
    """Write the exports as Parquet tables in ``folder``, as the table-folder reports read them."""
    raw_orders(spark, orders).coalesce(1).write.parquet(f"{folder}/shop_orders.parquet")
    raw_items(spark, items).coalesce(1).write.parquet(f"{folder}/order_items.parquet")
    raw_products(spark, products).coalesce(1).write.parquet(f"{folder}/products.parquet")
    return folder
