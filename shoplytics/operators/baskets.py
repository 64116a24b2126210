"""What customers buy together, and what to offer them next.

Both reports start from the distinct products of each order or customer, so
repeated rows, quantities and refunds don't matter.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.numbering import number_rows
from shoplytics.session import reliable_checkpoint

# An order with more products than this is compared with others as a whole.
LARGE_BASKET = 200

# Rows that one task sorts or groups.
TASK_ROWS = 500_000

# The best sellers that one list holds for all customers with ordinary histories.
SHARED_LIST = 1_000


def task_count(rows: int) -> int:
    """So many tasks that each gets about ``TASK_ROWS`` of ``rows``.

    Ids compress so well that partitions sized by their bytes hold many millions of them.
    """
    return 1 + rows // TASK_ROWS


def sold_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct rows of ``orders``, each with every product_id among its items once.

    Copies are dropped after the rows are dealt out, as a task that reads a large
    file would hold all of its distinct rows. The items are streamed past the
    orders of their task, so a bulk order is never held or sorted.
    """
    tasks = task_count(items.count() + orders.count())
    lines = items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"))
    lines = lines.repartition(tasks, "order_id", "product_id").distinct().repartition(tasks, "order_id")
    return lines.join(orders.repartition(tasks, "order_id").distinct().hint("shuffle_hash"), "order_id")


def products_bought_together(orders: DataFrame, items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together.

    Columns: product_id_a < product_id_b, orders_together, orders_a, orders_b
    and lift, how many times more orders hold both than if they were bought
    independently.

    The pairs of ordinary orders are counted directly. A bulk order holds most
    of the catalogue, and so nearly every pair there is; such orders are kept as
    a list of order ids with each product, and two lists tell how many of them
    hold both. Only products that share enough bulk orders to pass by these
    alone are also paired directly.

    What is known of a product is joined to its lines before they are paired, as
    there are far more pairs than lines.
    """
    lines = sold_lines(orders.select("order_id"), items)
    sizes = lines.groupBy("order_id").agg(F.count("*").alias("products"))
    baskets = reliable_checkpoint(lines.join(sizes.hint("shuffle_hash"), "order_id"))
    large = F.col("products") > LARGE_BASKET
    bulk = baskets.where(large).groupBy("product_id").agg(F.collect_set("order_id").alias("bulk"))
    products = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).join(bulk, "product_id", "left")

    # Lines by the size of their order tell the numbers of orders and of pairs.
    by_size = baskets.groupBy("products").agg(F.count("*").alias("lines")).withColumn("orders", F.expr("lines div products"))
    in_bulk = bulk.where(F.size("bulk") >= min_orders).select(F.explode("bulk").alias("order_id")).groupBy("order_id")
    paired = by_size.where(~large).select("products", "orders").unionByName(
        in_bulk.agg(F.count("*").alias("products")).select("products", F.lit(1).cast("bigint").alias("orders"))
    )
    pair_count = paired.agg(F.sum(F.expr("orders * (products * (products - 1) div 2)"))).first()[0] or 0
    line_count, total = by_size.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("lines", "orders"))).first()

    described = baskets.where("products > 1").join(products.hint("shuffle_hash"), "product_id")
    described = described.where(~large | (F.size("bulk") >= min_orders)).repartition(task_count(line_count), "order_id")
    first, second = (
        described.select("order_id", *(F.col(c).alias(f"{c}_{side}") for c in ("product_id", "orders", "bulk", "products")))
        for side in "ab"
    )
    pairs = first.join(second, "order_id").where("product_id_a < product_id_b")
    shared = F.coalesce(F.size(F.array_intersect("bulk_a", "bulk_b")), F.lit(0))
    shared = F.when(F.col("bulk_a").isNull() | F.col("bulk_b").isNull(), 0).otherwise(shared)
    ordinary = (F.col("products_a") <= LARGE_BASKET).cast("bigint")

    keys = ["product_id_a", "product_id_b"]
    pairs = pairs.select(*keys, "orders_a", "orders_b", shared.alias("shared"), ordinary.alias("ordinary"))
    counted = pairs.repartition(task_count(pair_count), *keys).groupBy(*keys, "orders_a", "orders_b", "shared")
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        counted.agg((F.sum("ordinary") + F.col("shared")).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
        .select(*keys, "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def recommend_products(orders: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """For every known customer the ``n`` products with the most buyers that they haven't bought yet.

    Columns: order_customer_id, rank from 1, product_id, score (the number of
    buyers; guest orders count as one buyer each). Guests and unknown customers
    get no list.

    A customer with k products needs at most the n + k best sellers. For almost
    everyone these are in one shared list; customers with more products than it
    allows for are joined to as many ranks as they need.
    """
    lines = reliable_checkpoint(sold_lines(orders.select("order_id", "order_customer_id"), items))
    known = F.coalesce(F.col("order_customer_id") != 0, F.lit(False))
    buyer = F.when(known, F.struct("order_customer_id", F.lit(None).cast("bigint").alias("order_id"))).otherwise(
        F.struct(F.lit(None).cast("bigint").alias("order_customer_id"), F.col("order_id"))
    )
    bought = lines.select(buyer.alias("buyer"), "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").cast("double").alias("score"))
    best = buyers.orderBy(F.desc("score"), "product_id").limit(n + SHARED_LIST).collect()
    # Text of a constant, which Spark parses once into a literal array.
    shared = F.from_json(F.lit(json.dumps([r.asDict() for r in best])), "array<struct<product_id: bigint, score: double>>")

    customers = bought.where("buyer.order_customer_id IS NOT NULL").groupBy("buyer.order_customer_id")
    histories = customers.agg(F.collect_set("product_id").alias("own"))
    ordinary = histories.where(F.size("own") <= SHARED_LIST)
    enough = F.slice(shared, 1, F.size("own") + n)
    offered = F.slice(F.filter(enough, lambda p: ~F.array_contains("own", p.product_id)), 1, n)
    lists = ordinary.select("order_customer_id", F.posexplode(offered).alias("place", "product"))
    lists = lists.select("order_customer_id", (F.col("place") + 1).alias("rank"), "product.product_id", "product.score")

    ranked = number_rows(buyers, [F.desc("score"), F.col("product_id")], "place")
    needed = histories.where(F.size("own") > SHARED_LIST).select(
        "order_customer_id", F.explode(F.sequence(F.lit(1).cast("bigint"), (F.size("own") + n).cast("bigint"))).alias("place")
    )
    owned = bought.select("buyer.order_customer_id", "product_id")
    open_offers = needed.join(ranked, "place").join(owned, ["order_customer_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("order_customer_id").orderBy("place"))
    long_lists = open_offers.select("order_customer_id", rank.alias("rank"), "product_id", "score").where(F.col("rank") <= n)
    return lists.unionByName(long_lists)
