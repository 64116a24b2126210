"""Pairs and recommendations against plain Python, with and without the paths for bulk orders."""

from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest
from compare import data_dir
from pyspark.sql import functions as F

from shoplytics.operators import baskets
from shoplytics.plans import table_reports as tr


def lines(folder):
    sql = """SELECT DISTINCT order_id, order_customer_id, order_item_product_id
             FROM '@shop_orders.parquet' JOIN '@order_items.parquet' ON order_id = order_item_order_id"""
    return duckdb.connect().execute(sql.replace("@", f"{folder}/")).fetchall()


@pytest.mark.parametrize("folder,large,min_orders", [("sf0.01", 200, 2), ("odd", 6, 2), ("sf0.001", 3, 3), ("sf0.001", 3, 1)])
def test_products_bought_together(spark, monkeypatch, folder, large, min_orders):
    monkeypatch.setattr(baskets, "LARGE_BASKET", large)
    orders = defaultdict(set)
    for order, _, product in lines(data_dir(folder)):
        orders[order].add(product)
    single = Counter(product for products in orders.values() for product in products)
    pairs = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    expected = {(a, b, n, single[a], single[b]) for (a, b), n in pairs.items() if n >= min_orders}
    found = tr.products_bought_together(spark, data_dir(folder), min_orders).collect()
    assert len(found) == len(expected) and {tuple(r)[:5] for r in found} == expected
    for r in found[:100]:
        assert r.lift == pytest.approx(r.orders_together * len(orders) / (r.orders_a * r.orders_b))


def test_tasks_hold_few_pairs_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TASK_ROWS", 100, raising=False)
    orders = spark.range(2_000).selectExpr("id AS order_id", "id AS order_customer_id")
    products = "explode(sequence(order_id % 1000 * 3, order_id % 1000 * 3 + 2)) AS order_item_product_id"
    items = orders.selectExpr("order_id AS order_item_order_id", products)
    pairs = baskets.products_bought_together(orders, items)
    tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(task["count"] for task in tasks) == 3_000
    assert max(task["count"] for task in tasks) <= 100


@pytest.mark.parametrize("folder,shared", [("sf0.01", 1_000), ("odd", 8)])
def test_recommendations(spark, monkeypatch, folder, shared):
    monkeypatch.setattr(baskets, "SHARED_LIST", shared)
    buyers, own = defaultdict(set), defaultdict(set)
    for order, customer, product in lines(data_dir(folder)):
        buyers[product].add(("customer", customer) if customer else ("order", order))
        if customer:
            own[customer].add(product)
    best = sorted(buyers, key=lambda p: (-len(buyers[p]), p))
    expected = set()
    for customer, products in own.items():
        new = [p for p in best if p not in products][:10]
        expected |= {(customer, rank, p, float(len(buyers[p]))) for rank, p in enumerate(new, 1)}
    found = tr.recommend_products(spark, data_dir(folder)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
