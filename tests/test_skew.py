"""Skewed exports: one order owns a third of all items, another order row is
repeated as a third of all orders. Reports must stay exact on both."""

import os
import random

import pytest

from compare import duckdb_rows, multiset_diff
from golden_data import ITEM_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA, millis
from shoplytics.plans import table_reports as tr
from shoplytics.plans.expected import expected_sql


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    # Made-up shop data with two hot groups.
    rng = random.Random(11)
    day = millis("2014-07-01 00:00:00")
    orders = [(i, day + rng.randrange(60) * 86_400_000, rng.randrange(50), rng.choice(["COMPLETE", "CLOSED", None]))
              for i in range(1, 2001)]
    orders += [(5000, day, 0, "COMPLETE")] * 1000
    items = [(i, rng.randrange(1, 2200), rng.randrange(1, 40), rng.randrange(1, 5), round(rng.uniform(-5, 300), 2), 9.99)
             for i in range(1, 3001)]
    items += [(10_000 + i, 42, 1, 1, 19.99, 19.99) for i in range(1500)]
    items += [(20_000 + i, 5000, 2, 2, 5.00, 2.50) for i in range(3)]
    products = [(p, p % 7, f"Product {p}", "", 9.99, f"img/{p}") for p in range(1, 40)]
    folder = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(orders, ORDER_SCHEMA).repartition(4).write.parquet(os.path.join(folder, "shop_orders.parquet"))
    spark.createDataFrame(items, ITEM_SCHEMA).repartition(4).write.parquet(os.path.join(folder, "order_items.parquet"))
    spark.createDataFrame(products, PRODUCT_SCHEMA).write.parquet(os.path.join(folder, "products.parquet"))
    return folder


# Limits low enough for adaptive execution to split the hot keys of these small tables.
SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture()
def splitting(spark):
    before = {key: spark.conf.get(key, None) for key in SPLITTING}
    for key, value in SPLITTING.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("name", ["orders_with_items", "orphan_order_items", "category_monthly_revenue"])
def test_adaptive_execution_splits_hot_keys(spark, skewed, splitting, name):
    df = getattr(tr, name)(spark, skewed)
    columns, expected = duckdb_rows(expected_sql(name), skewed)
    assert df.columns == columns
    assert not multiset_diff(df.collect(), expected)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    if name != "category_monthly_revenue":
        assert "skew=true" in plan
