"""Sums of amounts that are larger together than a 64-bit number of cents."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplytics.operators import revenue

AMOUNT = Decimal("9900000000000000.07")


@pytest.fixture(scope="module")
def exports(spark):
    # Made-up orders: one with ten very large items, one exported three times with refunds as large.
    day = dt.datetime(2014, 7, 1)
    orders = spark.createDataFrame(
        [(1, day, 5, "CLOSED")] + [(2, day, 6, "COMPLETE")] * 3,
        "order_id long, order_date timestamp_ntz, order_customer_id long, order_status string",
    )
    items = spark.createDataFrame(
        [(i, 1, 7, 1, AMOUNT) for i in range(10)] + [(i, 2, 7, 1, -AMOUNT) for i in range(10, 14)],
        "order_item_id long, order_item_order_id long, order_item_product_id long,"
        "order_item_quantity int, order_item_subtotal decimal(18,2)",
    )
    products = spark.createDataFrame([(7, 1, "A")], "product_id long, product_category_id int, product_name string")
    return orders, items, products


@pytest.mark.parametrize("report", ["daily_revenue", "revenue_by_timestamp", "customer_revenue", "monthly_revenue"])
def test_sums_per_order(exports, report):
    orders, items, _ = exports
    column = "order_total" if report == "revenue_by_timestamp" else "total_amount"
    found = sorted(row[column] for row in getattr(revenue, report)(orders, items).collect())
    assert found == [float(-12 * AMOUNT), float(10 * AMOUNT)]


def test_cents_stay_exact(exports):
    orders, items, _ = exports
    report = revenue.daily_revenue_csv_fields(revenue.order_revenue(orders, items))
    assert [row.total_amount for row in report.collect()] == [10 * AMOUNT, -12 * AMOUNT]


@pytest.mark.parametrize("report", ["product_revenue", "category_monthly_revenue"])
def test_sums_per_product(exports, report):
    assert [row.total_amount for row in getattr(revenue, report)(*exports).collect()] == [float(-2 * AMOUNT)]
