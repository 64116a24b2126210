"""Demand forecasts: accuracy on withheld months, and the rules on small rows."""

import datetime as dt
from collections import defaultdict

import pytest
from compare import data_dir

from shoplytics.operators.forecast import forecast_product_demand, later_month, month_weights
from shoplytics.plans import table_reports as tr

ORDERS = "order_id long, order_date timestamp_ntz, order_customer_id long, order_status string"
ITEMS = "order_item_id long, order_item_order_id long, order_item_product_id long, order_item_quantity int"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("withheld_from", [dt.date(2015, 10, 1), dt.date(2015, 4, 1), dt.date(2014, 9, 1)])
def test_withheld_months(spark, folder, withheld_from):
    orders, items = tr.load_shop_orders(spark, data_dir(folder)), tr.load_order_items(spark, data_dir(folder))
    sold = defaultdict(int)
    pairs = items.distinct().join(orders.distinct(), items.order_item_order_id == orders.order_id)
    for row in pairs.where("order_date IS NOT NULL").selectExpr(
        "order_item_product_id AS product", "date_format(order_date, 'yyyy-MM') AS month", "order_item_quantity AS units"
    ).collect():
        sold[row.product, row.month] += row.units
    forecast = forecast_product_demand(orders.where(orders.order_date < withheld_from), items).collect()
    last = later_month(withheld_from, -1).strftime("%Y-%m")
    assert {row.forecast_month for row in forecast} == {later_month(withheld_from, n).strftime("%Y-%m") for n in range(3)}
    errors = sum((row.expected_units - sold[row.product_id, row.forecast_month]) ** 2 for row in forecast)
    repeated = sum((sold[row.product_id, last] - sold[row.product_id, row.forecast_month]) ** 2 for row in forecast)
    assert errors <= 0.8 * repeated


def test_small_rows(spark):
    day = dt.datetime(2014, 12, 31, 23, 59)
    orders = spark.createDataFrame(
        [(1, day, 0, None), (1, day, 0, None), (2, None, 1, "CLOSED"), (3, dt.datetime(1970, 1, 1), 1, "CLOSED")], ORDERS
    )
    items = spark.createDataFrame([(1, 1, 7, 4), (1, 1, 7, 4), (2, 1, 8, -2), (3, 2, 9, 1), (4, 3, 9, 1), (5, 99, 9, 1)], ITEMS)
    found = {tuple(row) for row in forecast_product_demand(orders, items).collect()}
    assert found == {(p, f"2015-0{m}", units) for p, units in ((7, 4.0), (8, 0.0)) for m in (1, 2, 3)}
    assert forecast_product_demand(orders.limit(0), items).isEmpty()


def test_an_exceptional_month_counts_as_a_usual_one():
    months = [later_month(dt.date(2013, 11, 1), n) for n in range(8)]
    plain, bulk = dict.fromkeys(months, 100), dict.fromkeys(months, 100) | {months[5]: 1_000}
    assert sum(month_weights(plain).values()) == pytest.approx(1)
    assert month_weights(bulk)[months[5]] * 1_000 == pytest.approx(month_weights(plain)[months[5]] * 100)
