"""The sales table, the comparison of exports and customer retention, against plain Python."""

import datetime as dt
import glob
import os
from collections import defaultdict

import duckdb
import pytest
from compare import data_dir

from shoplytics.operators.reconciliation import reconcile_orders
from shoplytics.plans import table_reports as tr


def rows(folder, sql):
    return duckdb.connect().execute(sql.replace("@", f"{folder}/")).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_sales_table_and_quarantine(spark, folder, scratch):
    sales = tr.load_sales_table(spark, folder, scratch).collect()
    orders = {r[0]: r for r in rows(folder, "SELECT DISTINCT * FROM '@shop_orders.parquet'")}
    products = {r[0]: r for r in rows(folder, "SELECT DISTINCT product_id, product_category_id, product_name FROM '@products.parquet'")}
    items = rows(folder, "SELECT DISTINCT * FROM '@order_items.parquet'")
    expected = {
        item[0]: (item[1], orders[item[1]][2], orders[item[1]][3], item[2], *products.get(item[2], (0, None, None))[1:], item[3])
        for item in items
        if item[1] in orders
    }
    assert len(sales) == len(expected)
    assert {r[0]: (r[1], *r[3:9]) for r in sales} == expected
    for row in sales[:500]:
        millis = orders[row.order_id][1]
        time = None if millis is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
        assert row.order_date == time
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert {r.order_item_id for r in bad.collect()} == {item[0] for item in items} - expected.keys()
    assert bad.where("reason IS NULL").count() == 0
    assert sorted(map(str, tr.load_sales_table(spark, folder, scratch).collect())) == sorted(map(str, sales))
    assert glob.glob(os.path.join(scratch, "sales", "*.parquet"))


def test_reconciled_exports(spark, folder):
    typed = {r.order_id: r for r in tr.load_shop_orders(spark, folder).collect()}
    text = defaultdict(list)
    for r in tr.parse_order_lines(spark, folder).collect():
        text[r.order_id].append(r)
    expected = {(i, "only_typed") for i in typed.keys() - text.keys()} | {(i, "only_text") for i in text.keys() - typed.keys()}
    for i in typed.keys() & text.keys():
        a = typed[i]
        for b in text[i]:
            if a.order_date is None or a.order_date.replace(microsecond=0) != b.order_date.replace(microsecond=0):
                expected.add((i, "order_date"))
            if a.order_customer_id is None or a.order_customer_id != b.order_customer_id:
                expected.add((i, "order_customer_id"))
            if ("null" if a.order_status is None else a.order_status) != b.order_status:
                expected.add((i, "order_status"))
    found = tr.reconcile_order_exports(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_retention(spark, folder):
    months = defaultdict(set)
    for customer, millis in rows(folder, "SELECT order_customer_id, order_date FROM '@shop_orders.parquet'"):
        if customer and millis:
            day = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
            months[customer].add(day.year * 12 + day.month - 1)
    active = defaultdict(int)
    for seen in months.values():
        for month in seen:
            active[min(seen), month - min(seen)] += 1
    expected = {
        (f"{first // 12}-{first % 12 + 1:02d}", later, n, active[first, 0], n / active[first, 0])
        for (first, later), n in active.items()
    }
    found = tr.customer_retention(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_times_are_compared_in_utc(spark):
    # On 9 March 2014 the clocks of New York went from 02:00 to 03:00.
    schema = "order_id long, order_date timestamp_ntz, order_customer_id long, order_status string"
    typed = spark.createDataFrame([(1, dt.datetime(2014, 3, 9, 2, 30), 5, "CLOSED")], schema)
    text = spark.createDataFrame([(1, dt.datetime(2014, 3, 9, 3, 30), 5, "CLOSED")], schema)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = reconcile_orders(typed, text).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(row) for row in found] == [(1, "order_date")]
