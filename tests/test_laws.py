"""Laws between reports, and results that must not depend on how work is split."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duckdb_rows, multiset_diff, normal_rows
from shoplytics.operators import data_quality, joins
from shoplytics.plans import table_reports as tr
from shoplytics.plans.expected import expected_sql
from shoplytics.sources import tables


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_status_counts_sum_to_order_count(spark, folder):
    total = tr.order_count(spark, folder).first()["order_count"]
    assert tr.order_status_counts(spark, folder).agg(F.sum("order_count")).first()[0] == total
    assert tr.monthly_status_counts(spark, folder).agg(F.sum("order_count")).first()[0] == total


def test_months_sum_to_years(spark, folder):
    months = tr.monthly_status_counts(spark, folder).groupBy(
        F.substring("period", 1, 4).alias("period"), "order_status"
    ).agg(F.sum("order_count").alias("n"))
    years = tr.yearly_status_counts(spark, folder).select("period", "order_status", F.col("order_count").alias("n"))
    assert Counter(normal_rows(months.collect())) == Counter(normal_rows(years.collect()))


def test_period_orders_are_period_sums(spark, folder):
    df = tr.monthly_status_counts(spark, folder)
    sums = df.groupBy("period").agg(F.sum("order_count").alias("s"), F.max("period_orders").alias("p"))
    assert sums.where(F.col("s") != F.col("p")).count() == 0


def test_sql_reports_equal_dataframe_reports(spark, folder):
    sql = tr.daily_revenue_sql(spark, folder).select(
        "order_formatted_date", "order_status", F.col("total_amount").cast("double"), "total_orders"
    )
    assert not multiset_diff(sql.collect(), tr.daily_revenue(spark, folder).collect())
    prices_sql = tr.category_price_stats_sql(spark, folder).select(
        "product_category_id", "maximum_price", "total_products", F.col("average_price").cast("double"), "minimum_price"
    )
    assert prices_sql.collect() == tr.category_price_stats(spark, folder).collect()


def test_row_counts_at_least_distinct_counts(spark, folder):
    rows = {r[0]: r[2] for r in tr.category_price_stats_rows(spark, folder).collect()}
    distinct = {r[0]: r[2] for r in tr.category_price_stats(spark, folder).collect()}
    assert rows.keys() == distinct.keys()
    assert all(rows[k] >= distinct[k] for k in rows)


def test_distinct_rows_keep_order_counts(spark, folder):
    plain = {(r[0], r[1]): r[3] for r in tr.daily_revenue(spark, folder).collect()}
    dedup = {(r[0], r[1]): r[3] for r in tr.daily_revenue_distinct_rows(spark, folder).collect()}
    assert plain == dedup


def test_results_do_not_depend_on_session_zone(spark, folder):
    before = [tr.daily_revenue(spark, folder).collect(), tr.load_shop_orders(spark, folder).collect(),
              tr.monthly_status_counts(spark, folder).collect(), tr.order_report_lines(spark, folder).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = [tr.daily_revenue(spark, folder).collect(), tr.load_shop_orders(spark, folder).collect(),
                 tr.monthly_status_counts(spark, folder).collect(), tr.order_report_lines(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = tr.daily_revenue(spark, folder).collect()
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = tr.daily_revenue(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert before == after


def test_order_item_joins_agree_with_brute_force(spark, folder):
    orders = tables.canonical_orders(tables.read_table(spark, folder, "shop_orders"))
    items = tables.canonical_items(tables.read_table(spark, folder, "order_items"))
    pairs = joins.orders_with_items(orders, items)
    _, expected = duckdb_rows(expected_sql("orders_with_items"), folder)
    assert not multiset_diff(pairs.collect(), expected)
    orphans = data_quality.orphan_order_items(orders, items)
    _, expected_orphans = duckdb_rows(expected_sql("orphan_order_items"), folder)
    assert not multiset_diff(orphans.collect(), expected_orphans)


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_approximate_distinct_counts_are_close(spark, tables_name):
    folder = data_dir(tables_name)
    exact = {(r[0], r[1]): r[3] for r in tr.daily_revenue(spark, folder).collect()}
    approx = {(r[0], r[1]): r[2] for r in tr.approx_daily_distinct_orders(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n
        if n <= 1:
            assert approx[key] == n
    exact_products = {r[0]: r[2] for r in tr.category_price_stats(spark, folder).collect()}
    approx_products = {r[0]: r[1] for r in tr.approx_category_distinct_products(spark, folder).collect()}
    assert exact_products.keys() == approx_products.keys()
    for key, n in exact_products.items():
        assert abs(approx_products[key] - n) <= 0.05 * n


def test_revenue_breakdowns_add_up(spark, folder):
    def cents(df, column):
        return round(df.agg(F.sum(F.round(F.col(column) * 100))).first()[0])

    daily = cents(tr.daily_revenue(spark, folder), "total_amount")
    assert cents(tr.product_revenue(spark, folder), "total_amount") == daily
    assert cents(tr.customer_revenue(spark, folder), "total_amount") == daily
    assert cents(tr.monthly_revenue(spark, folder), "total_amount") == daily
    assert cents(tr.category_monthly_revenue(spark, folder), "total_amount") == daily


@pytest.mark.parametrize("name", ["daily_revenue", "parse_order_lines", "category_price_stats", "order_report_lines"])
def test_results_do_not_depend_on_ansi_mode(spark, folder, name):
    before = getattr(tr, name)(spark, folder).collect()
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false" if ansi == "true" else "true")
        after = getattr(tr, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)


def test_top_rows_are_the_head_of_the_report_in_order(spark, folder):
    full = tr.daily_revenue(spark, folder).collect()
    for n in (1, 20, 57):
        assert tr.daily_revenue_top(spark, folder, n).collect() == full[:n]
