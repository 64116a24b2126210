"""Physical plans: no Python in the hot path, filters reach the scan, columns are pruned."""

import contextlib
import io
import re

import pytest

from compare import data_dir
from shoplytics.plans import table_reports as tr

ALL = [
    "daily_revenue", "daily_revenue_sql", "revenue_by_timestamp", "monthly_revenue", "yearly_revenue",
    "order_status_counts", "daily_status_counts", "monthly_status_counts", "order_report_lines",
    "category_price_stats", "category_price_stats_sql", "category_price_stats_rows", "parse_order_lines",
    "parse_product_lines", "orders_with_items", "orphan_order_items", "orders_without_items",
    "approx_daily_distinct_orders", "approx_category_distinct_products", "daily_revenue_text_orders",
]


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ALL)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(tr, name)(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in text and "EvalPython" not in text and "PythonRunner" not in text


def test_month_filter_reaches_the_scan(spark):
    text = plan(tr.daily_status_counts(spark, data_dir("sf0.01"), "2014-07"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,1404172800000)" in text


def test_price_filter_reaches_the_scan(spark):
    text = plan(tr.category_price_stats(spark, data_dir("sf0.01"), 100))
    assert "LessThanOrEqual(product_price,101.0)" in text


def test_revenue_reads_only_needed_columns(spark):
    text = plan(tr.daily_revenue(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<order_id:bigint,order_date:bigint,order_status:string>" in text
    assert "ReadSchema: struct<order_item_order_id:bigint,order_item_subtotal:float>" in text


@pytest.mark.parametrize("name", ["daily_status_counts", "monthly_status_counts", "yearly_status_counts"])
def test_period_counts_scan_orders_once(spark, name):
    text = plan(getattr(tr, name)(spark, data_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.MULTILINE)) == 1
    assert "Join" not in text
