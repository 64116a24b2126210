"""Every report over a folder of exports, one function per report.

Each function takes a session and a folder holding the exports as Parquet
tables (``shop_orders``, ``order_lines``, ``order_items``, ``products``,
``product_lines``, ``order_feed``, ``item_feed``) and returns the report as a DataFrame. Filters that can
be stated on stored columns are applied before the canonical mapping, so
they reach the Parquet scan as pushed filters. Reports that write files
put them in a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions import epoch_millis_to_utc, month_bounds_millis
from shoplytics.operators import (
    baskets,
    customers,
    data_quality,
    forecast,
    joins,
    order_counts,
    price_stats,
    reconciliation,
    revenue,
    timeliness,
)
from shoplytics.plans import catalogue_job, order_text_job, price_job, revenue_job, sales_job, sql_reports
from shoplytics.session import run_folder
from shoplytics.sinks.exports import read_lines_numbered, write_csv_report
from shoplytics.sources import tables, text_lines


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.canonical_orders(tables.read_table(spark, data_dir, "shop_orders"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.canonical_items(tables.read_table(spark, data_dir, "order_items"))


def _item_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with their stored float subtotals: revenue rounds each to whole
    cents itself, which is exact and far cheaper than building decimals."""
    return tables.read_table(spark, data_dir, "order_items").select("order_item_order_id", "order_item_subtotal")


def _products_under(spark: SparkSession, data_dir: str, cap) -> DataFrame:
    raw = tables.read_table(spark, data_dir, "products")
    # A stored float above cap + 1 cannot round to a cent below cap; this looser test
    # on the stored column lets the scan skip row groups. Rounding to a float keeps
    # the order, so with <= no float below the bound is lost.
    loose = raw.where(F.col("product_price") <= F.lit(float(Decimal(str(cap)) + 1)).cast("float"))
    return tables.canonical_products(loose)


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return text_lines.read_lines(spark, tables.table_path(data_dir, name), "parquet")


# Loading and parsing


def load_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed order export in the canonical schema: order times as UTC wall-clock timestamps
    (milliseconds kept), status as stored."""
    return _orders(spark, data_dir)


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed item export in the canonical schema, subtotal and price as exact two-place
    decimals."""
    return _items(spark, data_dir)


def parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the comma text order export as typed orders (fixed four-field layout)."""
    return text_lines.parse_order_lines(_lines(spark, data_dir, "order_lines"))


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """``rows`` appended to ``path`` as Parquet; returns what the folder holds."""
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def quarantine_order_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the lines of the comma text order export that fail the layout, with the reason, to the
    quarantine folder ``path`` (a new one by default) and return its rows."""
    rejected = text_lines.quarantine_order_lines(_lines(spark, data_dir, "order_lines"))
    return _written(spark, rejected, path or run_folder(spark, "order-lines-quarantine"))


def parse_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the pipe text catalogue as typed products (declared six-field schema)."""
    return text_lines.parse_product_lines(_lines(spark, data_dir, "product_lines"))


def quarantine_product_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the lines of the pipe text catalogue that fail the schema, with the reason, to the
    quarantine folder ``path`` (a new one by default) and return its rows."""
    rejected = text_lines.quarantine_product_lines(_lines(spark, data_dir, "product_lines"))
    return _written(spark, rejected, path or run_folder(spark, "product-lines-quarantine"))


# Order counts


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order rows, repeats and nulls included, before any join: one row."""
    return order_counts.order_count(tables.read_table(spark, data_dir, "shop_orders"))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per exact status text, largest first."""
    return order_counts.order_status_counts(_orders(spark, data_dir))


def _orders_in_month(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    start, end = month_bounds_millis(month)
    raw = tables.read_table(spark, data_dir, "shop_orders")
    return tables.canonical_orders(raw.where((F.col("order_date") >= start) & (F.col("order_date") < end)))


def daily_status_counts(spark: SparkSession, data_dir: str, month: str = "2014-07") -> DataFrame:
    """Orders per exact order time and status within ``month``, with each order time's total; the
    month filter reaches the scan."""
    return order_counts.daily_status_counts(_orders_in_month(spark, data_dir, month), month)


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month and status, with each month's total."""
    return order_counts.monthly_status_counts(_orders(spark, data_dir))


def yearly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per year and status, with each year's total."""
    return order_counts.yearly_status_counts(_orders(spark, data_dir))


def order_report_lines(spark: SparkSession, data_dir: str, month: str = "2014-07") -> DataFrame:
    """The four order reports over the typed export as the lines they print, numbered per report."""
    return order_counts.report_lines(_orders(spark, data_dir), month, _orders_in_month(spark, data_dir, month))


def order_text_status_reports(spark: SparkSession, data_dir: str, month: str = "2014-07") -> DataFrame:
    """The whole order-text job: check the comma text export, quarantine bad lines, return the four
    reports as printed lines."""
    quarantine = run_folder(spark, "order-text-quarantine")
    return order_text_job.run(spark, _lines(spark, data_dir, "order_lines"), quarantine, month)


# Joins and data quality


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (order row, item row) pair of the inner join: the input all revenue reports are built
    from."""
    return joins.orders_with_items(_orders(spark, data_dir), _items(spark, data_dir))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders no item names; they drop out of every revenue report."""
    return data_quality.orders_without_items(_orders(spark, data_dir), _items(spark, data_dir))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose order does not exist; the inner join drops their revenue."""
    return data_quality.orphan_order_items(_orders(spark, data_dir), _items(spark, data_dir))


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one row of the typed exports, with how many rows hold them."""
    return data_quality.repeated_key_report(
        tables.read_table(spark, data_dir, "shop_orders"),
        tables.read_table(spark, data_dir, "order_items"),
        tables.read_table(spark, data_dir, "products"),
    )


def subtotal_mismatch_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose subtotal is not quantity times unit price, to the cent."""
    return data_quality.subtotal_mismatch_items(tables.read_table(spark, data_dir, "order_items"))


def late_orders(spark: SparkSession, data_dir: str, block: int = 1000, min_days: float = 20) -> DataFrame:
    """Orders dated at least ``min_days`` before the orders with nearby numbers."""
    return data_quality.late_orders(_orders(spark, data_dir), block, min_days)


def reconcile_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders on which reports from the typed and the text export would disagree, and in what."""
    text = text_lines.parse_order_lines(_lines(spark, data_dir, "order_lines"))
    return reconciliation.reconcile_orders(_orders(spark, data_dir), text)


def load_sales_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The whole sales load: publish one table of sold item lines under ``path`` and set aside items
    without an order; returns the published table."""
    out = path or run_folder(spark, "sales")
    products = tables.canonical_products(tables.read_table(spark, data_dir, "products"))
    return sales_job.run(
        spark, _orders(spark, data_dir), _items(spark, data_dir), products, f"{out}/sales", f"{out}/quarantine"
    )


def load_product_catalogue(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The whole catalogue load: publish one product table under ``path``, the typed export filled from
    the text export, and set aside malformed lines and conflicts; returns the published table."""
    out = path or run_folder(spark, "catalogue")
    products = tables.canonical_products(tables.read_table(spark, data_dir, "products"))
    lines = _lines(spark, data_dir, "product_lines")
    return catalogue_job.run(spark, products, lines, f"{out}/catalogue", f"{out}/quarantine", f"{out}/conflicts")


def sales_price_drift(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Products whose paid unit price departs from the catalogue price, month by month, from the sales
    table, which is published under ``path`` first."""
    products = tables.canonical_products(tables.read_table(spark, data_dir, "products"))
    return price_stats.sales_price_drift(load_sales_table(spark, data_dir, path), products)


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The order and the item feed with their times as UTC wall-clock timestamps."""
    exported = epoch_millis_to_utc("exported_at")
    orders = tables.read_table(spark, data_dir, "order_feed").withColumn("order_date", epoch_millis_to_utc("order_date"))
    return orders.withColumn("exported_at", exported), tables.read_table(spark, data_dir, "item_feed").withColumn(
        "exported_at", exported
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue kept changing as late orders and items were exported."""
    return timeliness.revenue_restatements(*_feeds(spark, data_dir))


def order_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the order time orders and items are exported, per month and status."""
    return timeliness.order_export_lag(*_feeds(spark, data_dir))


def forecast_product_demand(spark: SparkSession, data_dir: str, months_ahead: int = 3) -> DataFrame:
    """Units of every product to expect in each of the next ``months_ahead`` months."""
    return forecast.forecast_product_demand(_orders(spark, data_dir), _items(spark, data_dir), months_ahead)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 by how recently, how often and for how much they ordered."""
    return customers.customer_segments(_orders(spark, data_dir), tables.read_table(spark, data_dir, "order_items"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first order, and how many order again in later months."""
    return customers.customer_retention(_orders(spark, data_dir))


def _order_products(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = tables.read_table(spark, data_dir, "shop_orders").select("order_id", "order_customer_id")
    items = tables.read_table(spark, data_dir, "order_items").select("order_item_order_id", "order_item_product_id")
    return orders, items


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, and how much more often than by
    chance."""
    return baskets.products_bought_together(*_order_products(spark, data_dir), min_orders)


def recommend_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every known customer the ``n`` products with the most buyers that they haven't bought."""
    return baskets.recommend_products(*_order_products(spark, data_dir), n)


# Revenue


def daily_revenue(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Revenue and distinct orders per calendar day (in ``tz``) and status, from the order-item
    join."""
    return revenue.daily_revenue(_orders(spark, data_dir), _item_amounts(spark, data_dir), tz)


def daily_revenue_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue written in Spark SQL, the amount as decimal(10,2)."""
    return sql_reports.daily_revenue_sql(spark, _orders(spark, data_dir), _item_amounts(spark, data_dir))


def revenue_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per exact order time and status."""
    return revenue.revenue_by_timestamp(_orders(spark, data_dir), _item_amounts(spark, data_dir))


def daily_revenue_top(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the daily revenue report, in report order."""
    return revenue.daily_revenue_top(_orders(spark, data_dir), _item_amounts(spark, data_dir), n)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per month and status, with the month's totals."""
    return revenue.monthly_revenue(_orders(spark, data_dir), _item_amounts(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per year and status, with the year's totals."""
    return revenue.yearly_revenue(_orders(spark, data_dir), _item_amounts(spark, data_dir))


def daily_revenue_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue after dropping rows repeated in full in either export."""
    return revenue.daily_revenue_distinct_rows(
        tables.read_table(spark, data_dir, "shop_orders"), tables.read_table(spark, data_dir, "order_items")
    )


def daily_revenue_text_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with orders taken from the comma text export instead of the typed one."""
    orders = text_lines.parse_order_lines(_lines(spark, data_dir, "order_lines"))
    return revenue.daily_revenue(orders, _item_amounts(spark, data_dir))


def approx_daily_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders per day and status (HyperLogLog sketches, exact for small
    groups)."""
    return revenue.approx_daily_distinct_orders(_orders(spark, data_dir), _item_amounts(spark, data_dir))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per customer, biggest spenders first."""
    orders = tables.read_table(spark, data_dir, "shop_orders").select("order_id", "order_customer_id")
    return revenue.customer_revenue(orders, _item_amounts(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per product with its catalogue category and name."""
    orders = tables.read_table(spark, data_dir, "shop_orders").select("order_id")
    items = tables.read_table(spark, data_dir, "order_items").select(
        "order_item_order_id", "order_item_product_id", "order_item_quantity", "order_item_subtotal"
    )
    return revenue.product_revenue(orders, items, tables.read_table(spark, data_dir, "products"))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per month and product category."""
    orders = tables.canonical_orders(tables.read_table(spark, data_dir, "shop_orders"))
    items = tables.read_table(spark, data_dir, "order_items")
    return revenue.category_monthly_revenue(orders, items, tables.read_table(spark, data_dir, "products"))


# Prices


def category_price_stats(spark: SparkSession, data_dir: str, cap=price_stats.DEFAULT_CAP) -> DataFrame:
    """Per category, for prices strictly below ``cap``: highest, lowest, mean rounded to cents,
    distinct products."""
    return price_stats.category_price_stats(_products_under(spark, data_dir, cap), cap)


def category_price_stats_sql(spark: SparkSession, data_dir: str, cap=price_stats.DEFAULT_CAP) -> DataFrame:
    """The category price statistics written in Spark SQL, the mean as decimal(10,2)."""
    return sql_reports.category_price_stats_sql(spark, _products_under(spark, data_dir, cap), cap)


def category_price_stats_rows(spark: SparkSession, data_dir: str, cap=price_stats.DEFAULT_CAP) -> DataFrame:
    """Category price statistics counting rows, with the unrounded mean."""
    return price_stats.category_price_stats_rows(_products_under(spark, data_dir, cap), cap)


def approx_category_distinct_products(spark: SparkSession, data_dir: str, cap=price_stats.DEFAULT_CAP) -> DataFrame:
    """Approximate distinct products per category under ``cap``."""
    return price_stats.approx_category_distinct_products(_products_under(spark, data_dir, cap), cap)


# Exports


def export_daily_revenue_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write daily revenue as one headerless CSV file in ``path``, which must not exist yet, and
    return its lines as (line_no, value) in file order."""
    out = path or run_folder(spark, "daily-revenue-csv")
    per_order = joins.order_revenue(_orders(spark, data_dir), _item_amounts(spark, data_dir))
    write_csv_report(revenue.daily_revenue_csv_fields(per_order), out, ("total_amount",))
    return read_lines_numbered(spark, out)


def _export_revenue_parquet(spark: SparkSession, data_dir: str, codec: str, path: str | None) -> DataFrame:
    out = path or run_folder(spark, f"revenue-parquet-{codec}")
    reports = revenue_job.revenue_reports(spark, _orders(spark, data_dir), _item_amounts(spark, data_dir))
    revenue_job.export_reports(reports, out, forms=(codec,))
    return spark.read.parquet(revenue_job.report_path(out, "daily_revenue", codec))


def export_revenue_parquet_gzip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the three revenue reports under ``path`` as one gzip Parquet file each, replacing
    earlier ones; return daily revenue read back."""
    return _export_revenue_parquet(spark, data_dir, "gzip", path)


def export_revenue_parquet_snappy(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the three revenue reports under ``path`` as one snappy Parquet file each, replacing
    earlier ones; return daily revenue read back."""
    return _export_revenue_parquet(spark, data_dir, "snappy", path)


def export_price_stats_parquet_snappy(
    spark: SparkSession, data_dir: str, cap=price_stats.DEFAULT_CAP, path: str | None = None
) -> DataFrame:
    """Write the three price reports under ``path`` as one snappy Parquet file each, replacing
    earlier ones; return the first read back."""
    out = path or run_folder(spark, "price-stats-snappy")
    paths = {name: f"{out}/{name}" for name in price_job.REPORT_NAMES}
    products = _products_under(spark, data_dir, cap)
    price_job.export_price_reports(price_job.price_reports(spark, products, cap), paths)
    return spark.read.parquet(paths["category_price_stats"])


def order_revenue_reports_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The whole revenue job: one join, three reports, each written under ``path`` as CSV, gzip and
    snappy Parquet; returns daily revenue as written."""
    out = path or run_folder(spark, "revenue-reports")
    daily, _ = revenue_job.run(spark, _orders(spark, data_dir), _item_amounts(spark, data_dir), out)
    return daily


def product_price_stats_export(
    spark: SparkSession, data_dir: str, cap=price_stats.DEFAULT_CAP, path: str | None = None
) -> DataFrame:
    """The whole price job over the pipe text catalogue: parse, quarantine, three reports as snappy
    Parquet; returns the first."""
    out = path or run_folder(spark, "price-reports")
    paths = {name: f"{out}/{name}" for name in price_job.REPORT_NAMES}
    lines = _lines(spark, data_dir, "product_lines")
    return price_job.run(spark, lines, paths, f"{out}/quarantine", cap)
