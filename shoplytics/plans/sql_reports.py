"""Reports written in Spark SQL.

The SQL text lives beside this module; tables are passed as DataFrames and
bound to the query by ``spark.sql``, and parameters travel as named
arguments, so no view names leak into the session and no value is spliced
into the text. Catalyst plans the SQL exactly as it plans the DataFrame
reports.
"""

from __future__ import annotations

from decimal import Decimal
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators.joins import order_revenue


def sql_text(name: str) -> str:
    return resources.files("shoplytics.plans").joinpath("spark_sql", f"{name}.sql").read_text()


def daily_revenue_sql_over(spark: SparkSession, per_order: DataFrame) -> DataFrame:
    """Daily revenue per status (UTC days) in SQL over a per-order revenue
    table, ``total_amount`` as decimal(10,2), null where the exact sum does
    not fit. Columns: order_formatted_date, order_status, total_amount,
    total_orders."""
    return spark.sql(sql_text("daily_revenue_report"), per_order=per_order)


def daily_revenue_sql(spark: SparkSession, orders: DataFrame, items: DataFrame) -> DataFrame:
    """The SQL daily revenue report over canonical orders and items."""
    return daily_revenue_sql_over(spark, order_revenue(orders, items))


def category_price_stats_sql(spark: SparkSession, products: DataFrame, cap=100) -> DataFrame:
    """Category price statistics in SQL, mean as decimal(10,2).

    Columns: product_category_id, maximum_price, total_products,
    average_price, minimum_price.
    """
    return spark.sql(
        sql_text("category_price_stats_report"), args={"cap": Decimal(str(cap))}, products=products
    )


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the exports of ``data_dir`` as temporary views for ad-hoc SQL.

    Views, each named with ``prefix``: ``shop_orders``, ``order_items`` and
    ``products`` in their canonical schemas (UTC order times, money as exact
    decimals), ``order_lines`` and ``product_lines`` parsed (valid lines
    only), and ``order_revenue``, one row per order with its item revenue in
    whole cents. Views are lazy: each query plans from the files, so filters
    and column pruning still reach the scans. Returns the view names.
    """
    from shoplytics.sources import tables, text_lines

    def lines(name: str) -> DataFrame:
        return text_lines.read_lines(spark, tables.table_path(data_dir, name), "parquet")

    orders = tables.canonical_orders(tables.read_table(spark, data_dir, "shop_orders"))
    items = tables.canonical_items(tables.read_table(spark, data_dir, "order_items"))
    views = {
        "shop_orders": orders,
        "order_items": items,
        "products": tables.canonical_products(tables.read_table(spark, data_dir, "products")),
        "order_lines": text_lines.parse_order_lines(lines("order_lines")),
        "product_lines": text_lines.parse_product_lines(lines("product_lines")),
        "order_revenue": order_revenue(orders, tables.read_table(spark, data_dir, "order_items")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]
