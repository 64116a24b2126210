"""The revenue job: daily revenue three ways, each exported three ways.

Orders and items are joined once: the per-order revenue table is written to
the shared checkpoint folder, and the three reports -- daily revenue,
daily revenue in SQL, revenue per exact timestamp -- are small regroupings
of it. Each report is then written as headerless CSV text, gzip Parquet and
snappy Parquet, one file per report and form.

Run it standalone::

    python -m shoplytics.plans.revenue_job --orders ORDERS --items ITEMS --output OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators.joins import order_revenue
from shoplytics.operators.order_counts import order_count
from shoplytics.operators.revenue import daily_revenue_over, revenue_by_timestamp_over
from shoplytics.plans.sql_reports import daily_revenue_sql_over
from shoplytics.session import reliable_checkpoint
from shoplytics.sinks.exports import write_csv_report, write_parquet_report
from shoplytics.sources.tables import load_order_items, load_shop_orders

REPORT_NAMES = ("daily_revenue", "daily_revenue_sql", "revenue_by_timestamp")
MONEY_COLUMNS = ("total_amount", "order_total")
FORMS = ("csv", "gzip", "snappy")


def revenue_reports(spark: SparkSession, orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """The three revenue reports over one shared, checkpointed join."""
    per_order = reliable_checkpoint(order_revenue(orders, items))
    return {
        "daily_revenue": daily_revenue_over(per_order),
        "daily_revenue_sql": daily_revenue_sql_over(spark, per_order),
        "revenue_by_timestamp": revenue_by_timestamp_over(per_order),
    }


def report_path(out_dir: str, report: str, form: str) -> str:
    return f"{out_dir.rstrip('/')}/{form}/{report}"


def export_reports(reports: dict[str, DataFrame], out_dir: str, forms=FORMS) -> dict[str, str]:
    """Write every report in every form; returns the folder of each (report, form).

    CSV folders must not exist yet; Parquet folders are replaced.
    """
    written = {}
    for name, report in reports.items():
        report = report.cache()
        for form in forms:
            path = report_path(out_dir, name, form)
            if form == "csv":
                write_csv_report(report, path, MONEY_COLUMNS)
            else:
                write_parquet_report(report, path, codec=form)
            written[f"{name}/{form}"] = path
        report.unpersist()
    return written


def run(spark: SparkSession, orders: DataFrame, items: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Compute and export the three reports; returns the daily report as
    written and the number of order rows (repeats included)."""
    reports = revenue_reports(spark, orders, items)
    export_reports(reports, out_dir)
    rows = order_count(orders).first()["order_count"]
    return spark.read.parquet(report_path(out_dir, "daily_revenue", "snappy")), rows


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Daily revenue reports: compute and export.")
    parser.add_argument("--orders", required=True, help="typed order export (Parquet)")
    parser.add_argument("--items", required=True, help="typed order item export (Parquet)")
    parser.add_argument("--output", required=True, help="folder for the nine exports")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("revenue-reports").getOrCreate()
    orders = load_shop_orders(spark, args.orders)
    items = load_order_items(spark, args.items)
    daily, rows = run(spark, orders, items, args.output)
    print(f"orders read: {rows}; reports written under {args.output}")
    # A file of one part keeps the report's order.
    daily.show(20, truncate=False)


if __name__ == "__main__":
    main()
