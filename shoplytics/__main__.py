"""Run one report over a folder of Parquet exports.

    python -m shoplytics REPORT DATA_DIR [--set NAME=VALUE ...] [--output PATH]
                         [--format parquet|csv|snappy|gzip] [--show N]

REPORT is any function of ``shoplytics.plans.table_reports`` (for example
``daily_revenue`` or ``category_price_stats``); ``--list`` prints them.
``--set`` passes a report parameter, such as ``month=2014-07``, ``cap=100``,
``tz=Europe/Madrid`` or ``n=20``. Without ``--output`` the first ``--show``
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shoplytics.plans import table_reports
from shoplytics.sinks.exports import write_csv_report, write_parquet_report

# Report columns that hold money in cents, printed in CSV with exactly two decimals.
MONEY_COLUMNS = (
    "total_amount", "order_total", "month_amount", "year_amount",
    "max_price", "min_price", "maximum_price", "minimum_price", "average_price",
)


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(table_reports, inspect.isfunction)
        if fn.__module__ == table_reports.__name__ and not name.startswith("_")
    )


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if value.lstrip("-").isdigit():
        return name, int(value)
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplytics", description="Run one report over a folder of exports.")
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("data_dir", nargs="?", help="folder holding NAME.parquet exports")
    parser.add_argument("--output", help="write the report here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "snappy", "gzip", "csv"])
    parser.add_argument("--show", type=int, default=50, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="report parameter")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(report_names()))
        return
    if args.report not in report_names() or not args.data_dir:
        parser.error(f"unknown report or missing folder; one of: {', '.join(report_names())}")
    spark = SparkSession.builder.appName(f"shoplytics-{args.report}").getOrCreate()
    params = dict(_parameter(text) for text in args.set)
    report = getattr(table_reports, args.report)(spark, args.data_dir, **params)
    if args.output is None:
        report.show(args.show, truncate=False)
    elif args.format == "csv":
        money = tuple(c for c in report.columns if c in MONEY_COLUMNS)
        if args.report in ("category_price_stats", "export_price_stats_parquet_snappy", "product_price_stats_export"):
            money += ("avg_price",)
        write_csv_report(report, args.output, money)
    else:
        write_parquet_report(report, args.output, codec="snappy" if args.format == "parquet" else args.format)


if __name__ == "__main__":
    main()
