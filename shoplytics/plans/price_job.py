"""The price job: category price statistics three ways from the text catalogue.

The pipe-separated catalogue is parsed under its declared six-field schema;
malformed lines go to a quarantine folder with a reason instead of failing
the load. The checked lines are kept persisted while category price
statistics are computed three ways -- distinct products with a rounded mean,
the same in SQL, and row counts with an unrounded mean -- and each is
written as one snappy Parquet file, replacing earlier output.

Run it standalone::

    python -m shoplytics.plans.price_job --lines CATALOGUE --output OUT --quarantine BAD [--cap 100]
    python -m shoplytics.plans.price_job --lines CATALOGUE --quarantine BAD \
        --category-price-stats A --category-price-stats-sql B --category-price-stats-rows C
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators.price_stats import DEFAULT_CAP, category_price_stats, category_price_stats_rows
from shoplytics.plans.sql_reports import category_price_stats_sql
from shoplytics.sinks.exports import write_parquet_report
from shoplytics.sources.text_lines import PRODUCT_LINE_COLUMNS, checked_product_lines, read_lines

REPORT_NAMES = ("category_price_stats", "category_price_stats_sql", "category_price_stats_rows")


def price_reports(spark: SparkSession, products: DataFrame, cap=DEFAULT_CAP) -> dict[str, DataFrame]:
    """The three price statistics reports over the same products."""
    return {
        "category_price_stats": category_price_stats(products, cap),
        "category_price_stats_sql": category_price_stats_sql(spark, products, cap),
        "category_price_stats_rows": category_price_stats_rows(products, cap),
    }


def export_price_reports(reports: dict[str, DataFrame], paths: dict[str, str]) -> None:
    """Write each report to its own folder as one snappy Parquet file, replacing old output."""
    if len(set(paths.values())) != len(paths):
        raise ValueError("each report needs its own output folder")
    for name, report in reports.items():
        write_parquet_report(report, paths[name], codec="snappy")


def run(spark: SparkSession, lines: DataFrame, paths: dict[str, str], quarantine: str, cap=DEFAULT_CAP) -> DataFrame:
    """Parse, quarantine, compute and export; returns ``category_price_stats``
    as written.

    Lines are checked once: the checked lines stay persisted while the
    quarantine and the three reports are written, and the returned report is
    read back from its own file, so nothing is parsed twice.
    """
    checked = checked_product_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("reason").isNotNull()).select("value", "reason").write.mode("append").parquet(quarantine)
        products = checked.where(F.col("reason").isNull()).select(*PRODUCT_LINE_COLUMNS)
        export_price_reports(price_reports(spark, products, cap), paths)
    finally:
        checked.unpersist()
    return spark.read.parquet(paths["category_price_stats"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Category price statistics from the pipe text catalogue.")
    parser.add_argument("--lines", required=True, help="pipe text catalogue: text files, or Parquet with a value column")
    parser.add_argument("--output", help="folder holding one subfolder per report")
    for name in REPORT_NAMES:
        parser.add_argument(f"--{name.replace('_', '-')}", dest=name, help=f"folder for {name} (overrides --output)")
    parser.add_argument("--quarantine", required=True, help="folder that receives malformed lines")
    parser.add_argument("--cap", default=str(DEFAULT_CAP), help="keep prices strictly below this")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("price-statistics").getOrCreate()
    paths = {name: getattr(args, name) or (args.output and f"{args.output.rstrip('/')}/{name}") for name in REPORT_NAMES}
    if not all(paths.values()):
        parser.error("give --output or a folder for every report")
    stats = run(spark, read_lines(spark, args.lines), paths, args.quarantine, args.cap)
    stats.show(100, truncate=False)


if __name__ == "__main__":
    main()
