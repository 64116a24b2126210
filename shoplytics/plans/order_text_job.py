"""The order text job: four order count reports from the comma text export.

Lines are checked against the fixed four-field layout once; malformed lines
go to a quarantine folder with a reason, and the valid lines feed four
reports printed as text lines:

* status: ``S - n`` per exact status text, most lines first;
* daily: ``D - n - S`` for lines whose date text begins with the month,
  D the date field exactly as written;
* monthly and yearly: ``P  T  (S,n)``, P the first 7 or 4 characters of the
  date field and T the valid lines in P.

Run it standalone::

    python -m shoplytics.plans.order_text_job --lines ORDERS --quarantine BAD [--month 2014-07]
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.functions import text_or_null
from shoplytics.operators.numbering import number_rows
from shoplytics.session import reliable_checkpoint
from shoplytics.sources.text_lines import checked_order_lines, read_lines

DEFAULT_MONTH = "2014-07"


def line_counts(valid: DataFrame) -> DataFrame:
    """Valid lines counted per (date field as written, status): every report
    below is a regrouping of these counts. Columns: date_text, order_status, n."""
    return valid.groupBy(F.col("order_date_text").alias("date_text"), "order_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def text_report_lines(counts: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """The four reports from ``line_counts`` as (report, line_no, line). The
    reports share one sort and are numbered per report without funnelling a
    report through one task."""
    none_count = F.lit(None).cast("bigint")
    sep = F.lit(" - ")
    status = counts.groupBy("order_status").agg(F.sum("n").alias("n"))
    daily = counts.where(F.startswith(F.col("date_text"), F.lit(month + "-")))

    def period_rows(width: int, report: str) -> DataFrame:
        per = counts.groupBy(F.substring("date_text", 1, width).alias("period"), "order_status").agg(
            F.sum("n").alias("n")
        )
        per = per.withColumn("total", F.sum("n").over(Window.partitionBy("period")))
        line = F.concat(
            F.col("period"),
            F.lit("  "),
            F.col("total").cast("string"),
            F.lit("  ("),
            text_or_null("order_status"),
            F.lit(","),
            F.col("n").cast("string"),
            F.lit(")"),
        )
        return per.select(
            F.lit(report).alias("report"), none_count.alias("_n"), F.col("period").alias("_k"), "order_status", line.alias("line")
        )

    rows = (
        status.select(
            F.lit("status").alias("report"),
            F.col("n").alias("_n"),
            F.lit(None).cast("string").alias("_k"),
            "order_status",
            F.concat(text_or_null("order_status"), sep, F.col("n").cast("string")).alias("line"),
        )
        .unionByName(
            daily.select(
                F.lit("daily").alias("report"),
                none_count.alias("_n"),
                F.col("date_text").alias("_k"),
                "order_status",
                F.concat(F.col("date_text"), sep, F.col("n").cast("string"), sep, text_or_null("order_status")).alias(
                    "line"
                ),
            )
        )
        .unionByName(period_rows(7, "monthly"))
        .unionByName(period_rows(4, "yearly"))
    )
    order = [F.col("_n").desc_nulls_last(), F.col("_k").desc_nulls_last(), F.col("order_status").asc_nulls_first()]
    return number_rows(rows, order, within="report").select("report", "line_no", "line")


def run(spark: SparkSession, lines: DataFrame, quarantine: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Append malformed lines to ``quarantine`` and return the report lines.

    Lines are parsed once: the checked lines stay persisted while the
    quarantine is written and the valid lines are counted per (date text,
    status). Only those counts are checkpointed; the four reports are
    regroupings of them.
    """
    checked = checked_order_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("reason").isNotNull()).select("value", "reason").write.mode("append").parquet(quarantine)
        counts = reliable_checkpoint(line_counts(checked.where(F.col("reason").isNull())))
    finally:
        checked.unpersist()
    return text_report_lines(counts, month)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Order count reports from the comma text order export.")
    parser.add_argument("--lines", required=True, help="comma text orders: text files, or Parquet with a value column")
    parser.add_argument("--quarantine", required=True, help="folder that receives malformed lines")
    parser.add_argument("--month", default=DEFAULT_MONTH, help="month of the daily report, YYYY-MM")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("order-text-reports").getOrCreate()
    report = run(spark, read_lines(spark, args.lines), args.quarantine, args.month)
    for row in report.orderBy("report", "line_no").toLocalIterator():
        print(f"{row['report']}\t{row['line']}")


if __name__ == "__main__":
    main()
