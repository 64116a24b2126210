"""Order counts per status and period, and the text lines the reports print.

Counts are partially aggregated before their shuffle, so a hot status or
period costs one row per task. Period totals are a window over the already
aggregated (period, status) rows, a handful per period, instead of a second
scan joined back to the detail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import month_key, text_or_null, timestamp_text, year_key
from shoplytics.operators.numbering import number_rows


def order_count(orders: DataFrame) -> DataFrame:
    """One row: ``order_count``, all order rows, repeats and nulls included."""
    return orders.agg(F.count(F.lit(1)).alias("order_count"))


def status_counts(orders: DataFrame) -> DataFrame:
    """Orders per exact status text, unsorted. Columns: order_status, order_count."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per exact status text, largest first, then status by code point
    (null first). Columns: order_status, order_count."""
    return status_counts(orders).orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_first())


def period_counts(orders: DataFrame, period: Column) -> DataFrame:
    """Orders per (period, status) with the period's total across statuses, unsorted.

    Columns: period, period_orders, order_status, order_count.
    """
    return period_sums(orders.withColumn("n", F.lit(1)), period)


def period_sums(counted: DataFrame, period: Column) -> DataFrame:
    """As ``period_counts``, over rows that stand for ``n`` orders each."""
    counts = counted.groupBy(period.alias("period"), "order_status").agg(F.sum("n").alias("order_count"))
    with_total = counts.withColumn(
        "period_orders", F.sum("order_count").over(Window.partitionBy("period"))
    )
    return with_total.select("period", "period_orders", "order_status", "order_count")


def _by_period(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("period").desc_nulls_last(), F.col("order_status").asc_nulls_first())


def period_status_counts(orders: DataFrame, period: Column) -> DataFrame:
    """``period_counts`` ordered by period descending (null last), then
    status ascending (null first)."""
    return _by_period(period_counts(orders, period))


def monthly_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per month ('yyyy-MM', null for a null date) and status, with month totals."""
    return period_status_counts(orders, month_key("order_date"))


def yearly_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per year ('yyyy', null for a null date) and status, with year totals."""
    return period_status_counts(orders, year_key("order_date"))


def order_time_counts(orders: DataFrame, month: str = "2014-07") -> DataFrame:
    """Orders per exact order time and status within ``month``, unsorted.

    Columns: order_date, period_orders, order_status, order_count.
    """
    in_month = orders.where(month_key("order_date") == F.lit(month))
    counted = period_counts(in_month, F.col("order_date"))
    return counted.select(F.col("period").alias("order_date"), "period_orders", "order_status", "order_count")


def daily_status_counts(orders: DataFrame, month: str = "2014-07") -> DataFrame:
    """Orders per exact order time and status within ``month`` ('YYYY-MM'),
    with the total for that order time. Null dates are out.

    Columns: order_date timestamp_ntz, period_orders, order_status,
    order_count; ordered by order time descending then status.
    """
    return order_time_counts(orders, month).orderBy(
        F.col("order_date").desc_nulls_last(), F.col("order_status").asc_nulls_first()
    )


def report_lines(orders: DataFrame, month: str = "2014-07", month_orders: DataFrame | None = None) -> DataFrame:
    """The four order reports over ``orders`` as printed lines: (report, line_no, line).

    * status: ``S - n``
    * daily: ``T - n - S`` with T the order time text
    * monthly, yearly: ``P  T  (S,n)`` with two spaces, T the period total

    ``null`` prints as 'null'. ``line_no`` numbers each report's lines from 1
    in that report's order. The four reports share one sort: each fills only
    the sort columns of its own order (count, order time or period, then
    status) and leaves the others null, and numbering restarts per report.
    ``month_orders`` may supply the orders already narrowed to ``month`` (for
    example by a filter the scan can use); by default ``orders`` is filtered.
    """
    # One count per month and status also adds up to the years and to all time.
    by_month = orders.groupBy(month_key("order_date").alias("month"), "order_status").agg(F.count(F.lit(1)).alias("n"))
    status = by_month.groupBy("order_status").agg(F.sum("n").alias("order_count"))
    daily = order_time_counts(orders if month_orders is None else month_orders, month)
    monthly = period_sums(by_month, F.col("month"))
    yearly = period_sums(by_month, F.substring("month", 1, 4))
    sep = F.lit(" - ")
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_text = F.lit(None).cast("string")
    none_count = F.lit(None).cast("bigint")

    def period_line(df: DataFrame) -> Column:
        return F.concat(
            text_or_null("period"),
            F.lit("  "),
            F.col("period_orders").cast("string"),
            F.lit("  ("),
            text_or_null("order_status"),
            F.lit(","),
            F.col("order_count").cast("string"),
            F.lit(")"),
        )

    rows = [
        status.select(
            F.lit("status").alias("report"),
            F.col("order_count").alias("_n"),
            none_ts.alias("_t"),
            none_text.alias("_p"),
            F.col("order_status").alias("_s"),
            F.concat(text_or_null("order_status"), sep, F.col("order_count").cast("string")).alias("line"),
        ),
        daily.select(
            F.lit("daily").alias("report"),
            none_count.alias("_n"),
            F.col("order_date").alias("_t"),
            none_text.alias("_p"),
            F.col("order_status").alias("_s"),
            F.concat(
                timestamp_text("order_date"), sep, F.col("order_count").cast("string"), sep, text_or_null("order_status")
            ).alias("line"),
        ),
    ] + [
        df.select(
            F.lit(name).alias("report"),
            none_count.alias("_n"),
            none_ts.alias("_t"),
            F.col("period").alias("_p"),
            F.col("order_status").alias("_s"),
            period_line(df).alias("line"),
        )
        for name, df in (("monthly", monthly), ("yearly", yearly))
    ]
    lines = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
    order = [
        F.col("_n").desc_nulls_last(),
        F.col("_t").desc_nulls_last(),
        F.col("_p").desc_nulls_last(),
        F.col("_s").asc_nulls_first(),
    ]
    return number_rows(lines, order, within="report").select("report", "line_no", "line")
