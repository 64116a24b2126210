"""Report exports: headerless CSV text and compressed Parquet.

Each report is written as a single file in report order. Its sort runs in
parallel; every row then carries its place to the one writer task, which only
merges the sorted parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions import csv_field
from shoplytics.operators.numbering import number_rows


def csv_lines(report: DataFrame, money_columns: tuple[str, ...] = ()) -> DataFrame:
    """Each row as one CSV line (``value``): fields joined by ',', quoted only
    when they hold a comma, double quote or line break, null as empty.

    ``money_columns`` are printed with exactly two decimals, no grouping.
    """
    fields = [
        csv_field(F.col(c).cast("decimal(38,2)") if c in money_columns else F.col(c)) for c in report.columns
    ]
    return report.select(F.concat_ws(",", *fields).alias("value"))


def in_one_part(report: DataFrame) -> DataFrame:
    """The rows of a sorted ``report`` in one partition, in the same order.

    Rows reach a single task in any order of their partitions, so they are
    ordered there by their place: partition first, then row.
    """
    placed = report.withColumn("_place", F.monotonically_increasing_id())
    return placed.repartition(1).sortWithinPartitions("_place").drop("_place")


def write_csv_report(report: DataFrame, path: str, money_columns: tuple[str, ...] = ()) -> None:
    """Write ``report`` as headerless CSV text, one file, rows in report order.

    Fails without writing when ``path`` exists.
    """
    in_one_part(csv_lines(report, money_columns)).write.mode("errorifexists").text(path)


def write_parquet_report(report: DataFrame, path: str, codec: str = "snappy", mode: str = "overwrite") -> None:
    """Write ``report`` as one Parquet file compressed with ``codec``,
    replacing earlier output at ``path`` by default."""
    in_one_part(report).write.mode(mode).option("compression", codec).parquet(path)


def read_lines_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written text report as (line_no, value), numbered in file order."""
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("_pos"), "value")
    return number_rows(lines, [F.col("_pos")]).select("line_no", "value")


def data_files(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Data files Spark reads back from an output folder (markers and checksums excluded)."""
    return sorted(spark.read.format(fmt).load(path).inputFiles())
