"""Delimited text exports: comma-separated orders and pipe-separated products.

A line is split on its delimiter with trailing empty fields dropped, then each
field is checked against the declared layout. Valid lines become typed rows;
every other line is kept, with a short reason, for a quarantine table instead
of failing the whole load. Checking is a handful of built-in expressions per
line, so it runs inside whole-stage code generation at scan speed.

Order lines, ``order_id,order_date,order_customer_id,order_status``:

* ids are optionally signed decimal integers within 64 bits, spaces around
  them allowed;
* the date is ``YYYY-MM-DD``, optionally followed by one space and
  ``HH:MM:SS`` with an optional fraction, and must name a real date and time;
* the status is not empty and is kept exactly as written;
* fields after the fourth are ignored.

Product lines, ``id|category|name|description|price|image``:

* the id is a 64-bit and the category a 32-bit optionally signed integer,
  spaces around them allowed;
* the price is a plain decimal number (optional sign, digits, optional point
  and digits), rounded half up to cents;
* name, description and image are kept exactly as written;
* fields after the sixth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions import MONEY

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Lines of a text export as a one-column ``value`` DataFrame.

    ``fmt`` is 'text' for plain text files or 'parquet' for a table with a
    ``value`` column; by default a path ending in '.parquet' is Parquet.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "text")
    if fmt == "parquet":
        return spark.read.schema("value string").parquet(path)
    return spark.read.text(path)


def _fields(value: Column, delimiter: str, delimiter_regex: str) -> Column:
    """Split on the delimiter after dropping trailing empty fields."""
    return F.split(F.rtrim(value, F.lit(delimiter)), delimiter_regex, -1)


def _evaluated_once(checked: DataFrame) -> DataFrame:
    """Pass the checked rows through a one-row generator.

    Filters on ``reason`` then apply to the generator's output: Catalyst
    cannot push them below it, so each line is split and checked once
    instead of once per predicate branch.
    """
    return checked.select(F.inline(F.array(F.struct(*checked.columns))))


def _integer(text: Column, spark_type: str) -> Column:
    """The field as an integer of ``spark_type``, or null when it is not one."""
    return F.when(text.rlike(_INTEGER), F.trim(text).try_cast(spark_type))


def checked_order_lines(lines: DataFrame) -> DataFrame:
    """Every order line with its typed fields and ``reason`` (null when valid).

    Columns: value, reason, order_id, order_date, order_customer_id,
    order_status, order_date_text (the date field exactly as written).
    """
    parts = lines.select(
        F.col("value"), _fields(F.col("value"), ",", ",").alias("_f")
    ).select(
        "value",
        F.size("_f").alias("_n"),
        *[F.get(F.col("_f"), i).alias(f"_f{i + 1}") for i in range(4)],
    )
    typed = parts.select(
        "value",
        "_n",
        "_f2",
        _integer(F.col("_f1"), "bigint").alias("order_id"),
        F.when(F.col("_f2").rlike(_DATE_TIME), F.col("_f2").try_cast("timestamp_ntz")).alias("order_date"),
        _integer(F.col("_f3"), "bigint").alias("order_customer_id"),
        F.col("_f4").alias("order_status"),
    )
    reason = (
        F.when(F.trim(F.col("value")) == "", F.lit("blank line"))
        .when(F.col("_n") < 4, F.concat(F.lit("too few fields: "), F.col("_n").cast("string")))
        .when(F.col("order_id").isNull(), F.lit("order_id is not a 64-bit integer"))
        .when(F.col("order_date").isNull(), F.lit("order_date is not a real YYYY-MM-DD[ HH:MM:SS[.f]]"))
        .when(F.col("order_customer_id").isNull(), F.lit("order_customer_id is not a 64-bit integer"))
        .when(F.col("order_status") == "", F.lit("order_status is empty"))
    )
    return _evaluated_once(
        typed.select(
            "value",
            reason.alias("reason"),
            "order_id",
            "order_date",
            "order_customer_id",
            "order_status",
            F.col("_f2").alias("order_date_text"),
        )
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Valid order lines as typed orders; repeated lines give repeated rows."""
    return checked_order_lines(lines).where(F.col("reason").isNull()).select(
        "order_id", "order_date", "order_customer_id", "order_status"
    )


def quarantine_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines that fail the layout, exactly as read, with the reason."""
    return checked_order_lines(lines).where(F.col("reason").isNotNull()).select("value", "reason")


def checked_product_lines(lines: DataFrame) -> DataFrame:
    """Every catalogue line with its typed fields and ``reason`` (null when valid)."""
    parts = lines.select(
        F.col("value"), _fields(F.col("value"), "|", r"\|").alias("_f")
    ).select(
        "value",
        F.size("_f").alias("_n"),
        *[F.get(F.col("_f"), i).alias(f"_f{i + 1}") for i in range(6)],
    )
    typed = parts.select(
        "value",
        "_n",
        _integer(F.col("_f1"), "bigint").alias("product_id"),
        _integer(F.col("_f2"), "int").alias("product_category_id"),
        F.col("_f3").alias("product_name"),
        F.col("_f4").alias("product_description"),
        F.col("_f5").rlike(_PLAIN_DECIMAL).alias("_price_ok"),
        F.when(F.col("_f5").rlike(_PLAIN_DECIMAL), F.col("_f5").try_cast(MONEY)).alias("product_price"),
        F.col("_f6").alias("product_image"),
    )
    reason = (
        F.when(F.trim(F.col("value")) == "", F.lit("blank line"))
        .when(F.col("_n") < 6, F.concat(F.lit("too few fields: "), F.col("_n").cast("string")))
        .when(F.col("product_id").isNull(), F.lit("product_id is not a 64-bit integer"))
        .when(F.col("product_category_id").isNull(), F.lit("product_category_id is not a 32-bit integer"))
        .when(~F.col("_price_ok"), F.lit("product_price is not a plain decimal number"))
        .when(F.col("product_price").isNull(), F.lit("product_price is out of range"))
    )
    return _evaluated_once(
        typed.select(
            "value",
            reason.alias("reason"),
            "product_id",
            "product_category_id",
            "product_name",
            "product_description",
            "product_price",
            "product_image",
        )
    )


PRODUCT_LINE_COLUMNS = [
    "product_id",
    "product_category_id",
    "product_name",
    "product_description",
    "product_price",
    "product_image",
]


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Valid catalogue lines as typed products; repeated lines give repeated rows."""
    return checked_product_lines(lines).where(F.col("reason").isNull()).select(*PRODUCT_LINE_COLUMNS)


def quarantine_product_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines that fail the declared schema, exactly as read, with the reason."""
    return checked_product_lines(lines).where(F.col("reason").isNotNull()).select("value", "reason")
