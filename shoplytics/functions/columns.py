"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Money columns are exact decimals with two places once loaded.
MONEY = "decimal(18,2)"

# The epoch as a wall-clock timestamp without zone; adding milliseconds to it
# gives the UTC wall-clock time of an epoch value whatever the session zone.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A 32-bit float amount rounded half up to cents, as an exact decimal.

    The float is widened to double first, so the rounding sees its exact
    binary value; null stays null and negative amounts stay negative. A value
    that is not a finite amount (NaN, infinity) becomes null.
    """
    return col_of(c).cast("double").try_cast(MONEY)


def cents(c: Column | str, source_type: DataType) -> Column:
    """An amount as whole cents (``bigint``), rounded half away from zero.

    For a 32-bit float the product with 100 is exact in a double, so the
    result is exactly the float rounded half up to cents, the same value as
    ``money``, at integer speed; decimals are rounded to two places first.
    """
    c = col_of(c)
    if isinstance(source_type, DecimalType):
        return (F.round(c, 2) * 100).cast("bigint")
    scaled = F.abs(c.cast("double")) * 100
    whole = F.floor(scaled + 0.5)
    # A value that ``money`` cannot hold either (NaN, infinity, 17 digits or more) is unknown, like null.
    finite = ~F.isnan(c) & (scaled < 1e18)
    return F.when(finite, F.when(c < 0, -whole).otherwise(whole)).cast("bigint")


def sum_cents(c: Column | str) -> Column:
    """The exact sum of whole cents (``bigint``) as ``decimal(38,0)``, however large.

    The upper and lower halves of the amounts are summed apart, each at integer
    speed and far from the limit of its type.
    """
    upper, lower = cents_halves(c)
    return sum_halves(upper, lower)


def cents_halves(c: Column | str) -> tuple[Column, Column]:
    """Whole cents as an upper and a lower half, whose sums stay far from the limit of their type."""
    c = col_of(c)
    return F.shiftright(c, 30), c.bitwiseAND((1 << 30) - 1)


def sum_halves(upper: Column | str, lower: Column | str) -> Column:
    """The exact sum of the amounts that ``cents_halves`` took apart, as ``decimal(38,0)``."""
    return (F.sum(upper).cast("decimal(20,0)") * F.lit(1 << 30) + F.sum(lower)).cast("decimal(38,0)")


def cents_to_money(c: Column | str, precision: int = 38) -> Column:
    """Whole cents back to an exact two-place decimal."""
    return (col_of(c).cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")


def cents_to_double(c: Column | str) -> Column:
    """Whole cents as a double: the double nearest the exact amount."""
    return col_of(c).cast("double") / 100


def epoch_millis_to_utc(c: Column | str) -> Column:
    """Epoch milliseconds to the UTC wall-clock time (``timestamp_ntz``).

    Pure arithmetic on a zone-less timestamp: milliseconds are kept, 0 is
    1970-01-01 00:00:00, null stays null, and the session zone plays no part.
    """
    return F.timestamp_add("MILLISECOND", col_of(c), F.to_timestamp_ntz(F.lit(_EPOCH_NTZ)))


def local_date(ts_utc: Column | str, tz: str = "UTC") -> Column:
    """Calendar date, in zone ``tz``, of a UTC wall-clock timestamp."""
    ts = col_of(ts_utc)
    if tz != "UTC":
        ts = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    return F.to_date(ts)


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' of a zone-less timestamp; null stays null."""
    return F.substring(F.to_date(col_of(ts)).cast("string"), 1, 7)


def year_key(ts: Column | str) -> Column:
    """'yyyy' of a zone-less timestamp; null stays null."""
    return F.substring(F.to_date(col_of(ts)).cast("string"), 1, 4)


def month_bounds_millis(month: str) -> tuple[int, int]:
    """Epoch milliseconds of the first instant of ``month`` ('YYYY-MM') and of the next month, in UTC."""
    import datetime as dt

    year, mon = (int(p) for p in month.split("-"))
    start = dt.datetime(year, mon, 1, tzinfo=dt.timezone.utc)
    nxt = dt.datetime(year + (mon == 12), mon % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return int(start.timestamp() * 1000), int(nxt.timestamp() * 1000)


def timestamp_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss', followed by '.SSS' only when the milliseconds are not zero."""
    ts = col_of(ts)
    base = F.substring(ts.cast("string"), 1, 19)
    millis = (F.date_part(F.lit("SECOND"), ts) * 1000).cast("bigint") % 1000
    return F.when(millis == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(millis.cast("string"), 3, "0"))
    )


def text_or_null(c: Column | str) -> Column:
    """A value as text, with null printed as 'null'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def csv_field(c: Column | str) -> Column:
    """One CSV field: quoted with inner quotes doubled when it holds a comma,
    double quote or line break; otherwise as is, spaces kept; null is empty."""
    s = col_of(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(s.rlike('[,"\r\n]'), quoted).otherwise(s)


def rounded_mean_cents(sum_cents: Column, n: Column) -> Column:
    """Mean of integer cents over ``n`` rows, rounded half away from zero to a cent,
    as an exact decimal of dollars. Integer arithmetic, so no intermediate rounding."""
    two_n = n.cast("decimal(20,0)") * 2
    twice = F.abs(sum_cents).cast("decimal(30,0)") * 2 + n
    # (twice - twice mod 2n) is a multiple of 2n, so this quotient is an exact integer.
    magnitude = ((twice - F.pmod(twice, two_n)) / two_n).cast("decimal(30,0)")
    cents = F.when(sum_cents < 0, -magnitude).otherwise(magnitude)
    return (cents / 100).cast(MONEY)
