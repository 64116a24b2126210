"""Property tests: Spark expressions against plain-Python statements of the same rules."""

import re
import struct
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shoplytics.functions import cents, money, rounded_mean_cents
from shoplytics.sources.text_lines import checked_order_lines

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def half_up_cents(value: float) -> int:
    """The exact binary value of the float, rounded half away from zero to cents."""
    return int((Decimal(value) * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))


amounts = st.lists(
    st.one_of(
        st.floats(min_value=-100_000, max_value=100_000, allow_nan=False, width=32),
        st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda c: float32(c / 100)),
        st.integers(min_value=-1000, max_value=1000).map(lambda c: float32(c / 100 + 0.005)),
    ),
    min_size=1,
    max_size=300,
)


@SETTINGS
@given(values=amounts)
def test_cents_and_money_round_the_stored_float_half_up(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x float")
    rows = df.select("x", cents("x", FloatType()).alias("c"), money("x").alias("m")).collect()
    for row in rows:
        expected = half_up_cents(row.x)
        assert row.c == expected
        assert row.m == Decimal(expected) / 100


@SETTINGS
@given(groups=st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**7)), min_size=1, max_size=50))
def test_rounded_mean_is_exact(spark, groups):
    df = spark.createDataFrame(groups, "s long, n long")
    got = [r.m for r in df.select(rounded_mean_cents(F.col("s"), F.col("n")).alias("m")).collect()]
    for (s, n), m in zip(groups, got):
        magnitude = (Decimal(abs(s)) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert m == Decimal(int(magnitude) * (-1 if s < 0 else 1)) / 100, (s, n)


INTEGER = re.compile(r" *[+-]?[0-9]+ *")
DATE_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?")


def valid_order_line(line: str) -> bool:
    """The layout rule, stated directly: split on ',', drop trailing empty fields, check four fields."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 4:
        return False
    for i in (0, 2):
        if not INTEGER.fullmatch(fields[i]) or not -(2**63) <= int(fields[i].strip()) < 2**63:
            return False
    if not DATE_TIME.fullmatch(fields[1]):
        return False
    try:
        datetime.strptime(fields[1][:19], "%Y-%m-%d %H:%M:%S" if len(fields[1]) > 10 else "%Y-%m-%d")
    except ValueError:
        return False
    return fields[3] != ""


field_texts = st.sampled_from(
    ["1", " 2 ", "+3", "-4", "x", "", " ", "null", "99999999999999999999", "1.5",
     "2014-07-01", "2014-07-01 12:30:00", "2014-07-01 12:30:00.0", "2014-02-30", "0000-00-00",
     "2014-07-01 24:00:00", "07/04/2014", "COMPLETE", "closed ", "a,b"]
)
lines = st.lists(field_texts, min_size=0, max_size=6).map(",".join)


@SETTINGS
@given(values=st.lists(lines, min_size=1, max_size=200))
def test_order_line_rule_matches_its_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.reason is None for r in checked_order_lines(df).collect()]
    assert got == [valid_order_line(v) for v in values]


PLAIN_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def valid_product_line(line: str) -> bool:
    """The catalogue rule, stated directly: split on '|', drop trailing empty fields, check six fields."""
    fields = line.split("|")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 6:
        return False
    if not INTEGER.fullmatch(fields[0]) or not -(2**63) <= int(fields[0].strip()) < 2**63:
        return False
    if not INTEGER.fullmatch(fields[1]) or not -(2**31) <= int(fields[1].strip()) < 2**31:
        return False
    return bool(PLAIN_DECIMAL.fullmatch(fields[4]))


product_fields = st.sampled_from(
    ["1", " 2 ", "-3", "3000000000", "x", "", "Shoe", "Cap, wool", '"Pro"', "9.99", "10", "-0.5", "N/A",
     "12,99", "$15.00", "null", "img/1", "1.", ".5"]
)
product_lines = st.lists(product_fields, min_size=0, max_size=8).map("|".join)


@SETTINGS
@given(values=st.lists(product_lines, min_size=1, max_size=200))
def test_product_line_rule_matches_its_statement(spark, values):
    from shoplytics.sources.text_lines import checked_product_lines

    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.reason is None for r in checked_product_lines(df).collect()]
    assert got == [valid_product_line(v) for v in values]


def test_cents_treat_non_finite_amounts_as_unknown(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (-float("inf"),), (None,), (1.5,)], "x float")
    assert [r.c for r in df.select(cents("x", FloatType()).alias("c")).collect()] == [None, None, None, None, 150]
    assert [r.m for r in df.select(money("x").alias("m")).collect()] == [None, None, None, None, Decimal("1.50")]
