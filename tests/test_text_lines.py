"""Parsing the delimited text exports, line by line, including malformed lines."""

import datetime as dt
from decimal import Decimal

from shoplytics.sources.text_lines import (
    checked_order_lines,
    parse_order_lines,
    parse_product_lines,
    quarantine_order_lines,
    quarantine_product_lines,
)

# Made-up export lines, valid and malformed.
ORDER_LINES = [
    ("1,2014-07-01 00:00:00.0,11,COMPLETE", (1, dt.datetime(2014, 7, 1), 11, "COMPLETE")),
    (" 2 ,2014-07-01,+12,pending ", (2, dt.datetime(2014, 7, 1), 12, "pending ")),
    ("3,2014-07-01 12:30:05.25,13,CLOSED,extra,fields", (3, dt.datetime(2014, 7, 1, 12, 30, 5, 250000), 13, "CLOSED")),
    ("4,2014-07-01 00:00:00.0,13,null", (4, dt.datetime(2014, 7, 1), 13, "null")),
    ("5,2014-07-01 00:00:00.0,-7,A,,", (5, dt.datetime(2014, 7, 1), -7, "A")),
    ("order_id,order_date,order_customer_id,order_status", None),
    ("", None),
    ("   ", None),
    ("6,2014-07-01 00:00:00.0,14,", None),
    ("7,2014-07-01 00:00:00.0,14", None),
    ("8,2014-02-30 00:00:00.0,14,COMPLETE", None),
    ("9,0000-00-00 00:00:00.0,14,COMPLETE", None),
    ("10,07/04/2014,14,COMPLETE", None),
    ("11,2014-07-01 24:00:00,14,COMPLETE", None),
    ("null,2014-07-01 00:00:00.0,14,COMPLETE", None),
    ("12,2014-07-01 00:00:00.0,null,COMPLETE", None),
    ("13,2014-07-01 00:00:00.0,1.5,COMPLETE", None),
    ("99999999999999999999,2014-07-01,1,COMPLETE", None),
    ("14,2014-07-01 00:00:00.0,15,,SHIFTED", None),
    ("15, 2014-07-01,15,COMPLETE", None),
]


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_order_lines_split_into_valid_and_quarantined(spark):
    lines = lines_df(spark, [v for v, _ in ORDER_LINES])
    parsed = sorted(tuple(r) for r in parse_order_lines(lines).collect())
    assert parsed == sorted(row for _, row in ORDER_LINES if row)
    bad = quarantine_order_lines(lines).collect()
    assert sorted(r.value for r in bad) == sorted(v for v, row in ORDER_LINES if row is None)
    assert all(r.reason for r in bad)


def test_every_line_lands_exactly_once(spark):
    values = [v for v, _ in ORDER_LINES] * 3
    checked = checked_order_lines(lines_df(spark, values))
    assert checked.count() == len(values)
    assert parse_order_lines(lines_df(spark, values)).count() + quarantine_order_lines(
        lines_df(spark, values)
    ).count() == len(values)


# Made-up catalogue lines, valid and malformed.
PRODUCT_LINES = [
    ("1|2|Trail shoe||59.98|img/1", (1, 2, "Trail shoe", "", Decimal("59.98"), "img/1")),
    (" 2 |-3| Cap, wool |warm|10|img/2|extra", (2, -3, " Cap, wool ", "warm", Decimal("10.00"), "img/2")),
    ("3|4|\"Pro\" bat|ash|-1.005|img/3", (3, 4, '"Pro" bat', "ash", Decimal("-1.01"), "img/3")),
    ("product_id|product_category_id|product_name|product_description|product_price|product_image", None),
    ("", None),
    ("4|2|No image||5.00|", None),
    ("5|2|Bad price||N/A|img/5", None),
    ("6|2|Bad price||12,99|img/6", None),
    ("7|2|Bad price||$15.00|img/7", None),
    ("8|2|Bad price||null|img/8", None),
    ("9|2|Bad price|||img/9", None),
    ("10|2|Pipe|name||5.00|img/10", None),
    ("11|99999999999|Big category||5.00|img/11", None),
    ("12|2|Truncated", None),
]


def test_product_lines_split_into_valid_and_quarantined(spark):
    lines = lines_df(spark, [v for v, _ in PRODUCT_LINES])
    parsed = sorted(tuple(r) for r in parse_product_lines(lines).collect())
    assert parsed == sorted(row for _, row in PRODUCT_LINES if row)
    bad = quarantine_product_lines(lines).collect()
    assert sorted(r.value for r in bad) == sorted(v for v, row in PRODUCT_LINES if row is None)
    assert all(r.reason for r in bad)
