"""How many units of each product to expect in the coming months."""

from __future__ import annotations

import datetime as dt
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.session import reliable_checkpoint

# Each month counts this much of the month after it.
FADE = 0.9

# A month that sold this many times as much as the months around it is exceptional.
EXCEPTIONAL = 2


def later_month(month: dt.date, n: int) -> dt.date:
    """The first day of the ``n``-th month after ``month``."""
    count = month.year * 12 + month.month - 1 + n
    return dt.date(count // 12, count % 12 + 1, 1)


def month_weights(totals: dict[dt.date, int]) -> dict[dt.date, float]:
    """The share of each month's units in the forecast, given the units that the whole shop sold.

    Shares fade with age and add up to 1 over all months, those without sales
    included. An exceptional month, such as one with a single bulk order, is
    scaled down to what the three months on either side typically sold.
    """
    latest, first = max(totals), min(totals)
    months = (latest.year - first.year) * 12 + latest.month - first.month + 1
    whole = sum(FADE**age for age in range(months))
    weights = {}
    for age in range(months):
        month = later_month(latest, -age)
        near = [totals.get(later_month(month, n), 0) for n in range(-3, 4) if first <= later_month(month, n) <= latest]
        usual, sold = median(near), totals.get(month, 0)
        scale = usual / sold if 0 < EXCEPTIONAL * usual < sold else 1.0
        weights[month] = FADE**age / whole * scale
    return weights


def forecast_product_demand(orders: DataFrame, items: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Units of every product sold so far to expect in each of the next ``months_ahead`` months.

    Takes canonical orders and items. Repeated rows count once; orders without a
    set date (null, or the epoch itself) don't count; all statuses and refunds do.
    The forecast is the mean of the product's past months, recent ones first, see
    ``month_weights``; the same for each coming month. Without sales there are no
    rows. Columns: product_id, forecast_month 'yyyy-MM', expected_units double.
    """
    dated = orders.where("order_date <> TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    dated = dated.select("order_id", F.trunc("order_date", "month").alias("month")).distinct()
    sold = items.select("order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity").distinct()
    units = reliable_checkpoint(
        sold.join(dated, F.col("order_item_order_id") == F.col("order_id"))
        .groupBy(F.col("order_item_product_id").alias("product_id"), "month")
        .agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units"))
    )
    # One row per calendar month.
    totals = {row.month: row.units for row in units.groupBy("month").agg(F.sum("units").alias("units")).collect()}
    weights = month_weights(totals) if totals else {}
    shares = orders.sparkSession.createDataFrame(list(weights.items()), "month date, weight double")
    expected = units.join(F.broadcast(shares), "month").groupBy("product_id").agg(
        F.greatest(F.sum(F.col("units") * F.col("weight")), F.lit(0.0)).alias("expected_units")
    )
    coming = [later_month(max(totals), n).strftime("%Y-%m") for n in range(1, months_ahead + 1)] if totals else [""]
    months = F.explode(F.array(*[F.lit(month) for month in coming]))
    return expected.select("product_id", months.alias("forecast_month"), "expected_units")
