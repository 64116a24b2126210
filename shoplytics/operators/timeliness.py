"""How late orders and items are exported, and what that does to earlier reports.

Both reports take the order feed (order_id, order_date, order_status,
exported_at) and the item feed (order_item_id, order_item_order_id,
order_item_subtotal, exported_at), all times as UTC wall-clock timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import cents, cents_to_double, month_key, sum_cents

# Sketched quantiles are off by at most one in this many ranks.
QUANTILE_ACCURACY = 10_000


def revenue_restatements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How each month's revenue kept changing as late orders and items came in.

    A pair of an order and an item row becomes known when the later of the two is
    exported. Repeated rows are kept, as in the revenue reports; orders without a
    date are a group. Columns: order_month and known_month 'yyyy-MM', added_amount
    (what became known in that month) and known_amount (all known by its end);
    amounts are null while every item amount is.

    Both feeds are reduced to one row per order and month of export before they
    meet, so a bulk order or one exported many times stays small.
    """
    subtotal = items.schema["order_item_subtotal"].dataType
    item_sums = items.groupBy(
        F.col("order_item_order_id").alias("order_id"), F.trunc("exported_at", "month").alias("item_known")
    ).agg(sum_cents(cents("order_item_subtotal", subtotal)).alias("items_cents"))
    copies = orders.groupBy(
        "order_id", month_key("order_date").alias("order_month"), F.trunc("exported_at", "month").alias("order_known")
    ).agg(F.count("*").alias("copies"))
    amount = (F.col("items_cents") * F.col("copies")).cast("decimal(38,0)")
    added = (
        copies.join(item_sums, "order_id")
        .groupBy("order_month", F.greatest("order_known", "item_known").alias("known"))
        .agg(F.sum(amount).alias("added"))
    )
    so_far = Window.partitionBy("order_month").orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "order_month",
        month_key("known").alias("known_month"),
        cents_to_double("added").alias("added_amount"),
        cents_to_double(F.sum("added").over(so_far)).alias("known_amount"),
    )


def order_export_lag(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Hours from the order time to the export of orders and of items, per order month and status.

    Repeated rows count once. Orders without a date, their items, and items
    without an order are left out. Columns: feed ('orders' or 'items'),
    order_month, order_status, row_count, median_lag_hours, p90_lag_hours,
    p99_lag_hours and max_lag_hours. The maximum is exact; each quantile is a lag
    of the group, from a mergeable sketch whose size does not grow with the group.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date", "order_status", "exported_at")
    dated = dated.distinct()
    sent = items.select("order_item_id", "order_item_order_id", F.col("exported_at").alias("item_exported_at")).distinct()
    # An order sent twice at different times is still one order to its items.
    known = dated.select("order_id", "order_date", "order_status").distinct()
    matched = sent.join(known, F.col("order_item_order_id") == F.col("order_id"))

    def lags(feed: str, rows: DataFrame, exported_at: str) -> DataFrame:
        lag = F.timestamp_diff("MILLISECOND", F.col("order_date"), F.col(exported_at))
        return rows.select(
            F.lit(feed).alias("feed"), month_key("order_date").alias("order_month"), "order_status", lag.alias("lag")
        )

    both = lags("orders", dated, "exported_at").unionByName(lags("items", matched, "item_exported_at"))
    groups = both.groupBy("feed", "order_month", "order_status").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("quantiles"),
        F.max("lag").alias("longest"),
    )
    hour = 3_600_000
    return groups.select(
        "feed",
        "order_month",
        "order_status",
        "row_count",
        *[(F.col("quantiles")[i] / hour).alias(f"{name}_lag_hours") for i, name in enumerate(("median", "p90", "p99"))],
        (F.col("longest") / hour).alias("max_lag_hours"),
    )
