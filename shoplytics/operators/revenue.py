"""Revenue and distinct orders per period and order status.

Every report starts from ``order_revenue`` (one row per order, items summed
before the join) and regroups it. Because that input is hash partitioned by
``order_id``, the per-(order, period, status) step needs no shuffle; the only
remaining exchange carries partial sums per (period, status), a few rows per
task. Revenue is summed as exact integer cents and turned into decimals or
doubles only in the final, aggregated rows.

Grouping is exact on status text (case and spaces matter); a null status and
a null date each form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import cents, cents_to_double, cents_to_money, local_date, month_key, sum_cents, year_key
from shoplytics.operators.joins import order_revenue
from shoplytics.sources.tables import canonical_orders


def revenue_by(per_order: DataFrame, period: Column, name: str) -> DataFrame:
    """``name, order_status, total_cents, total_orders`` per (period, status).

    ``total_orders`` counts distinct order ids: each is counted once per
    (period, status) by the first, shuffle-free regrouping.
    """
    per_key = per_order.groupBy("order_id", period.alias(name), "order_status").agg(
        F.sum("amount_cents").alias("amount_cents")
    )
    return per_key.groupBy(name, "order_status").agg(
        F.sum("amount_cents").alias("total_cents"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def sort_revenue(report: DataFrame, period: str, amount: str = "total_amount", orders: str = "total_orders") -> DataFrame:
    """Report order: period descending (nulls last), status ascending (nulls
    first), amount descending, order count ascending."""
    return report.orderBy(
        F.col(period).desc_nulls_last(),
        F.col("order_status").asc_nulls_first(),
        F.col(amount).desc_nulls_last(),
        F.col(orders).asc_nulls_first(),
    )


def daily_revenue_over(per_order: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily revenue from a per-order revenue table (see ``order_revenue``)."""
    report = revenue_by(per_order, local_date("order_date", tz), "order_date")
    return sort_revenue(
        report.select(
            "order_date", "order_status", cents_to_double("total_cents").alias("total_amount"), "total_orders"
        ),
        "order_date",
    )


def daily_revenue(orders: DataFrame, items: DataFrame, tz: str = "UTC") -> DataFrame:
    """Revenue and distinct orders per calendar day (in ``tz``) and status.

    Columns: order_date date, order_status, total_amount double,
    total_orders bigint; in report order.
    """
    return daily_revenue_over(order_revenue(orders, items), tz)


def daily_revenue_csv_fields(per_order: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily revenue in report order with ``total_amount`` as its exact
    two-place decimal, the form the text export prints."""
    report = revenue_by(per_order, local_date("order_date", tz), "order_date")
    return sort_revenue(report, "order_date", "total_cents").select(
        "order_date", "order_status", cents_to_money("total_cents").alias("total_amount"), "total_orders"
    )


def daily_revenue_top(orders: DataFrame, items: DataFrame, n: int = 20, tz: str = "UTC") -> DataFrame:
    """The first ``n`` rows of the daily revenue report in report order (a top-k, not a full sort)."""
    return daily_revenue(orders, items, tz).limit(n)


def revenue_by_timestamp_over(per_order: DataFrame) -> DataFrame:
    """Revenue per exact order timestamp from a per-order revenue table."""
    report = revenue_by(per_order, F.col("order_date"), "order_date")
    return sort_revenue(
        report.select(
            "order_date",
            "order_status",
            cents_to_double("total_cents").alias("order_total"),
            F.col("total_orders").alias("order_id_total"),
        ),
        "order_date",
        "order_total",
        "order_id_total",
    )


def revenue_by_timestamp(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and distinct orders per exact order timestamp and status.

    Columns: order_date timestamp_ntz, order_status, order_total double,
    order_id_total bigint; in report order.
    """
    return revenue_by_timestamp_over(order_revenue(orders, items))


def _revenue_with_totals(orders: DataFrame, items: DataFrame, period: Column, name: str, prefix: str) -> DataFrame:
    report = revenue_by(order_revenue(orders, items), period, name)
    # Repeated rows of an order are copies, so every order sits in exactly one
    # status of its period: the period's totals are sums over its status rows,
    # a window over the few aggregated rows per period.
    whole_period = Window.partitionBy(name)
    totals = report.select(
        name,
        "order_status",
        "total_cents",
        "total_orders",
        F.sum("total_cents").over(whole_period).alias("_period_cents"),
        F.sum("total_orders").over(whole_period).alias(f"{prefix}_orders"),
    )
    return sort_revenue(
        totals.select(
            name,
            "order_status",
            cents_to_double("total_cents").alias("total_amount"),
            "total_orders",
            cents_to_double("_period_cents").alias(f"{prefix}_amount"),
            F.col(f"{prefix}_orders").cast("bigint"),
        ),
        name,
    )


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and distinct orders per 'yyyy-MM' (UTC) and status, with the
    month's totals across statuses (``month_amount``, ``month_orders``)."""
    return _revenue_with_totals(orders, items, month_key("order_date"), "order_month", "month")


def yearly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and distinct orders per 'yyyy' (UTC) and status, with the
    year's totals across statuses (``year_amount``, ``year_orders``)."""
    return _revenue_with_totals(orders, items, year_key("order_date"), "order_year", "year")


def daily_revenue_distinct_rows(raw_orders: DataFrame, raw_items: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily revenue after dropping rows repeated in full in either export.

    Takes the typed exports as stored, so rows count as repeats only when
    every stored value is equal; rows that differ anywhere all stay.
    Deduplication hashes whole rows, so a hot order's items spread over all
    tasks, and runs before money is rounded.
    """
    return daily_revenue(canonical_orders(raw_orders.distinct()), raw_items.distinct(), tz)


def approx_daily_distinct_orders(orders: DataFrame, items: DataFrame, tz: str = "UTC", lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct orders per calendar day and status.

    Orders are kept when some item names them; the item side is reduced to
    distinct order ids map-side first. Each group keeps a HyperLogLog sketch
    (2^lg_config_k buckets, about 0.8% standard error at the default) that
    merges partially before the shuffle, so no step shuffles per-order
    state; small groups stay in the sketch's exact list mode. Columns:
    order_date, order_status, approx_orders bigint.
    """
    ordered = items.select(F.col("order_item_order_id").alias("order_id")).distinct()
    with_items = orders.join(ordered, "order_id", "left_semi")
    return with_items.groupBy(local_date("order_date", tz).alias("order_date"), "order_status").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).alias("approx_orders")
    )


def customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer, biggest spenders first.

    Guest checkouts (customer 0) and unknown customers (null) are groups of
    their own; such a group can hold a large share of all orders, which the
    partial aggregation absorbs. Columns: order_customer_id, total_amount
    double, total_orders bigint; ordered by total_amount descending, then
    customer ascending (null first).
    """
    per_order = order_revenue(orders, items, ("order_customer_id",))
    per_key = per_order.groupBy("order_id", "order_customer_id").agg(F.sum("amount_cents").alias("amount_cents"))
    report = per_key.groupBy("order_customer_id").agg(
        F.sum("amount_cents").alias("total_cents"), F.count(F.lit(1)).alias("total_orders")
    )
    return report.select(
        "order_customer_id", cents_to_double("total_cents").alias("total_amount"), "total_orders"
    ).orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_customer_id").asc_nulls_first())


def product_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per product over the order-item
    pairs (so products add up to the daily revenue), with the product's
    category and name from the catalogue; best sellers first.

    Items are summed per (order, product) before joining the order's copy
    count, then per product, and only then joined to the catalogue, so
    neither a bulk order nor a best-selling product reaches a join or a
    shuffle unaggregated. Products missing from the catalogue keep null
    category and name. Columns: product_id, product_category_id,
    product_name, units, total_amount double, total_orders; ordered by
    total_amount descending, then product_id.
    """
    subtotal = items.schema["order_item_subtotal"].dataType
    per_line = items.groupBy(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")
    ).agg(
        sum_cents(cents("order_item_subtotal", subtotal)).alias("cents"),
        F.sum("order_item_quantity").cast("bigint").alias("units"),
    )
    copies = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
    paired = per_line.join(copies, "order_id").select(
        "order_id",
        "product_id",
        (F.col("cents") * F.col("copies")).cast("decimal(38,0)").alias("cents"),
        (F.col("units") * F.col("copies")).alias("units"),
    )
    per_product = paired.groupBy("product_id").agg(
        F.sum("cents").alias("total_cents"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    catalogue = products.select("product_id", "product_category_id", "product_name").distinct()
    report = per_product.join(catalogue, "product_id", "left")
    return report.select(
        "product_id",
        "product_category_id",
        "product_name",
        "units",
        cents_to_double("total_cents").alias("total_amount"),
        "total_orders",
    ).orderBy(F.col("total_amount").desc_nulls_last(), F.col("product_id").asc_nulls_first())


def category_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per month and product category over
    the order-item pairs, to follow category trends.

    Items are summed per (order, product), then given their order's month
    and copy count (one row per order, so a bulk order adds only its
    distinct products), and then joined to the catalogue, where adaptive
    execution can split a best-selling product between tasks. Products missing from the catalogue form a null category;
    a null order date a null month. Columns: order_month, product_category_id,
    units, total_amount double, total_orders; ordered by month descending,
    then total_amount descending, then category.
    """
    subtotal = items.schema["order_item_subtotal"].dataType
    per_line = items.groupBy(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")
    ).agg(
        sum_cents(cents("order_item_subtotal", subtotal)).alias("cents"),
        F.sum("order_item_quantity").cast("bigint").alias("units"),
    )
    order_months = orders.groupBy("order_id", month_key("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    lines = per_line.join(order_months, "order_id").select(
        "order_id",
        "order_month",
        "product_id",
        (F.col("cents") * F.col("copies")).cast("decimal(38,0)").alias("cents"),
        (F.col("units") * F.col("copies")).alias("units"),
    )
    catalogue = products.select("product_id", "product_category_id").distinct()
    categorised = lines.join(catalogue, "product_id", "left")
    per_order = categorised.groupBy("order_id", "order_month", "product_category_id").agg(
        F.sum("cents").alias("cents"), F.sum("units").alias("units")
    )
    report = per_order.groupBy("order_month", "product_category_id").agg(
        F.sum("units").alias("units"), F.sum("cents").alias("total_cents"), F.count(F.lit(1)).alias("total_orders")
    )
    return report.select(
        "order_month",
        "product_category_id",
        "units",
        cents_to_double("total_cents").alias("total_amount"),
        "total_orders",
    ).orderBy(
        F.col("order_month").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        F.col("product_category_id").asc_nulls_first(),
    )
