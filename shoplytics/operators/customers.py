"""Customers over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import cents_to_double
from shoplytics.operators.joins import item_amounts_per_order
from shoplytics.operators.numbering import number_rows
from shoplytics.session import reliable_checkpoint


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months.

    Takes canonical orders. Guests (customer 0), unknown customers and orders
    without a set date (null, or the epoch itself) don't count; all statuses do.
    Columns: cohort_month 'yyyy-MM', months_later int, active_customers,
    cohort_customers, retention double (the share of the cohort that is active).

    Orders are reduced to one row per customer and month first, so no customer
    has more rows than there are months.
    """
    dated = orders.where("order_customer_id <> 0 AND order_date <> TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    active = dated.select("order_customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("order_customer_id"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = active.withColumn("cohort", cohort).groupBy("cohort", later).agg(F.count("*").alias("active_customers"))
    # Everyone is active in their first month.
    whole = F.max("active_customers").over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_later",
        "active_customers",
        whole.alias("cohort_customers"),
        (F.col("active_customers") / whole).alias("retention"),
    )


def customer_segments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every customer rated from 1 to 5 by how recently, how often and for how much they ordered.

    Takes canonical orders, and items with order_item_id, order_item_order_id and
    order_item_subtotal. Repeated rows count once. Guests (customer 0), unknown
    customers and orders without a set date (null, or the epoch itself) don't
    count; all statuses do, and refunds lower the amount. Columns:
    order_customer_id, last_order_date, total_orders, total_amount, recency_score,
    frequency_score, amount_score. A score is 1 plus the whole fifths of all
    customers with a strictly lower value, so equal values score the same.
    """
    dated = orders.where("order_customer_id <> 0 AND order_date <> TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    dated = dated.select("order_id", "order_customer_id", "order_date").distinct()
    amounts = item_amounts_per_order(items.select("order_item_id", "order_item_order_id", "order_item_subtotal").distinct())
    customers = reliable_checkpoint(
        dated.join(amounts, "order_id", "left")
        .groupBy("order_customer_id")
        .agg(
            F.to_date(F.max("order_date")).alias("last_order_date"),
            F.count("*").alias("total_orders"),
            F.coalesce(F.sum("items_cents"), F.lit(0)).cast("decimal(38,0)").alias("cents"),
        )
    )
    values = {"recency": F.unix_date("last_order_date"), "frequency": F.col("total_orders"), "amount": F.col("cents")}
    bounds = _fifths(customers, values)

    def score(name: str) -> Column:
        passed = [F.when(values[name] > bound, 1).otherwise(0) for bound in bounds[name]]
        return sum(passed, F.lit(1)).cast("int").alias(f"{name}_score")

    total_amount = cents_to_double("cents").alias("total_amount")
    return customers.select(
        "order_customer_id", "last_order_date", "total_orders", total_amount, *[score(name) for name in values]
    )


def _fifths(customers: DataFrame, values: dict[str, Column]) -> dict[str, list]:
    """For each of ``values`` the four values that end the first four fifths of the customers in its order.

    At least n fifths of all customers have a lower value than someone exactly if
    that value is above the n-th bound. All values are sorted together, with the
    customer as the last key, so that a frequent value is spread over tasks.
    """
    total = customers.count()
    places = [-(-n * total // 5) for n in range(1, 5)]
    pairs = [F.struct(F.lit(name).alias("name"), c.cast("decimal(38,0)").alias("value")) for name, c in values.items()]
    rows = customers.select("order_customer_id", F.explode(F.array(*pairs)).alias("pair"))
    rows = rows.select("order_customer_id", "pair.name", "pair.value")
    numbered = number_rows(rows, [F.col("value"), F.col("order_customer_id")], "place", within="name")
    at = {(row.name, row.place): row.value for row in numbered.where(F.col("place").isin(places)).collect()}
    return {name: [at[name, place] for place in places] if total else [] for name in values}
