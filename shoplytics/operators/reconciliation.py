"""Comparing two exports of the same order book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_orders(typed: DataFrame, text: DataFrame) -> DataFrame:
    """Orders on which reports from the typed and the text export would disagree.

    Both are canonical orders. One row per order_id and difference: 'only_typed'
    or 'only_text' if one export lacks the order, else the name of each column in
    which any text row departs from the typed order. Times are compared to the
    second. The text 'null' stands for a null status; a null date or customer of
    the typed export differs from every value.

    Copies are removed before the join, so an order exported many times reaches
    it once.
    """
    # Cut as text: truncating a time would move it into the session's zone, where an hour may be skipped.
    second = F.substring(F.col("order_date").cast("string"), 1, 19)
    status = F.coalesce("order_status", F.lit("null"))
    left, right = (
        orders.select(
            "order_id",
            second.alias(f"{side}_date"),
            F.col("order_customer_id").alias(f"{side}_customer"),
            status.alias(f"{side}_status"),
            F.lit(True).alias(side),
        ).distinct()
        for side, orders in (("typed", typed), ("text", text))
    )

    def departs(column: str, name: str):
        return F.when(F.coalesce(F.col(f"typed_{column}") != F.col(f"text_{column}"), F.lit(True)), name)

    columns = F.array(
        departs("date", "order_date"), departs("customer", "order_customer_id"), departs("status", "order_status")
    )
    differences = (
        F.when(F.col("text").isNull(), F.array(F.lit("only_typed")))
        .when(F.col("typed").isNull(), F.array(F.lit("only_text")))
        .otherwise(F.array_compact(columns))
    )
    return left.join(right, "order_id", "full").select("order_id", F.explode(differences).alias("difference")).distinct()
