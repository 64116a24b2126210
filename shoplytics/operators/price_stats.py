"""Price statistics per product category under a price cap.

Kept rows are products whose price, rounded half up to cents, is not null
and strictly below the cap; a null category is a group of its own. Three
variants differ in what they count and how they round the mean:

* ``category_price_stats``: distinct products, mean rounded half up to cents;
* ``category_price_stats_rows``: rows (repeats included), unrounded mean;
* ``approx_category_distinct_products``: HyperLogLog++ distinct products.

Sums are exact (integer cents), so the rounded mean never suffers double
rounding, however many rows a category holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import cents_to_double, month_key, rounded_mean_cents

DEFAULT_CAP = 100


def cap_literal(cap: float | int | str | Decimal):
    """The cap with all its digits, so that prices are compared with it unrounded."""
    return F.lit(Decimal(str(cap)))


def kept_products(products: DataFrame, cap=DEFAULT_CAP) -> DataFrame:
    """Products whose cent price is known and strictly below ``cap``."""
    price = F.col("product_price")
    return products.where(price.isNotNull() & (price < cap_literal(cap)))


def _price_aggregates(kept: DataFrame, distinct_products: bool) -> DataFrame:
    price = F.col("product_price")
    count = (
        F.count_distinct("product_id") if distinct_products else F.count(F.lit(1))
    ).alias("tot_products")
    return kept.groupBy("product_category_id").agg(
        F.max(price).alias("max_price"),
        count,
        F.sum((price * 100).cast("decimal(18,0)")).alias("_sum_cents"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(price).alias("min_price"),
    )


def category_price_stats_exact(products: DataFrame, cap=DEFAULT_CAP) -> DataFrame:
    """As ``category_price_stats`` with decimal prices and mean, unsorted."""
    stats = _price_aggregates(kept_products(products, cap), distinct_products=True)
    return stats.select(
        "product_category_id",
        "max_price",
        "tot_products",
        rounded_mean_cents(F.col("_sum_cents"), F.col("_rows")).alias("avg_price"),
        "min_price",
    )


def category_price_stats(products: DataFrame, cap=DEFAULT_CAP) -> DataFrame:
    """Highest, lowest and mean (over rows, rounded half up to cents) kept
    price, and distinct products, per category; ordered by category.

    Columns: product_category_id int, max_price double, tot_products bigint,
    avg_price double, min_price double.
    """
    stats = category_price_stats_exact(products, cap)
    return stats.select(
        "product_category_id",
        F.col("max_price").cast("double"),
        "tot_products",
        F.col("avg_price").cast("double"),
        F.col("min_price").cast("double"),
    ).orderBy(F.col("product_category_id").asc_nulls_first())


def category_price_stats_rows(products: DataFrame, cap=DEFAULT_CAP) -> DataFrame:
    """Per category: true highest and lowest kept price, number of kept rows
    (repeats counted) and the unrounded mean, exact sum over rows.

    Columns: product_category_id int, max_price double, tot_products bigint,
    avg_price double, min_price double; ordered by category.
    """
    stats = _price_aggregates(kept_products(products, cap), distinct_products=False)
    mean = (F.col("_sum_cents") / 100).cast("double") / F.col("_rows").cast("double")
    return stats.select(
        "product_category_id",
        F.col("max_price").cast("double"),
        "tot_products",
        mean.alias("avg_price"),
        F.col("min_price").cast("double"),
    ).orderBy(F.col("product_category_id").asc_nulls_first())


def approx_category_distinct_products(products: DataFrame, cap=DEFAULT_CAP, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct products per category among kept rows.

    Each category keeps a HyperLogLog sketch (2^lg_config_k buckets, about
    0.8% standard error at the default; exact list mode for small
    categories) that merges partially before the shuffle, so the cost per
    category is a bounded sketch, not a set of ids. Columns:
    product_category_id int, approx_products bigint.
    """
    return kept_products(products, cap).groupBy("product_category_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).alias("approx_products")
    )


__all__ = [
    "DEFAULT_CAP",
    "approx_category_distinct_products",
    "category_price_stats",
    "category_price_stats_exact",
    "category_price_stats_rows",
    "kept_products",
]


def sales_price_drift(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold at another unit price than the catalogue's, month by month.

    Takes the table of sold item lines and canonical products. One row per product
    and order month (null without a date) in which at least one line has another
    price; products without a catalogue price are left out. Columns: product_id,
    order_month, catalogue_price, item_lines (all of that month), drifted_lines,
    min_paid_price, max_paid_price and mean_paid_price (per line, unrounded).

    Lines are counted per price before they meet the catalogue, so best sellers
    arrive as a few rows.
    """
    prices = products.where(F.col("product_price").isNotNull())
    prices = prices.select("product_id", F.col("product_price").alias("catalogue_price")).distinct()
    paid = sales.groupBy(
        F.col("order_item_product_id").alias("product_id"),
        month_key("order_date").alias("order_month"),
        F.col("order_item_product_price").alias("paid_price"),
    ).agg(F.count("*").alias("lines"))
    priced_lines = F.sum(F.when(F.col("paid_price").isNotNull(), F.col("lines")))
    paid_cents = F.sum((F.col("paid_price") * 100).cast("decimal(18,0)") * F.col("lines"))
    return (
        paid.join(prices, "product_id")
        .groupBy("product_id", "order_month", "catalogue_price")
        .agg(
            F.sum("lines").alias("item_lines"),
            F.sum(F.when(F.col("paid_price") != F.col("catalogue_price"), F.col("lines")).otherwise(0)).alias("drifted_lines"),
            F.min("paid_price").alias("min_paid_price"),
            F.max("paid_price").alias("max_paid_price"),
            (cents_to_double(paid_cents) / priced_lines).alias("mean_paid_price"),
        )
        .where(F.col("drifted_lines") > 0)
    )
