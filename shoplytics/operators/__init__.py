"""Report operators: plain functions from canonical DataFrames to DataFrames."""

from shoplytics.operators.data_quality import (
    late_orders,
    orders_without_items,
    orphan_order_items,
    repeated_key_report,
    subtotal_mismatch_items,
)
from shoplytics.operators.joins import order_revenue, orders_with_items
from shoplytics.operators.order_counts import (
    daily_status_counts,
    monthly_status_counts,
    order_count,
    order_status_counts,
    report_lines,
    yearly_status_counts,
)
from shoplytics.operators.price_stats import (
    approx_category_distinct_products,
    category_price_stats,
    category_price_stats_rows,
)
from shoplytics.operators.revenue import (
    approx_daily_distinct_orders,
    category_monthly_revenue,
    customer_revenue,
    daily_revenue,
    daily_revenue_distinct_rows,
    daily_revenue_top,
    monthly_revenue,
    product_revenue,
    revenue_by_timestamp,
    yearly_revenue,
)

__all__ = [
    "approx_category_distinct_products",
    "approx_daily_distinct_orders",
    "category_monthly_revenue",
    "category_price_stats",
    "category_price_stats_rows",
    "customer_revenue",
    "daily_revenue",
    "daily_revenue_distinct_rows",
    "daily_revenue_top",
    "daily_status_counts",
    "late_orders",
    "monthly_revenue",
    "monthly_status_counts",
    "order_count",
    "order_revenue",
    "order_status_counts",
    "orders_with_items",
    "orders_without_items",
    "orphan_order_items",
    "product_revenue",
    "repeated_key_report",
    "report_lines",
    "revenue_by_timestamp",
    "subtotal_mismatch_items",
    "yearly_revenue",
    "yearly_status_counts",
]
