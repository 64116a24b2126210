"""Built-in column expressions: money, time, period keys and text formatting."""

from shoplytics.functions.columns import (
    MONEY,
    cents,
    cents_to_double,
    cents_to_money,
    csv_field,
    epoch_millis_to_utc,
    local_date,
    money,
    month_bounds_millis,
    month_key,
    rounded_mean_cents,
    sum_cents,
    text_or_null,
    timestamp_text,
    year_key,
)

__all__ = [
    "MONEY",
    "cents",
    "cents_to_double",
    "cents_to_money",
    "csv_field",
    "epoch_millis_to_utc",
    "local_date",
    "money",
    "month_bounds_millis",
    "month_key",
    "rounded_mean_cents",
    "sum_cents",
    "text_or_null",
    "timestamp_text",
    "year_key",
]
