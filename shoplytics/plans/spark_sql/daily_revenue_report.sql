-- Daily revenue per status over the per-order revenue table (one row per
-- order id, order time and status, item amounts already summed in whole
-- cents), with total_amount typed decimal(10,2): null when the exact sum
-- does not fit.
WITH per_day_order AS (
  SELECT order_id, to_date(order_date) AS order_formatted_date, order_status, sum(amount_cents) AS amount_cents
  FROM {per_order}
  GROUP BY order_id, to_date(order_date), order_status
)
SELECT order_formatted_date,
       order_status,
       try_cast(CAST(sum(amount_cents) AS DECIMAL(38, 0)) / 100 AS DECIMAL(10, 2)) AS total_amount,
       count(*) AS total_orders
FROM per_day_order
GROUP BY order_formatted_date, order_status
ORDER BY order_formatted_date DESC NULLS LAST,
         order_status ASC NULLS FIRST,
         sum(amount_cents) DESC NULLS LAST,
         total_orders ASC
