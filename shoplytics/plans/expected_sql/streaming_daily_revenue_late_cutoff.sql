-- Daily revenue over order and item rows exported before their order's day closed,
-- seven days after its end; orders without a date never close.
WITH orders AS (
  SELECT *, (order_date // 86400000 + 8) * 86400000 AS closes FROM order_feed
),
pairs AS (
  SELECT CAST(make_timestamp(o.order_date * 1000) AS DATE) AS order_date, o.order_status, o.order_id,
         CAST(sign(i.order_item_subtotal) * floor(abs(CAST(i.order_item_subtotal AS DOUBLE)) * 100 + 0.5) AS HUGEINT) AS cents
  FROM orders o JOIN item_feed i ON o.order_id = i.order_item_order_id
  WHERE closes IS NULL OR (o.exported_at <= closes AND i.exported_at <= closes)
)
SELECT order_date, order_status, CAST(sum(cents) AS DOUBLE) / 100 AS total_amount, count(DISTINCT order_id) AS total_orders
FROM pairs
GROUP BY order_date, order_status
