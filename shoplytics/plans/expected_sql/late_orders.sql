WITH distinct_orders AS (
  SELECT DISTINCT order_id, order_date, order_status FROM shop_orders WHERE order_date IS NOT NULL
), keyed AS (
  SELECT order_id, epoch_ms(order_date) AS order_date, order_status,
         CAST(floor(order_id / 1000) AS BIGINT) AS order_block, order_date AS ms
  FROM distinct_orders
), medians AS (
  SELECT order_block, quantile_cont(ms, 0.5) AS median_ms FROM keyed GROUP BY order_block
)
SELECT k.order_id, k.order_date, k.order_status, k.order_block, (m.median_ms - k.ms) / 86400000.0 AS days_late
FROM keyed k JOIN medians m ON k.order_block = m.order_block
WHERE (m.median_ms - k.ms) / 86400000.0 >= 20
