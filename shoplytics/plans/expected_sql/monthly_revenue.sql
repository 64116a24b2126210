WITH pairs AS (
  SELECT o.order_id, strftime(epoch_ms(o.order_date), '%Y-%m') AS order_month, o.order_status,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
), per_status AS (
  SELECT order_month, order_status, sum(amount) AS total_amount, count(DISTINCT order_id) AS total_orders
  FROM pairs GROUP BY ALL
), per_period AS (
  SELECT order_month, sum(amount) AS month_amount, count(DISTINCT order_id) AS month_orders
  FROM pairs GROUP BY ALL
)
SELECT s.order_month, s.order_status, CAST(s.total_amount AS DOUBLE) AS total_amount, s.total_orders,
       CAST(t.month_amount AS DOUBLE) AS month_amount, t.month_orders
FROM per_status s JOIN per_period t ON s.order_month IS NOT DISTINCT FROM t.order_month
ORDER BY s.order_month DESC NULLS LAST, s.order_status ASC NULLS FIRST, s.total_amount DESC NULLS LAST, s.total_orders
