WITH pairs AS (
  SELECT o.order_id, strftime(epoch_ms(o.order_date), '%Y') AS order_year, o.order_status,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
), per_status AS (
  SELECT order_year, order_status, sum(amount) AS total_amount, count(DISTINCT order_id) AS total_orders
  FROM pairs GROUP BY ALL
), per_period AS (
  SELECT order_year, sum(amount) AS year_amount, count(DISTINCT order_id) AS year_orders
  FROM pairs GROUP BY ALL
)
SELECT s.order_year, s.order_status, CAST(s.total_amount AS DOUBLE) AS total_amount, s.total_orders,
       CAST(t.year_amount AS DOUBLE) AS year_amount, t.year_orders
FROM per_status s JOIN per_period t ON s.order_year IS NOT DISTINCT FROM t.order_year
ORDER BY s.order_year DESC NULLS LAST, s.order_status ASC NULLS FIRST, s.total_amount DESC NULLS LAST, s.total_orders
