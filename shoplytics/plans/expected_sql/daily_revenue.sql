WITH pairs AS (
  SELECT o.order_id, CAST(epoch_ms(o.order_date) AS DATE) AS order_date, o.order_status,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
)
SELECT order_date, order_status, CAST(sum(amount) AS DOUBLE) AS total_amount, count(DISTINCT order_id) AS total_orders
FROM pairs
GROUP BY order_date, order_status
ORDER BY order_date DESC NULLS LAST, order_status ASC NULLS FIRST, sum(amount) DESC NULLS LAST, total_orders ASC
