WITH pairs AS (
  SELECT o.order_id, o.order_customer_id,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
)
SELECT order_customer_id, CAST(sum(amount) AS DOUBLE) AS total_amount, count(DISTINCT order_id) AS total_orders
FROM pairs
GROUP BY order_customer_id
ORDER BY total_amount DESC NULLS LAST, order_customer_id ASC NULLS FIRST
