WITH dated AS (
  SELECT DISTINCT order_id, order_customer_id, order_date FROM shop_orders WHERE order_customer_id <> 0 AND order_date <> 0
), amounts AS (
  SELECT order_item_order_id AS order_id, sum(CAST(CAST(order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2))) AS amount
  FROM (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM order_items) GROUP BY ALL
), customers AS (
  SELECT order_customer_id, CAST(epoch_ms(max(order_date)) AS DATE) AS last_order_date, count(*) AS total_orders,
         coalesce(sum(amount), 0) AS amount
  FROM dated LEFT JOIN amounts USING (order_id) GROUP BY ALL
)
SELECT order_customer_id, last_order_date, total_orders, CAST(amount AS DOUBLE) AS total_amount,
       1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS amount_score
FROM customers
