WITH catalogue AS (
  SELECT DISTINCT product_id, product_category_id FROM products
), pairs AS (
  SELECT o.order_id, strftime(epoch_ms(o.order_date), '%Y-%m') AS order_month, c.product_category_id,
         i.order_item_quantity AS quantity,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM shop_orders o
  JOIN order_items i ON o.order_id = i.order_item_order_id
  LEFT JOIN catalogue c ON c.product_id = i.order_item_product_id
)
SELECT order_month, product_category_id, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DOUBLE) AS total_amount, count(DISTINCT order_id) AS total_orders
FROM pairs
GROUP BY order_month, product_category_id
ORDER BY order_month DESC NULLS LAST, total_amount DESC NULLS LAST, product_category_id ASC NULLS FIRST
