WITH pairs AS (
  SELECT o.order_id, i.order_item_product_id AS product_id, i.order_item_quantity AS quantity,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
), per_product AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(amount) AS total_amount,
         count(DISTINCT order_id) AS total_orders
  FROM pairs GROUP BY product_id
), catalogue AS (
  SELECT DISTINCT product_id, product_category_id, product_name FROM products
)
SELECT p.product_id, c.product_category_id, c.product_name, p.units,
       CAST(p.total_amount AS DOUBLE) AS total_amount, p.total_orders
FROM per_product p LEFT JOIN catalogue c ON p.product_id = c.product_id
ORDER BY total_amount DESC NULLS LAST, p.product_id ASC
