WITH sales AS (
  SELECT DISTINCT i.*, strftime(epoch_ms(o.order_date), '%Y-%m') AS order_month,
         CAST(CAST(order_item_product_price AS DOUBLE) AS DECIMAL(18, 2)) AS paid
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_item_order_id
), prices AS (
  SELECT DISTINCT product_id, CAST(CAST(product_price AS DOUBLE) AS DECIMAL(18, 2)) AS catalogue_price
  FROM products WHERE product_price IS NOT NULL
)
SELECT product_id, order_month, catalogue_price, count(*) AS item_lines,
       count(*) FILTER (paid <> catalogue_price) AS drifted_lines, min(paid) AS min_paid_price,
       max(paid) AS max_paid_price, CAST(sum(paid) AS DOUBLE) / count(*) AS mean_paid_price
FROM sales JOIN prices ON product_id = order_item_product_id
GROUP BY product_id, order_month, catalogue_price
HAVING drifted_lines > 0
