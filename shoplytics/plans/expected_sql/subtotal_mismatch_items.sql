WITH money AS (
  SELECT order_item_id, order_item_order_id, order_item_quantity,
         CAST(CAST(order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS order_item_subtotal,
         CAST(CAST(order_item_product_price AS DOUBLE) AS DECIMAL(18, 2)) AS order_item_product_price
  FROM order_items
  WHERE order_item_subtotal IS NOT NULL AND order_item_product_price IS NOT NULL AND order_item_quantity IS NOT NULL
)
SELECT order_item_id, order_item_order_id, order_item_quantity, order_item_subtotal, order_item_product_price,
       CAST(order_item_product_price * order_item_quantity AS DECIMAL(18, 2)) AS expected_subtotal,
       CAST(order_item_subtotal - order_item_product_price * order_item_quantity AS DECIMAL(18, 2)) AS difference
FROM money
WHERE order_item_subtotal <> order_item_product_price * order_item_quantity
