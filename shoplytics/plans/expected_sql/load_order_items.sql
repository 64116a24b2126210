SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       CAST(CAST(order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS order_item_subtotal,
       CAST(CAST(order_item_product_price AS DOUBLE) AS DECIMAL(18, 2)) AS order_item_product_price
FROM order_items
