SELECT order_item_id, order_item_order_id,
       CAST(CAST(order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS order_item_subtotal
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
