SELECT DISTINCT order_id, epoch_ms(order_date) AS order_date, order_status
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
