SELECT o.order_id, epoch_ms(o.order_date) AS order_date, o.order_customer_id, o.order_status,
       i.order_item_id, i.order_item_product_id, i.order_item_quantity,
       CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS order_item_subtotal,
       CAST(CAST(i.order_item_product_price AS DOUBLE) AS DECIMAL(18, 2)) AS order_item_product_price
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
