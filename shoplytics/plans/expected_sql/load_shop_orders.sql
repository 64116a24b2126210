SELECT order_id, epoch_ms(order_date) AS order_date, order_customer_id, order_status
FROM shop_orders
