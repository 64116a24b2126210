WITH pairs AS (
  SELECT o.order_id, CAST(epoch_ms(o.order_date) AS DATE) AS order_date, o.order_status,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
), report AS (
  SELECT order_date, order_status, sum(amount) AS total_amount, count(DISTINCT order_id) AS total_orders
  FROM pairs GROUP BY order_date, order_status
)
SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_status ASC NULLS FIRST,
                                   total_amount DESC NULLS LAST, total_orders ASC) AS line_no,
       coalesce(CAST(order_date AS VARCHAR), '') || ','
       || CASE WHEN order_status IS NULL THEN ''
               WHEN regexp_matches(order_status, '[,"\r\n]') THEN '"' || replace(order_status, '"', '""') || '"'
               ELSE order_status END || ','
       || coalesce(CAST(total_amount AS VARCHAR), '') || ','
       || CAST(total_orders AS VARCHAR) AS value
FROM report
