WITH kept AS (
  SELECT product_category_id, product_id, CAST(CAST(product_price AS DOUBLE) AS DECIMAL(18, 2)) AS price
  FROM products
  WHERE CAST(CAST(product_price AS DOUBLE) AS DECIMAL(18, 2)) < 100
), stats AS (
  SELECT product_category_id, max(price) AS max_price, count(DISTINCT product_id) AS tot_products,
         CAST(sum(price * 100) AS HUGEINT) AS s, count(*) AS n, min(price) AS min_price
  FROM kept GROUP BY product_category_id
)
SELECT product_category_id, CAST(max_price AS DOUBLE) AS max_price, tot_products,
       CAST(CAST(CASE WHEN s < 0 THEN -1 ELSE 1 END * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DOUBLE) AS avg_price,
       CAST(min_price AS DOUBLE) AS min_price
FROM stats
ORDER BY product_category_id ASC NULLS FIRST
