-- Price statistics per category for products priced strictly below :cap.
-- The mean is computed from exact integer cents and rounded half away from zero,
-- then typed decimal(10,2); distinct products are counted by id.
WITH kept AS (
  SELECT product_category_id, product_id, product_price,
         CAST(product_price * 100 AS DECIMAL(18, 0)) AS price_cents
  FROM {products}
  WHERE product_price IS NOT NULL AND product_price < :cap
),
stats AS (
  SELECT product_category_id,
         max(product_price) AS maximum_price,
         count(DISTINCT product_id) AS total_products,
         sum(price_cents) AS sum_cents,
         count(*) AS n,
         min(product_price) AS minimum_price
  FROM kept
  GROUP BY product_category_id
),
rounded AS (
  SELECT *,
         CAST(abs(sum_cents) AS DECIMAL(30, 0)) * 2 + n AS twice,
         CAST(n AS DECIMAL(20, 0)) * 2 AS two_n
  FROM stats
)
SELECT product_category_id,
       CAST(maximum_price AS DOUBLE) AS maximum_price,
       total_products,
       try_cast(
         CASE WHEN sum_cents < 0 THEN -1 ELSE 1 END
           * CAST((twice - pmod(twice, two_n)) / two_n AS DECIMAL(30, 0)) / 100
         AS DECIMAL(10, 2)) AS average_price,
       CAST(minimum_price AS DOUBLE) AS minimum_price
FROM rounded
ORDER BY product_category_id ASC NULLS FIRST
