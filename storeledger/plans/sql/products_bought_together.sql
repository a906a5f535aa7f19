, baskets AS (SELECT DISTINCT lower(user_uuid) AS customer, product_code FROM raw_orders
              WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL),
together AS (
  SELECT a.product_code, b.product_code AS also_bought, count(*) AS customers
  FROM baskets a JOIN baskets b ON a.customer = b.customer AND a.product_code <> b.product_code
  GROUP BY ALL
)
SELECT product_code, row_number() OVER (PARTITION BY product_code ORDER BY customers DESC, also_bought) AS rank,
       also_bought, customers
FROM together
QUALIFY rank <= 5
