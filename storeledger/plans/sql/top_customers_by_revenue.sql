, t AS (
  SELECT user_uuid, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS total_sales, count(*) AS sales
  FROM enriched WHERE user_uuid IS NOT NULL GROUP BY user_uuid
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, user_uuid ASC) AS INTEGER) AS rank, user_uuid, total_sales, sales
FROM t ORDER BY total_sales DESC, user_uuid ASC LIMIT 100
