, per_store AS (
  SELECT store_code, sum(revenue) AS total FROM enriched WHERE store_code IS NOT NULL GROUP BY store_code
)
SELECT s.store_code, s.store_type, s.country_code, s.staff_numbers,
       CAST(coalesce(p.total, 0) AS DECIMAL(38, 2)) AS total_sales,
       CASE WHEN s.staff_numbers <> 0 THEN CAST(coalesce(p.total, 0) AS DOUBLE) / s.staff_numbers END AS revenue_per_staff
FROM dim_store_details s LEFT JOIN per_store p ON s.store_code = p.store_code
