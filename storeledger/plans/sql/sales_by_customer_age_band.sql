, aged AS (
  SELECT *, CASE WHEN date_of_birth IS NULL OR datetime IS NULL THEN NULL
                 ELSE year(datetime) - year(date_of_birth)
                      - CASE WHEN month(datetime) < month(date_of_birth)
                               OR (month(datetime) = month(date_of_birth) AND day(datetime) < day(date_of_birth)) THEN 1 ELSE 0 END END AS age
  FROM enriched
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65 and over' END AS age_band,
       count(*) AS sales, CAST(sum(product_quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales FROM aged GROUP BY 1
