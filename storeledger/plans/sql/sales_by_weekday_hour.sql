SELECT CAST(isodow(datetime) AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS sales,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales FROM enriched WHERE datetime IS NOT NULL GROUP BY ALL
