SELECT card_provider, count(*) AS sales, count(DISTINCT card_number) AS cards,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales FROM enriched GROUP BY card_provider
