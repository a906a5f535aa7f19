SELECT CAST(year(opening_date) AS INTEGER) AS opening_year, store_type, count(*) AS stores,
       CAST(sum(staff_numbers) AS BIGINT) AS staff FROM dim_store_details GROUP BY ALL
