SELECT CAST(sum(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code
FROM dim_store_details GROUP BY country_code ORDER BY sum(staff_numbers) DESC NULLS FIRST
