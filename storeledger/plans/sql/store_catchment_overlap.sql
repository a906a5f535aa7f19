, physical AS (
  SELECT store_code, store_type, country_code, latitude, longitude FROM dim_store_details
  WHERE store_type IS DISTINCT FROM 'Web Portal' AND store_code IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
  SELECT a.store_code AS store_a, b.store_code AS store_b,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km,
         a.store_type AS store_type_a, b.store_type AS store_type_b,
         a.country_code AS country_code_a, b.country_code AS country_code_b
  FROM physical a JOIN physical b ON a.store_code < b.store_code
)
SELECT * FROM pairs WHERE distance_km <= 25.0
