, physical AS (
  SELECT country_code, store_code, radians(latitude) AS lat, radians(longitude) AS lon FROM dim_store_details
  WHERE store_type IS DISTINCT FROM 'Web Portal' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT a.country_code, a.store_code AS store_code_a, b.store_code AS store_code_b,
         2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS distance_km
  FROM physical a JOIN physical b ON a.country_code = b.country_code AND a.store_code < b.store_code
)
SELECT * FROM pairs WHERE distance_km <= 25
