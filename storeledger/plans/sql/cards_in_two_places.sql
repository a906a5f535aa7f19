, places AS (
  SELECT store_code, any_value(latitude) AS lat, any_value(longitude) AS lon FROM dim_store_details
  GROUP BY store_code HAVING count(*) = 1 AND count(latitude) = 1 AND count(longitude) = 1
),
paid AS (
  SELECT DISTINCT payment_id, paid_at, regexp_replace(card_number, '[^0-9]', '', 'g') AS card, lat, lon
  FROM card_payments JOIN places USING (store_code) WHERE regexp_matches(card_number, '[0-9]')
),
pairs AS (
  SELECT payment_id, paid_at, lat, lon, lag(payment_id) OVER w AS before_id, lag(paid_at) OVER w AS before_at,
         lag(lat) OVER w AS before_lat, lag(lon) OVER w AS before_lon
  FROM paid WINDOW w AS (PARTITION BY card ORDER BY paid_at, payment_id)
),
apart AS (
  SELECT *, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(lat - before_lat) / 2), 2)
              + cos(radians(lat)) * cos(radians(before_lat)) * pow(sin(radians(lon - before_lon) / 2), 2)))) AS distance_km
  FROM pairs WHERE before_id IS NOT NULL
)
SELECT payment_id, before_id AS previous_payment_id, distance_km, paid_at - before_at AS gap
FROM apart WHERE distance_km > 900 * (epoch_us(paid_at) - epoch_us(before_at)) / 3.6e9
