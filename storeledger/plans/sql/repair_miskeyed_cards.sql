, known AS (
  SELECT DISTINCT regexp_replace(coalesce(split_part(card_number_expiry_date, ' ', 1), card_number), '[^0-9]', '', 'g') AS meant
  FROM raw_cards
),
paid AS (
  SELECT DISTINCT payment_id, regexp_replace(card_number, '[^0-9]', '', 'g') AS typed FROM card_payments
),
unknown AS (
  SELECT * FROM paid WHERE typed <> '' AND typed NOT IN (SELECT meant FROM known WHERE meant IS NOT NULL)
)
SELECT payment_id, count(meant) AS candidates, CASE WHEN count(meant) = 1 THEN max(meant) END AS card_number
FROM unknown LEFT JOIN known ON meant <> '' AND damerau_levenshtein(typed, meant) = 1
GROUP BY payment_id
