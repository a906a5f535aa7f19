, seen AS (
  SELECT coalesce(split_part(card_number_expiry_date, ' ', 1), card_number) AS number, card_provider, 1 AS card, CAST(NULL AS BIGINT) AS payment_id
  FROM raw_cards
  UNION ALL
  SELECT card_number, card_provider, NULL, payment_id FROM card_payments
),
judged AS (
  SELECT regexp_replace(number, '[^0-9]', '', 'g') AS card_number, card_provider, card, payment_id,
         TRY_CAST(regexp_extract(card_provider, '([0-9]+) digit$', 1, 'i') AS INTEGER) AS stated_digits
  FROM seen
)
SELECT card_number, card_provider, stated_digits, length(card_number) AS actual_digits,
       count(card) AS listed, count(DISTINCT payment_id) AS payments
FROM judged WHERE stated_digits <> length(card_number)
GROUP BY card_number, card_provider, stated_digits
