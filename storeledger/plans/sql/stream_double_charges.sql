, charges AS (
  SELECT DISTINCT payment_id, paid_at, store_code, amount_pence, regexp_replace(card_number, '[^0-9]', '', 'g') AS card
  FROM card_payments
  WHERE status = 'approved' AND store_code IS NOT NULL AND amount_pence IS NOT NULL AND regexp_matches(card_number, '[0-9]')
),
pairs AS (
  SELECT payment_id, lag(payment_id) OVER w AS previous_payment_id, paid_at - lag(paid_at) OVER w AS gap
  FROM charges WINDOW w AS (PARTITION BY store_code, amount_pence, card ORDER BY paid_at, payment_id)
)
SELECT * FROM pairs WHERE gap <= INTERVAL 600 SECOND
