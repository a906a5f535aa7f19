SELECT c.card_number, r.listings, c.expiry_date, c.card_provider, c.date_payment_confirmed
FROM dim_card_details c
JOIN (SELECT card_number, count(*) AS listings FROM dim_card_details WHERE card_number IS NOT NULL
      GROUP BY card_number HAVING count(*) > 1) r ON c.card_number = r.card_number
