SELECT card_number, expiry_date, datetime, date_uuid
FROM enriched
WHERE datetime IS NOT NULL AND regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/[0-9]{2}')
  AND CAST(datetime AS DATE) > last_day(make_date(2000 + CAST(substr(expiry_date, 4, 2) AS INTEGER), CAST(substr(expiry_date, 1, 2) AS INTEGER), 1))
