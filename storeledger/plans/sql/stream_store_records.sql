SELECT l.store_index, r.store_code, r.store_type, r.country_code, l.fetched_at, l.body
FROM (SELECT store_index, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
      FROM store_responses WHERE status = 200 GROUP BY store_index) l
JOIN s_records r ON l.store_index = r.store_index
