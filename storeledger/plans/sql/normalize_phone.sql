SELECT DISTINCT "index", phone AS phone_number FROM (
  SELECT *, CASE WHEN country = 'United Kingdom' AND country_code = 'GGB' THEN 'GB' ELSE country_code END AS code FROM raw_users
) u,
LATERAL (SELECT CASE
    WHEN code = 'US' AND starts_with(phone_number, '(') AND contains(phone_number, ')') THEN replace(replace(phone_number, '(', ''), ')', ' ')
    WHEN code IN ('GB', 'DE') AND starts_with(phone_number, CASE code WHEN 'GB' THEN '+44' ELSE '+49' END) AND contains(phone_number, '(0)') THEN replace(phone_number, '(0)', '')
    ELSE phone_number END AS p1) a,
LATERAL (SELECT CASE
    WHEN code = 'US' THEN replace(replace(replace(p1, '.', ' '), '-', ' '), 'x', ' ext ')
    WHEN code IN ('GB', 'DE') AND starts_with(p1, '(') THEN replace(replace(p1, '(', ''), ')', '')
    ELSE p1 END AS p2) b,
LATERAL (SELECT CASE
    WHEN code = 'US' AND starts_with(p2, '001') THEN trim(substr(p2, 4))
    WHEN code = 'GB' AND starts_with(p2, '0') THEN '+44' || substr(p2, 2)
    WHEN code = 'DE' AND starts_with(p2, '0') THEN replace('+49' || substr(p2, 2), ' ', '')
    ELSE p2 END AS p3) c,
LATERAL (SELECT CASE
    WHEN code = 'US' AND NOT starts_with(p3, '+1') THEN '+1 ' || p3
    WHEN code = 'GB' AND starts_with(p3, '44') THEN '+' || p3
    WHEN code = 'DE' AND starts_with(p3, '49') THEN '+' || p3
    ELSE p3 END AS phone) d
