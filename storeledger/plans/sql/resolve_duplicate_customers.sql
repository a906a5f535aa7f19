, users_kept AS (SELECT DISTINCT user_uuid FROM dim_users WHERE user_uuid IS NOT NULL),
links AS (
  SELECT user_uuid, 'e:' || lower(trim(email_address)) AS link FROM dim_users
  WHERE user_uuid IS NOT NULL AND lower(trim(email_address)) <> ''
  UNION
  SELECT user_uuid, 'p:' || regexp_replace(phone_number, '[^0-9+]', '', 'g') FROM dim_users
  WHERE user_uuid IS NOT NULL AND regexp_replace(phone_number, '[^0-9+]', '', 'g') <> ''
),
edges AS (SELECT DISTINCT a.user_uuid AS src, b.user_uuid AS dst FROM links a JOIN links b USING (link)),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT u.user_uuid, coalesce(min(r.dst), u.user_uuid) AS cluster_id, greatest(count(DISTINCT r.dst), 1) AS cluster_size
FROM users_kept u LEFT JOIN reach r ON r.src = u.user_uuid
GROUP BY u.user_uuid
