, act AS (
  SELECT DISTINCT user_uuid, year(datetime) AS y FROM enriched WHERE user_uuid IS NOT NULL AND datetime IS NOT NULL
), coh AS (SELECT user_uuid, min(y) AS cohort_year FROM act GROUP BY user_uuid),
sz AS (SELECT cohort_year, count(*) AS cohort_size FROM coh GROUP BY cohort_year)
SELECT CAST(c.cohort_year AS INTEGER) AS cohort_year, CAST(a.y - c.cohort_year AS INTEGER) AS years_since,
       count(*) AS active_customers, sz.cohort_size, CAST(count(*) AS DOUBLE) / sz.cohort_size AS retention
FROM act a JOIN coh c USING (user_uuid) JOIN sz USING (cohort_year)
GROUP BY c.cohort_year, a.y - c.cohort_year, sz.cohort_size
