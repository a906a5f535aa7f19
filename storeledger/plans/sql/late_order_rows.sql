, lr_rows AS (
  SELECT o.level_0,
         CASE WHEN regexp_full_match(lower(o.date_uuid), '\{?(-*[0-9a-f]){32}-*\}?')
              THEN regexp_replace(regexp_replace(lower(o.date_uuid), '[{}-]', '', 'g'), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS date_uuid
  FROM raw_orders o
),
lr_timed AS (
  SELECT r.level_0, r.date_uuid, d.datetime, floor(r.level_0 / 1000) AS block,
         CAST(epoch(d.datetime) AS DOUBLE) AS sec
  FROM lr_rows r JOIN dim_date_times d ON r.date_uuid = d.date_uuid
  WHERE d.datetime IS NOT NULL AND r.level_0 IS NOT NULL
),
lr_blocks AS (
  SELECT block, quantile_cont(sec, 0.25) AS q1, quantile_cont(sec, 0.5) AS q2, quantile_cont(sec, 0.75) AS q3
  FROM lr_timed GROUP BY block
)
SELECT t.level_0, t.date_uuid, t.datetime,
       make_timestamp(CAST(trunc(b.q2) AS BIGINT) * 1000000) AS block_median,
       (b.q2 - t.sec) / 86400.0 AS days_behind
FROM lr_timed t JOIN lr_blocks b USING (block)
WHERE t.sec < b.q1 - 3.0 * (b.q3 - b.q1)
