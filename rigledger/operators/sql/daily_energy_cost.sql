-- Daily cost and energy per UTC day and device from sum of truncated watts over all rows.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), g AS (
  SELECT day, device_id, CAST(count(*) AS BIGINT) AS reading_count, CAST(sum(watts) AS BIGINT) AS sum_watts
  FROM r GROUP BY day, device_id
)
SELECT day, device_id, reading_count, sum_watts,
       sum_watts / reading_count AS watts_per_reading,
       sum_watts / reading_count / 1000 * 0.07 * 24 AS daily_cost,
       sum_watts / reading_count * 24 AS daily_wh
FROM g
