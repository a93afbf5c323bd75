-- Whole-fleet daily cost and energy: sums over devices of each device's daily figures.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), g AS (
  SELECT day, device_id, count(*) AS n, sum(watts) / count(*) AS wpr
  FROM r GROUP BY day, device_id
)
SELECT day,
       CAST(count(device_id) AS BIGINT) AS device_count,
       CAST(sum(n) AS BIGINT) AS reading_count,
       sum(wpr / 1000 * 0.07 * 24) AS fleet_daily_cost,
       sum(wpr * 24) AS fleet_daily_wh
FROM g GROUP BY day
