-- Mean truncated power per device and UTC month, projected to daily and monthly energy and cost.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), g AS (
  SELECT device_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS reading_count, avg(watts) AS avg_watts
  FROM r GROUP BY ALL
)
SELECT device_id, year, month, reading_count, avg_watts,
       avg_watts / 1000 AS avg_kw,
       avg_watts / 1000 * 0.07 * 24 AS daily_cost,
       avg_watts / 1000 * 0.07 * 24 * 30 AS monthly_cost,
       avg_watts / 1000 * 24 AS daily_kwh,
       avg_watts / 1000 * 24 * 30 AS monthly_kwh
FROM g
