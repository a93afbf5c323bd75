-- Least-squares trend of monthly energy per device since January 2021 and its next-month value.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings WHERE ts >= 1609459200000
), d AS (
  SELECT day, device_id, sum(watts) / count(*) * 24 AS daily_wh FROM r GROUP BY day, device_id
), m AS (
  SELECT device_id, (year(day) - 2021) * 12 + month(day) - 1 AS m, sum(daily_wh) AS y FROM d GROUP BY 1, 2
), f AS (
  SELECT device_id, count(*) AS months, regr_slope(y, m) AS slope, regr_intercept(y, m) AS intercept, max(m) AS last_m
  FROM m WHERE y IS NOT NULL GROUP BY device_id
)
SELECT device_id, CAST(months AS BIGINT) AS months, slope, intercept + slope * (last_m + 1) AS forecast_wh
FROM f WHERE months >= 3
