-- Count, sum, max, min and mean of truncated watts per UTC day and device.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
)
SELECT day, device_id,
       CAST(count(*) AS BIGINT) AS reading_count,
       CAST(sum(watts) AS BIGINT) AS sum_watts,
       max(watts) AS max_watts,
       min(watts) AS min_watts,
       avg(watts) AS avg_watts
FROM r
GROUP BY day, device_id
