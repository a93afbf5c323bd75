-- Reading count, mean and max truncated watts per device and UTC hour of day.
WITH r AS (
  SELECT
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CAST((floor(ts / 3600000) % 24 + 24) % 24 AS INTEGER) AS hour,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings WHERE ts IS NOT NULL
)
SELECT device_id, hour, CAST(count(*) AS BIGINT) AS reading_count, avg(watts) AS avg_watts, max(watts) AS max_watts
FROM r GROUP BY device_id, hour
