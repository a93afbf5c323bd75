-- The latest reading of every device; ties on ts take the largest power text, null lowest.
WITH r AS (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id, ts, pw
  FROM power_readings WHERE ts IS NOT NULL
)
SELECT device_id, last_ts, last_pw, readings FROM (
  SELECT device_id, ts AS last_ts, pw AS last_pw, count(*) OVER (PARTITION BY device_id) AS readings,
    row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, CAST(pw AS BLOB) DESC NULLS LAST) AS rn
  FROM r
) WHERE rn = 1
