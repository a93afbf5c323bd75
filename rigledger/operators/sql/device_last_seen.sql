-- Per device: latest reading time, its power text (largest on ties, null lowest) and the latest landing.
WITH r AS (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id, ts, pw, landed_at
  FROM power_readings WHERE ts IS NOT NULL
)
SELECT device_id, last_ts, last_pw, last_landed_at FROM (
  SELECT device_id, ts AS last_ts, pw AS last_pw, max(landed_at) OVER (PARTITION BY device_id) AS last_landed_at,
    row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, CAST(pw AS BLOB) DESC NULLS LAST) AS rn
  FROM r
) WHERE rn = 1
