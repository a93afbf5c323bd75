-- One reading per (device, ts): the copy that landed first, then smallest path, then line number.
WITH r AS (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id, *
  FROM power_readings WHERE ts IS NOT NULL
)
SELECT device_id, ts, log_file, line_no, pw, landed_at, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY device_id, ts) AS copies,
    row_number() OVER (PARTITION BY device_id, ts ORDER BY landed_at, CAST(log_file AS BLOB), line_no, pw NULLS FIRST) AS rn
  FROM r
) WHERE rn = 1
