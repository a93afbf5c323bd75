-- Gaps of more than one hour between consecutive distinct reading times of a device.
WITH p AS (
  SELECT DISTINCT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id, ts
  FROM power_readings WHERE ts IS NOT NULL
), n AS (
  SELECT device_id, ts, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS nxt FROM p
)
SELECT device_id, ts AS gap_start, nxt AS gap_end, (nxt - ts) / 60000.0 AS gap_minutes
FROM n WHERE nxt - ts > 3600000
