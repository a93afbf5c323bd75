-- Share of each UTC day a device was reporting, each reading held until the next (at most one hour).
WITH p AS (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id, ts,
    max(CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(pw) AS DOUBLE) END) AS watts
  FROM power_readings
  WHERE ts BETWEEN epoch_ms(TIMESTAMP '2000-01-01') AND epoch_ms(landed_at) + 86400000
    AND regexp_matches(coalesce(trim(pw), ''), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
  GROUP BY 1, 2
), h AS (
  SELECT device_id, ts, watts,
    CASE WHEN lead(ts) OVER w IS NOT NULL THEN least(lead(ts) OVER w, ts + 3600000) END AS e,
    (floor(ts / 86400000) + 1) * 86400000 AS midnight,
    CAST(floor(ts / 86400000) AS INTEGER) AS d0
  FROM p
  WINDOW w AS (PARTITION BY device_id ORDER BY ts)
), pieces AS (
  SELECT device_id, watts, d0 AS d, least(e, midnight) - ts AS ms FROM h WHERE e IS NOT NULL
  UNION ALL
  SELECT device_id, watts, d0 + 1, e - midnight FROM h WHERE e IS NOT NULL AND e > midnight
)
, covered AS (
  SELECT device_id, d, sum(ms) / 3600000.0 AS hours, lead(d) OVER (PARTITION BY device_id ORDER BY d) AS until
  FROM pieces WHERE ms > 0 GROUP BY device_id, d
), days AS (
  SELECT device_id, d, hours FROM covered
  UNION ALL
  SELECT device_id, unnest(range(d + 1, until)), 0.0 FROM covered WHERE until - d > 1
)
SELECT device_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day,
  hours AS covered_hours, hours / 24.0 AS uptime_share
FROM days
