-- Readings more than four population standard deviations from their device's mean power.
WITH r AS (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    log_file, line_no, ts,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(pw) AS DOUBLE) END AS watts
  FROM power_readings
), k AS (SELECT * FROM r WHERE ts IS NOT NULL AND watts IS NOT NULL),
s AS (SELECT device_id, avg(watts) AS mean, stddev_pop(watts) AS std FROM k GROUP BY device_id)
SELECT k.device_id, k.log_file, k.line_no, k.ts, k.watts, (k.watts - s.mean) / s.std AS z
FROM k JOIN s ON k.device_id = s.device_id
WHERE s.std > 0 AND abs(k.watts - s.mean) > 4 * s.std
