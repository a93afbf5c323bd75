-- Device-hours (UTC) whose mean truncated power is above 1500 W.
SELECT device_id, hour_start, readings, avg_watts FROM (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    make_timestamp(CAST(floor(ts / 3600000) * 3600000000 AS BIGINT)) AS hour_start,
    CAST(count(*) AS BIGINT) AS readings,
    avg(CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END) AS avg_watts
  FROM power_readings WHERE ts IS NOT NULL GROUP BY 1, 2
) WHERE avg_watts > 1500
