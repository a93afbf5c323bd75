-- Per log file: unusable, suspicious and repeated record counts and whether it landed late.
WITH n AS (
  SELECT *, regexp_matches(coalesce(trim(pw), ''), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS is_num
  FROM power_readings
), d AS (
  SELECT log_file, count(*) AS distinct_rows FROM (SELECT DISTINCT log_file, line_no, ts, pw, landed_at FROM power_readings) GROUP BY log_file
)
SELECT n.log_file,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS null_ts,
  CAST(count(*) FILTER (WHERE ts < 100000000000) AS BIGINT) AS seconds_ts,
  CAST(count(*) FILTER (WHERE NOT is_num) AS BIGINT) AS bad_pw,
  CAST(count(*) FILTER (WHERE CASE WHEN is_num THEN TRY_CAST(trim(pw) AS DOUBLE) < 0 ELSE false END) AS BIGINT) AS negative_pw,
  CAST(count(*) FILTER (WHERE pw <> trim(pw)) AS BIGINT) AS padded_pw,
  CAST(count(*) - any_value(d.distinct_rows) AS BIGINT) AS repeated_rows,
  coalesce(CAST(epoch_ms(max(landed_at)) AS BIGINT) - max(ts) > 86400000, false) AS landed_late
FROM n JOIN d ON n.log_file = d.log_file
GROUP BY n.log_file
