-- Least-squares fit of daily payout amount on daily energy over device-days with both.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), e AS (
  SELECT day, device_id, sum(watts) / count(*) * 24 AS x FROM r GROUP BY day, device_id
), p AS (
  SELECT
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
    rig_id AS device_id,
    CAST(sum(CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN TRY_CAST(trim(amount) AS DECIMAL(28,10)) END) AS DOUBLE) AS y
  FROM payouts GROUP BY ALL
), pts AS (
  SELECT e.x, p.y FROM e JOIN p ON e.day = p.day AND e.device_id = p.device_id WHERE e.x IS NOT NULL AND p.y IS NOT NULL
), fit AS (
  SELECT count(*) AS points, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, avg(y) AS my FROM pts
)
SELECT CAST(fit.points AS BIGINT) AS points, fit.a AS intercept, fit.b AS slope,
  1 - sum(power(pts.y - (fit.a + fit.b * pts.x), 2)) / sum(power(pts.y - fit.my, 2)) AS r2
FROM pts, fit GROUP BY fit.points, fit.a, fit.b
