-- Per device-month: electricity cost, coins paid to the rig id, and cost per coin.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), d AS (
  SELECT day, device_id, sum(watts) / count(*) / 1000 * 0.07 * 24 AS daily_cost FROM r GROUP BY day, device_id
), c AS (
  SELECT device_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, sum(daily_cost) AS electricity_cost
  FROM d WHERE day IS NOT NULL AND daily_cost IS NOT NULL GROUP BY ALL
), p AS (
  SELECT rig_id AS device_id, CAST(year(pd) AS INTEGER) AS year, CAST(month(pd) AS INTEGER) AS month,
    CAST(sum(amt) AS DOUBLE) AS coins
  FROM (
    SELECT rig_id,
      CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS pd,
      CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
           THEN TRY_CAST(trim(amount) AS DECIMAL(28,10)) END AS amt
    FROM payouts
  ) WHERE pd IS NOT NULL AND rig_id IS NOT NULL GROUP BY ALL
)
SELECT c.device_id, c.year, c.month, c.electricity_cost, p.coins,
  CASE WHEN p.coins > 0 THEN c.electricity_cost / p.coins END AS breakeven_price
FROM c LEFT JOIN p ON c.device_id = p.device_id AND c.year = p.year AND c.month = p.month
