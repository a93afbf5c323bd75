-- Payout value minus electricity cost for device-days with both readings and payouts; day price = mean.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), e AS (
  SELECT day, device_id, sum(watts) / count(*) / 1000 * 0.07 * 24 AS daily_cost
  FROM r GROUP BY day, device_id
), p AS (
  SELECT
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
    rig_id AS device_id,
    CAST(sum(CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN TRY_CAST(trim(amount) AS DECIMAL(28,10)) END) AS DOUBLE) AS payout_amount
  FROM payouts GROUP BY ALL
), s AS (
  SELECT day, avg(price) AS price FROM (
    SELECT
      CASE WHEN regexp_matches(snapped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
           THEN TRY_CAST(substr(snapped_at, 1, 10) AS DATE) END AS day,
      CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
           THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
    FROM price_snapshots) WHERE day IS NOT NULL GROUP BY day
)
SELECT e.day, e.device_id, e.daily_cost, p.payout_amount, s.price,
       s.price * p.payout_amount AS payout_value,
       s.price * p.payout_amount - e.daily_cost AS margin
FROM e JOIN p ON e.day = p.day AND e.device_id = p.device_id
LEFT JOIN s ON s.day = e.day
WHERE e.day IS NOT NULL AND e.device_id IS NOT NULL
