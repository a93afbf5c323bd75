-- Per device-month: energy days, energy, cost, coins, their value at mean daily prices and the net.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), e AS (
  SELECT day, device_id, sum(watts) / count(*) / 1000 * 0.07 * 24 AS daily_cost, sum(watts) / count(*) * 24 AS daily_wh
  FROM r WHERE day IS NOT NULL AND device_id IS NOT NULL GROUP BY day, device_id
), p AS (
  SELECT * FROM (
    SELECT
      CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
           THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
      rig_id AS device_id,
      CAST(sum(CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN TRY_CAST(trim(amount) AS DECIMAL(28,10)) END) AS DOUBLE) AS payout_amount
    FROM payouts GROUP BY ALL) WHERE day IS NOT NULL AND device_id IS NOT NULL
), s AS (
  SELECT day, avg(price) AS price FROM (
    SELECT
      CASE WHEN regexp_matches(snapped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
           THEN TRY_CAST(substr(snapped_at, 1, 10) AS DATE) END AS day,
      CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
           THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
    FROM price_snapshots) WHERE day IS NOT NULL GROUP BY day
), j AS (
  SELECT coalesce(e.day, p.day) AS day, coalesce(e.device_id, p.device_id) AS device_id,
         e.daily_cost, e.daily_wh, e.day IS NOT NULL AS has_energy, p.day IS NOT NULL AS has_payout,
         p.payout_amount, s.price
  FROM e FULL OUTER JOIN p ON e.day = p.day AND e.device_id = p.device_id
  LEFT JOIN s ON s.day = coalesce(e.day, p.day)
)
SELECT device_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE has_energy) AS BIGINT) AS energy_days,
       coalesce(sum(daily_wh), 0) AS energy_wh,
       coalesce(sum(daily_cost), 0) AS electricity_cost,
       coalesce(sum(payout_amount), 0) AS coins,
       coalesce(sum(price * payout_amount), 0) AS coin_value,
       CAST(count(*) FILTER (WHERE has_payout AND price IS NULL) AS BIGINT) AS unpriced_days,
       coalesce(sum(price * payout_amount), 0) - coalesce(sum(daily_cost), 0) AS net
FROM j GROUP BY ALL
