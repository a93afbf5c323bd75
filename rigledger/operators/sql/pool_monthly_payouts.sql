-- Payouts per pool label and written month: rows, rigs paid, coins and their value at mean daily prices.
WITH p AS (
  SELECT label, rig_id,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
    CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(amount) AS DECIMAL(28,10)) END AS amount
  FROM (SELECT DISTINCT * FROM payouts WHERE type IN ('Mined', 'Received with') AND upper(trim(asset)) = 'QRV')
), s AS (
  SELECT day, avg(price) AS price FROM (
    SELECT
      CASE WHEN regexp_matches(snapped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN TRY_CAST(substr(snapped_at, 1, 10) AS DATE) END AS day,
      CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
    FROM price_snapshots) WHERE day IS NOT NULL GROUP BY day
)
SELECT label, CAST(year(p.day) AS INTEGER) AS year, CAST(month(p.day) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS payouts, CAST(count(DISTINCT rig_id) AS BIGINT) AS rigs,
  CAST(sum(amount) AS DOUBLE) AS coins, sum(CAST(amount AS DOUBLE) * s.price) AS coin_value
FROM p LEFT JOIN s ON p.day = s.day
WHERE p.day IS NOT NULL
GROUP BY 1, 2, 3
