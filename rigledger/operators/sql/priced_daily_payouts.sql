-- Daily payout totals per rig paired with every price snapshot of the same written day.
WITH p AS (
  SELECT
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
    rig_id AS device_id,
    CAST(count(*) AS BIGINT) AS payout_count,
    CAST(sum(CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN TRY_CAST(trim(amount) AS DECIMAL(28,10)) END) AS DOUBLE) AS payout_amount
  FROM payouts GROUP BY ALL
), s AS (
  SELECT
    CASE WHEN regexp_matches(snapped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN TRY_CAST(substr(snapped_at, 1, 10) AS DATE) END AS day,
    CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM price_snapshots
)
SELECT p.day, p.device_id, p.payout_count, p.payout_amount, s.price, s.price * p.payout_amount AS payout_value
FROM p LEFT JOIN s ON p.day = s.day
