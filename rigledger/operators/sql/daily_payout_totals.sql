-- Payout count and decimal sum of readable amounts per written day and rig id as written.
SELECT
  CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
       THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
  rig_id AS device_id,
  CAST(count(*) AS BIGINT) AS payout_count,
  CAST(sum(CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(amount) AS DECIMAL(28,10)) END) AS DOUBLE) AS payout_amount
FROM payouts
GROUP BY ALL
