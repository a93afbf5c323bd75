-- Distinct payouts with a readable UTC time and amount, typed.
WITH d AS (SELECT DISTINCT tx_id, confirmed, date, type, label, address, amount, asset, rig_id FROM payouts),
t AS (
  SELECT *,
    CASE WHEN regexp_matches(date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:[.][0-9]+)?)Z?$')
         THEN TRY_CAST(replace(replace(date, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS paid_at,
    CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount_value
  FROM d
)
SELECT tx_id,
  CASE confirmed WHEN 'true' THEN true WHEN 'false' THEN false END AS confirmed,
  paid_at, CAST(paid_at AS DATE) AS day, type, label, address, amount_value, asset, rig_id
FROM t WHERE paid_at IS NOT NULL AND amount_value IS NOT NULL
