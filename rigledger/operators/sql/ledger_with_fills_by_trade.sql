-- The stored ledger after merging fills by (trade_id, product): ledger rows plus one ledger-form row per fill key.
SELECT activity, price_per_coin, time, date, unix, order_total, amount, coin, source,
  CAST(NULL AS BIGINT) AS trade_id, CAST(NULL AS VARCHAR) AS product
FROM ledger
UNION ALL
SELECT side, price,
  strftime(d, '%Y-%m-%d'),
  strftime(d, '%Y-%m-%d') || ' 00:00:00',
  CAST(CAST(epoch(CAST(d AS TIMESTAMP)) AS BIGINT) AS VARCHAR),
  CASE WHEN regexp_matches(trim(total), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN regexp_replace(trim(total), '^[+-]', '') END,
  size, size_unit, 'Coinbase Pro', trade_id, product
FROM (
  SELECT *, CASE WHEN regexp_matches(created_at, '^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:[.][0-9]+)?)Z?$')
                  AND TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL
                 THEN CAST(substr(created_at, 1, 10) AS DATE) END AS d
  FROM fills QUALIFY row_number() OVER (PARTITION BY trade_id, product) = 1
)
