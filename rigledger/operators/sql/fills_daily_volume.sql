-- Bought and sold size and absolute quote value per written day and product, each trade once.
WITH once AS (
  SELECT * FROM fills QUALIFY row_number() OVER (PARTITION BY trade_id, product) = 1
), v AS (
  SELECT *, TRY_CAST(substr(created_at, 1, 10) AS DATE) AS day,
    CASE WHEN regexp_matches(trim(size), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(size) AS DECIMAL(38,12)) END AS sz,
    CASE WHEN regexp_matches(trim(total), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN abs(TRY_CAST(trim(total) AS DECIMAL(38,12))) END AS val
  FROM once
  WHERE regexp_matches(created_at, '^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:[.][0-9]+)?)Z?$')
    AND TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL
)
SELECT day, product, CAST(count(*) AS BIGINT) AS fills,
  CAST(coalesce(sum(sz) FILTER (WHERE side = 'BUY'), 0) AS DOUBLE) AS buy_size,
  CAST(coalesce(sum(sz) FILTER (WHERE side = 'SELL'), 0) AS DOUBLE) AS sell_size,
  CAST(coalesce(sum(val) FILTER (WHERE side = 'BUY'), 0) AS DOUBLE) AS buy_value,
  CAST(coalesce(sum(val) FILTER (WHERE side = 'SELL'), 0) AS DOUBLE) AS sell_value
FROM v GROUP BY day, product
