-- Fills with an unreadable time, size, price, fee or total, with the first reason.
WITH r AS (
  SELECT *,
    coalesce(regexp_matches(created_at, '^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:[.][0-9]+)?)Z?$')
      AND TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL, false) AS time_ok,
    coalesce(regexp_matches(trim(size), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false) AS size_ok,
    coalesce(regexp_matches(trim(price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false) AS price_ok,
    coalesce(regexp_matches(trim(fee), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false) AS fee_ok,
    coalesce(regexp_matches(trim(total), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false) AS total_ok
  FROM fills
)
SELECT trade_id, product, created_at, size,
  CASE WHEN NOT time_ok THEN 'bad_time' WHEN NOT size_ok THEN 'bad_size' WHEN NOT price_ok THEN 'bad_price'
       WHEN NOT fee_ok THEN 'bad_fee' WHEN NOT total_ok THEN 'bad_total' END AS reason
FROM r WHERE NOT (time_ok AND size_ok AND price_ok AND fee_ok AND total_ok)
