-- Ledger entries with an unreadable date, amount, price or order total, with the first reason.
WITH r AS (
  SELECT *,
    coalesce(regexp_matches(date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?$')
      AND try(make_timestamp(
          CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), CAST(substr(date, 9, 2) AS BIGINT),
          coalesce(TRY_CAST(regexp_extract(date, ' ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS BIGINT), 0),
          coalesce(TRY_CAST(regexp_extract(date, ' ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS BIGINT), 0),
          coalesce(TRY_CAST(regexp_extract(date, ' ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS DOUBLE), 0))) IS NOT NULL, false) AS date_ok,
    coalesce(regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false) AS amount_ok,
    price_per_coin IS NULL OR trim(price_per_coin) = ''
      OR regexp_matches(trim(price_per_coin), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS price_ok,
    order_total IS NULL OR trim(order_total) = ''
      OR regexp_matches(trim(order_total), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS order_ok
  FROM ledger
)
SELECT activity, price_per_coin, time, date, unix, order_total, amount, coin, source,
  CASE WHEN NOT date_ok THEN 'bad_date' WHEN NOT amount_ok THEN 'bad_amount'
       WHEN NOT price_ok THEN 'bad_price' WHEN NOT order_ok THEN 'bad_order' END AS reason
FROM r WHERE NOT (date_ok AND amount_ok AND price_ok AND order_ok)
