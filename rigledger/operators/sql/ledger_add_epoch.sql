-- Ledger rows with unix replaced by the epoch seconds of date read as UTC wall-clock time.
SELECT activity, price_per_coin, time, date,
  CAST(epoch(
    CASE WHEN regexp_matches(date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}(?:[.][0-9]+)?))?$')
    THEN try(make_timestamp(
      CAST(regexp_extract(date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})', 1) AS BIGINT),
      CAST(regexp_extract(date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})', 2) AS BIGINT),
      CAST(regexp_extract(date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})', 3) AS BIGINT),
      coalesce(TRY_CAST(regexp_extract(date, '[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}(?:[.][0-9]+)?)$', 1) AS BIGINT), 0),
      coalesce(TRY_CAST(regexp_extract(date, '[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}(?:[.][0-9]+)?)$', 2) AS BIGINT), 0),
      coalesce(TRY_CAST(regexp_extract(date, '[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}(?:[.][0-9]+)?)$', 3) AS DOUBLE), 0)))
    END) AS BIGINT) AS unix,
  order_total, amount, coin, source
FROM ledger
