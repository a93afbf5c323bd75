-- Running holdings per coin at the end of each day with valid ledger entries.
WITH r AS (
  SELECT lower(trim(coin)) AS coin,
    CASE WHEN regexp_matches(date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?$')
          AND try(make_timestamp(
              CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), CAST(substr(date, 9, 2) AS BIGINT),
              coalesce(TRY_CAST(regexp_extract(date, ' ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS BIGINT), 0),
              coalesce(TRY_CAST(regexp_extract(date, ' ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS BIGINT), 0),
              coalesce(TRY_CAST(regexp_extract(date, ' ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS DOUBLE), 0))) IS NOT NULL
         THEN CAST(substr(date, 1, 10) AS DATE) END AS day,
    CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(amount) AS DECIMAL(38,12)) END AS amount
  FROM ledger
), d AS (
  SELECT coin, day, sum(amount) AS day_change FROM r WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY coin, day
)
SELECT coin, day, CAST(day_change AS DOUBLE) AS day_change,
  CAST(sum(day_change) OVER (PARTITION BY coin ORDER BY day) AS DOUBLE) AS balance
FROM d
