-- Entries and decimal totals per trimmed, lower-cased coin and activity.
SELECT lower(trim(coin)) AS coin, lower(trim(activity)) AS activity,
  CAST(count(*) AS BIGINT) AS entries,
  CAST(sum(CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(amount) AS DECIMAL(38,12)) END) AS DOUBLE) AS total_amount,
  CAST(sum(CASE WHEN regexp_matches(trim(order_total), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(order_total) AS DECIMAL(38,12)) END) AS DOUBLE) AS total_order
FROM ledger GROUP BY 1, 2
