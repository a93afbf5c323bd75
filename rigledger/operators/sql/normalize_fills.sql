-- Exchange fills with the ledger interchange columns appended.
SELECT f.* EXCLUDE (d), '----->' AS "Prep Columns ->", d AS created_date, '--------------->' AS "Starting here ->",
  side AS "Activity", price AS "PricePerCoin", strftime(d, '%Y-%m-%d') AS "Time",
  strftime(d, '%Y-%m-%d') || ' 00:00:00' AS "Date", CAST(epoch(CAST(d AS TIMESTAMP)) AS BIGINT) AS "Unix",
  abs(CASE WHEN regexp_matches(trim(total), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
           THEN TRY_CAST(trim(total) AS DOUBLE) END) AS "Order",
  size AS "Amount", size_unit AS "Coin", 'Coinbase Pro' AS "Source", 'Coinbase Pro' AS "FormatName"
FROM (SELECT *, CASE WHEN regexp_matches(created_at, '^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:[.][0-9]+)?)Z?$')
                      AND TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL
                     THEN CAST(substr(created_at, 1, 10) AS DATE) END AS d FROM fills) f
