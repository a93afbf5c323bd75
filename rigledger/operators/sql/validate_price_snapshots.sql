-- Days in the written-day span whose snapshot is missing, unreadable, conflicting or repeated.
WITH s AS (
  SELECT
    CASE WHEN regexp_matches(snapped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN TRY_CAST(substr(snapped_at, 1, 10) AS DATE) END AS day,
    CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM price_snapshots
), g AS (
  SELECT day, count(*) AS n, count(DISTINCT price) AS dp, count(price) AS readable FROM s WHERE day IS NOT NULL GROUP BY day
), cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM g
), f AS (
  SELECT cal.day, coalesce(n, 0) AS n, coalesce(dp, 0) AS dp, coalesce(readable, 0) AS readable
  FROM cal LEFT JOIN g ON cal.day = g.day
)
SELECT day, CAST(n AS BIGINT) AS snapshot_rows, CAST(dp AS BIGINT) AS distinct_prices,
  CASE WHEN n = 0 THEN 'missing' WHEN readable = 0 THEN 'unreadable' WHEN dp >= 2 THEN 'conflicting'
       WHEN n >= 2 THEN 'repeated' END AS issue
FROM f WHERE NOT (n = 1 AND readable = 1)
