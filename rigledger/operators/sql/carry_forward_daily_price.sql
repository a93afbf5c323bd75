-- One price per calendar day over the known span, carrying the last known price forward.
WITH s AS (
  SELECT
    CASE WHEN regexp_matches(snapped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN TRY_CAST(substr(snapped_at, 1, 10) AS DATE) END AS day,
    snapped_at,
    CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM price_snapshots
), k AS (
  SELECT day, price FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY CAST(snapped_at AS BLOB) DESC, price DESC) AS rn
    FROM s WHERE day IS NOT NULL AND price IS NOT NULL
  ) WHERE rn = 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k
)
SELECT cal.day,
  (SELECT k2.price FROM k k2 WHERE k2.day <= cal.day ORDER BY k2.day DESC LIMIT 1) AS price,
  k.price IS NULL AS filled
FROM cal LEFT JOIN k ON cal.day = k.day
