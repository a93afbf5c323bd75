-- Best idle/active threshold per device: the split of truncated watts with the least squared error.
WITH r AS (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS w
  FROM power_readings
), v AS (
  SELECT device_id, w, count(*) AS n, sum(CAST(w AS BIGINT)) AS s, sum(CAST(w AS BIGINT) * w) AS q
  FROM r WHERE w IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT device_id, w,
    CAST(sum(n) OVER a AS DOUBLE) AS n1, CAST(sum(s) OVER a AS DOUBLE) AS s1, CAST(sum(q) OVER a AS DOUBLE) AS q1,
    CAST(sum(n) OVER t AS DOUBLE) AS nt, CAST(sum(s) OVER t AS DOUBLE) AS st, CAST(sum(q) OVER t AS DOUBLE) AS qt
  FROM v
  WINDOW a AS (PARTITION BY device_id ORDER BY w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         t AS (PARTITION BY device_id)
), k AS (
  SELECT device_id, w, n1, s1, nt, st,
    (q1 - s1 * s1 / n1) + ((qt - q1) - (st - s1) * (st - s1) / (nt - n1)) AS sse
  FROM c WHERE n1 < nt
)
SELECT device_id, w AS threshold, s1 / n1 AS idle_mean, (st - s1) / (nt - n1) AS active_mean,
  (nt - n1) / nt AS active_share
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY sse, w) AS rn FROM k) WHERE rn = 1
