-- The five devices with the highest summed daily cost in each UTC calendar month.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), d AS (
  SELECT day, device_id, sum(watts) / count(*) / 1000 * 0.07 * 24 AS daily_cost FROM r GROUP BY day, device_id
), m AS (
  SELECT device_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, sum(daily_cost) AS month_cost
  FROM d WHERE day IS NOT NULL AND daily_cost IS NOT NULL GROUP BY ALL
)
SELECT year, month, rank, device_id, month_cost FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY month_cost DESC, CAST(device_id AS BLOB)) AS INTEGER) AS rank FROM m
) WHERE rank <= 5
