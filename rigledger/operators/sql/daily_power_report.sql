-- Reading count, mean truncated power and hourly cost per written day and device name.
WITH r AS (
  SELECT
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
    name,
    CASE WHEN regexp_matches(trim(watts), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(watts) AS DOUBLE)) AS INTEGER) END AS w
  FROM named_readings
)
SELECT day, name, CAST(count(*) AS BIGINT) AS reading_count,
       avg(w) AS avg_watts, avg(w) / 1000 AS avg_kw, avg(w) / 1000 * 0.07 AS hourly_cost
FROM r GROUP BY day, name
