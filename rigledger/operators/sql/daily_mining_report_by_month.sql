-- The daily mining report with the year and month of its day, as stored by month.
SELECT *, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month FROM (
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id,
    CASE WHEN regexp_matches(trim(pw), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trunc(CAST(trim(pw) AS DOUBLE)) AS INTEGER) END AS watts
  FROM power_readings
), e AS (
  SELECT day, device_id, CAST(count(*) AS BIGINT) AS reading_count, CAST(sum(watts) AS BIGINT) AS sum_watts,
         max(watts) AS max_watts, min(watts) AS min_watts, avg(watts) AS avg_watts
  FROM r GROUP BY day, device_id
), p AS (
  SELECT
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
    rig_id AS device_id,
    CAST(count(*) AS BIGINT) AS payout_count,
    CAST(sum(CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN TRY_CAST(trim(amount) AS DECIMAL(28,10)) END) AS DOUBLE) AS payout_amount
  FROM payouts GROUP BY ALL
), s AS (
  SELECT
    CASE WHEN regexp_matches(snapped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN TRY_CAST(substr(snapped_at, 1, 10) AS DATE) END AS day,
    CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM price_snapshots
), pp AS (
  SELECT p.*, s.price FROM p LEFT JOIN s ON p.day = s.day
), j AS (
  SELECT coalesce(e.day, pp.day) AS day, coalesce(e.device_id, pp.device_id) AS device_id,
         e.device_id AS energy_device_id,
         e.reading_count, e.sum_watts, e.max_watts, e.min_watts, e.avg_watts,
         pp.payout_count, pp.payout_amount, pp.price
  FROM e FULL OUTER JOIN pp ON e.day = pp.day AND e.device_id = pp.device_id
)
SELECT j.day, j.device_id, j.reading_count, j.sum_watts, j.max_watts, j.min_watts, j.avg_watts,
       j.payout_count, j.payout_amount, j.price, j.price * j.payout_amount AS payout_value,
       j.sum_watts / j.reading_count AS watts_per_reading,
       j.sum_watts / j.reading_count / 1000 * 0.07 * 24 AS daily_cost,
       j.sum_watts / j.reading_count * 24 AS daily_wh,
       d.name AS device_name
FROM j LEFT JOIN devices d ON d.id = j.energy_device_id
)
