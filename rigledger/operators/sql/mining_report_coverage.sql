-- Row counts of the daily mining report per overlapping coverage category.
WITH r AS (
  SELECT
    CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS day,
    regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id
  FROM power_readings
), e AS (
  SELECT day, device_id, count(*) AS reading_count FROM r GROUP BY day, device_id
), p AS (
  SELECT
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
    rig_id AS device_id, count(*) AS payout_count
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
  SELECT e.device_id AS energy_device_id, e.reading_count, pp.payout_count, pp.price
  FROM e FULL OUTER JOIN pp ON e.day = pp.day AND e.device_id = pp.device_id
), rep AS (
  SELECT j.*, d.name AS device_name FROM j LEFT JOIN devices d ON d.id = j.energy_device_id
), c AS (
  SELECT
    count(*) FILTER (WHERE reading_count IS NOT NULL AND payout_count IS NOT NULL) AS both_,
    count(*) FILTER (WHERE payout_count IS NULL) AS energy_only,
    count(*) FILTER (WHERE reading_count IS NULL) AS payout_only,
    count(*) FILTER (WHERE payout_count IS NOT NULL AND price IS NULL) AS unpriced_payout,
    count(*) FILTER (WHERE reading_count IS NOT NULL AND device_name IS NULL) AS unnamed_energy
  FROM rep
)
SELECT 'both' AS category, CAST(both_ AS BIGINT) AS rows FROM c
UNION ALL SELECT 'energy_only', CAST(energy_only AS BIGINT) FROM c
UNION ALL SELECT 'payout_only', CAST(payout_only AS BIGINT) FROM c
UNION ALL SELECT 'unpriced_payout', CAST(unpriced_payout AS BIGINT) FROM c
UNION ALL SELECT 'unnamed_energy', CAST(unnamed_energy AS BIGINT) FROM c
