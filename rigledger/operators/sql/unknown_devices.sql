-- Ids in power logs or payouts with no exact match in the device lookup, with row counts.
WITH r AS (
  SELECT regexp_replace(regexp_extract(log_file, '[^/]*$'), '-log-[0-9]+[.]json$', '') AS device_id, count(*) AS n
  FROM power_readings GROUP BY 1
), p AS (
  SELECT rig_id AS device_id, count(*) AS n FROM payouts WHERE rig_id IS NOT NULL GROUP BY 1
), ids AS (
  SELECT coalesce(r.device_id, p.device_id) AS device_id, coalesce(r.n, 0) AS reading_rows, coalesce(p.n, 0) AS payout_rows
  FROM r FULL OUTER JOIN p ON r.device_id = p.device_id
)
SELECT device_id, CAST(reading_rows AS BIGINT) AS reading_rows, CAST(payout_rows AS BIGINT) AS payout_rows
FROM ids WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT id FROM devices WHERE id IS NOT NULL)
