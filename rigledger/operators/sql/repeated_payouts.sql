-- Transactions with more than one payout row and whether their rows differ.
WITH d AS (
  SELECT tx_id, count(*) AS n FROM payouts GROUP BY tx_id, confirmed, date, type, label, address, amount, asset, rig_id
)
SELECT tx_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, count(*) > 1 AS conflicting
FROM d GROUP BY tx_id HAVING sum(n) > 1
