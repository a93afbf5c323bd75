-- Rigs grouped into connected components through shared payout addresses.
WITH RECURSIVE e AS (
  SELECT DISTINCT rig_id, address FROM payouts WHERE rig_id IS NOT NULL AND address IS NOT NULL
), link AS (
  SELECT DISTINCT a.rig_id AS src, b.rig_id AS dst FROM e a JOIN e b ON a.address = b.address
), reach(src, dst) AS (
  SELECT src, dst FROM link
  UNION
  SELECT r.src, l.dst FROM reach r JOIN link l ON r.dst = l.src
), g AS (
  SELECT src AS rig_id, min(CAST(dst AS BLOB)) AS gid, count(DISTINCT dst) AS group_size FROM reach GROUP BY src
)
SELECT g.rig_id, CAST(g.gid AS VARCHAR) AS group_id, CAST(g.group_size AS BIGINT) AS group_size,
  CAST((SELECT count(DISTINCT address) FROM e WHERE e.rig_id = g.rig_id) AS BIGINT) AS addresses
FROM g
