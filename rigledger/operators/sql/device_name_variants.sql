-- Normal forms of device names (trimmed, lower-cased) written in two or more ways.
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normal_name,
  CAST(count(DISTINCT name) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM named_readings WHERE name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT name) >= 2
