WITH per_name AS (
  SELECT community, count(*) AS rows FROM submissions GROUP BY community
),
named AS (
  SELECT lower(trim(community)) AS folded, community, rows FROM per_name
),
spellings AS (
  SELECT folded, count(*) AS spellings FROM named GROUP BY folded HAVING count(*) >= 2
)
SELECT n.folded, n.community, CAST(n.rows AS BIGINT) AS rows, CAST(s.spellings AS BIGINT) AS spellings
FROM named n JOIN spellings s ON s.folded = n.folded
