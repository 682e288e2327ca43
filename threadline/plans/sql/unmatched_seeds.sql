WITH names AS (SELECT DISTINCT community FROM submissions),
seeds AS (SELECT community, count(*) AS arrivals FROM seed_feed GROUP BY community),
missing AS (
  SELECT s.community, s.arrivals, lower(trim(s.community)) AS folded
  FROM seeds s WHERE s.community NOT IN (SELECT community FROM names)
),
candidates AS (
  SELECT lower(trim(community)) AS folded, list_sort(list(DISTINCT community)) AS suggestions
  FROM names
  WHERE lower(trim(community)) IN (SELECT folded FROM missing)
  GROUP BY 1
)
SELECT m.community, CAST(m.arrivals AS BIGINT) AS arrivals,
       coalesce(c.suggestions, CAST([] AS VARCHAR[])) AS suggestions
FROM missing m LEFT JOIN candidates c ON c.folded = m.folded
