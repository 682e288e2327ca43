WITH per_community AS (
  SELECT author, community, count(DISTINCT id) AS n
  FROM submissions WHERE author <> '' GROUP BY ALL
)
SELECT author, sum(n)::BIGINT AS submissions, count(*) AS communities,
  first(community ORDER BY n DESC, community) AS top_community, max(n) / sum(n) AS top_share
FROM per_community GROUP BY author
