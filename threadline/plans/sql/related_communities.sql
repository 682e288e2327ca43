WITH post AS (
  SELECT community, id, author, created_at FROM submissions
  QUALIFY row_number() OVER (PARTITION BY community, id
    ORDER BY score DESC NULLS LAST, author DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
recent AS (
  SELECT author, community FROM post WHERE author <> ''
  QUALIFY row_number() OVER (PARTITION BY author
    ORDER BY created_at DESC NULLS LAST, id DESC, community) <= 3
),
shared AS (
  SELECT a.community, b.community AS related, count(DISTINCT author) AS authors
  FROM recent a JOIN recent b USING (author) WHERE a.community <> b.community GROUP BY ALL
)
SELECT community, (row_number() OVER ranking)::INTEGER AS position, related, authors
FROM shared
WINDOW ranking AS (PARTITION BY community ORDER BY authors DESC, related)
QUALIFY position <= 10
