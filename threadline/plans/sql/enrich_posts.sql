WITH base AS (
  SELECT community, title, author, id, score, url, selftext, created_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY community, id
      ORDER BY score DESC NULLS LAST, author DESC NULLS LAST, created_at DESC NULLS LAST, title DESC NULLS LAST,
               url DESC NULLS LAST, selftext DESC NULLS LAST) AS rn
    FROM submissions)
  WHERE rn = 1
),
best AS (
  SELECT community, id, max(score) AS score FROM submissions GROUP BY community, id
),
ranked AS (
  SELECT community, id, score,
         row_number() OVER (PARTITION BY community ORDER BY score DESC NULLS LAST, id) AS rank
  FROM best
),
top AS (
  SELECT b.community, CAST(r.rank AS INTEGER) AS rank, b.id, b.title, b.author, b.score, b.url,
         b.selftext, b.created_at
  FROM ranked r JOIN base b ON b.community = r.community AND b.id = r.id
  WHERE r.rank <= 3
),
cache AS (
  SELECT author, communities FROM (
    SELECT author, communities,
           row_number() OVER (PARTITION BY author ORDER BY round_no, communities) AS rn
    FROM author_log)
  WHERE rn = 1
)
SELECT t.community, t.id, t.author, t.score,
  CASE WHEN t.author IS NOT NULL AND t.author <> '' THEN coalesce(c.communities, []) ELSE [] END AS author_recent_communities
FROM top t LEFT JOIN cache c ON c.author = t.author
