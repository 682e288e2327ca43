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
narrow AS (
  SELECT community, id, author, created_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY community, id
      ORDER BY score DESC NULLS LAST, author DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM submissions)
  WHERE rn = 1
),
recent AS (
  SELECT * FROM (
    SELECT author,
           CAST(row_number() OVER (PARTITION BY author
                ORDER BY created_at DESC NULLS LAST, id DESC, community) AS INTEGER) AS rank,
           community, id, created_at
    FROM narrow WHERE author IS NOT NULL AND author <> '')
  WHERE rank <= 3
),
hist AS (
  SELECT author, list(community ORDER BY rank) AS communities FROM recent GROUP BY author
)
SELECT a.author, coalesce(h.communities, []) AS communities
FROM (SELECT DISTINCT author FROM top WHERE author IS NOT NULL AND author <> '') a
LEFT JOIN hist h ON h.author = a.author
