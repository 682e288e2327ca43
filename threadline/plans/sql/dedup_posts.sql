WITH base AS (
  SELECT community, title, author, id, score, url, selftext, created_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY community, id
      ORDER BY score DESC NULLS LAST, title DESC NULLS LAST, author DESC NULLS LAST,
               url DESC NULLS LAST, selftext DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM submissions)
  WHERE rn = 1
)
SELECT * FROM base
