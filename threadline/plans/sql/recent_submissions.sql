WITH narrow AS (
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
SELECT author, rank, community, id, created_at FROM recent
