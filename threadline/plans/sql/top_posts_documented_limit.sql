WITH best AS (
  SELECT community, id, max(score) AS score FROM submissions GROUP BY community, id
),
ranked AS (
  SELECT community, id, score,
         row_number() OVER (PARTITION BY community ORDER BY score DESC NULLS LAST, id) AS rank
  FROM best
)
SELECT community, CAST(rank AS INTEGER) AS rank, id, score FROM ranked WHERE rank <= 1000
