WITH posts AS (
  SELECT community, title, selftext FROM (
    SELECT *, row_number() OVER (
      PARTITION BY community, id
      ORDER BY score DESC NULLS LAST, title DESC NULLS LAST, author DESC NULLS LAST,
               url DESC NULLS LAST, selftext DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM submissions)
  WHERE rn = 1
),
terms AS (
  SELECT community, unnest(list_distinct(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '[\p{L}\p{N}]+'))) AS term
  FROM posts
),
counts AS (SELECT community, term, count(*) AS n FROM terms GROUP BY community, term),
sizes AS (SELECT community, count(*) AS size FROM posts GROUP BY community),
totals AS (SELECT term, sum(n) AS total FROM counts GROUP BY term),
weighed AS (
  SELECT community, term, (n / size) * ln((n / size) / (total / (SELECT count(*) FROM posts))) AS weight
  FROM counts JOIN sizes USING (community) JOIN totals USING (term)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY community ORDER BY round(weight, 6) DESC, term) AS INTEGER) AS position
  FROM weighed WHERE round(weight, 6) > 0
)
SELECT community, position, term, weight FROM ranked WHERE position <= 10
