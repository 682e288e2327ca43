WITH docs AS (
  SELECT id, title, url, community, author, score, selftext FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY score DESC NULLS LAST, title DESC NULLS LAST, url DESC NULLS LAST,
               community DESC NULLS LAST, author DESC NULLS LAST, selftext DESC NULLS LAST) AS rn
    FROM submissions WHERE id IS NOT NULL)
  WHERE rn = 1
),
dtoks AS (
  SELECT id, score, coalesce(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '[\p{L}\p{N}]+'), []) AS t FROM docs
),
indexed AS (SELECT id, score, t, CAST(len(t) AS BIGINT) AS dl FROM dtoks WHERE len(t) > 0),
postings AS (
  SELECT term, id, count(*) AS tf, any_value(dl) AS dl, any_value(score) AS score
  FROM (SELECT id, score, dl, unnest(t) AS term FROM indexed) GROUP BY term, id
),
terms AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
stats AS (SELECT count(*) AS n_docs, CAST(avg(dl) AS DOUBLE) AS avgdl FROM indexed),
hot AS (
  SELECT query_text FROM search_requests WHERE len(coalesce(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'), [])) > 0
  GROUP BY query_text ORDER BY count(*) DESC, query_text LIMIT 1
),
req AS (SELECT 'q' AS query_id, list_distinct(coalesce(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'), [])) AS qt FROM hot),
qterms AS (SELECT query_id, unnest(qt) AS term FROM req),
scores AS (
  SELECT p.id,
         sum(ln(1 + (s.n_docs - t.df + 0.5) / (t.df + 0.5)) * p.tf
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl))) AS relevance,
         any_value(p.score) AS score
  FROM qterms q JOIN postings p ON p.term = q.term JOIN terms t ON t.term = q.term CROSS JOIN stats s
  GROUP BY p.id
)
SELECT d.id, d.title, d.url, d.community, d.author, 0.8 * s.relevance + 0.2 * ln(1 + greatest(coalesce(s.score, 0), 0)) AS final_score
FROM scores s JOIN docs d ON d.id = s.id
