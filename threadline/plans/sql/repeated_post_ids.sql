WITH whole AS (
  SELECT community, title, author, id, score, url, selftext, created_at, count(*) AS n
  FROM submissions GROUP BY ALL
)
SELECT id, sum(n)::BIGINT AS copies, count(DISTINCT score)::BIGINT AS scores,
       count(DISTINCT community)::BIGINT AS communities, max(score) AS max_score,
       (sum(n) - count(*))::BIGINT AS exact_repeats
FROM whole GROUP BY id HAVING sum(n) >= 2
