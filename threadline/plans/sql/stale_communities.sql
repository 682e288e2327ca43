WITH parsed AS (
  SELECT line, written_at, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM visited_lines
),
visited AS (
  SELECT json_extract_string(line, '$') AS community, max(written_at) AS last_visit
  FROM parsed WHERE kind = 'VARCHAR' GROUP BY ALL
),
best AS (SELECT community, id, max(score) AS score, max(created_at) AS newest FROM submissions GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY community ORDER BY score DESC NULLS LAST, id) AS rank FROM best
)
SELECT community, last_visit, count(*) FILTER (rank <= 3) AS new_top_posts, count(*) AS new_posts
FROM ranked JOIN visited USING (community) WHERE newest > last_visit
GROUP BY ALL HAVING count(*) FILTER (rank <= 3) > 0
