WITH vparsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM visited_lines
),
visited AS (
  SELECT DISTINCT json_extract_string(line, '$') AS community FROM vparsed WHERE kind = 'VARCHAR'
)
SELECT community, min(seq) AS first_seq, count(*)::BIGINT AS arrivals FROM seed_feed
WHERE community NOT IN (SELECT community FROM visited) GROUP BY community
