WITH vparsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM visited_lines
),
visited AS (
  SELECT DISTINCT json_extract_string(line, '$') AS community FROM vparsed WHERE kind = 'VARCHAR'
)
SELECT row_number() OVER (ORDER BY community)::BIGINT AS line_no, community FROM visited
