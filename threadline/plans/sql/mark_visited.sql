WITH lists AS (
  SELECT list_id, written_at, body,
    CASE WHEN json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(
                CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END,
                lambda x: json_type(x) = 'VARCHAR')), true)
         THEN CASE WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'valid' END
         ELSE 'corrupt' END AS status
  FROM seed_lists
),
checked AS (
  SELECT *, CASE WHEN status <> 'corrupt' THEN json_extract_string(body, '$[*]') END AS names FROM lists
),
frontier AS (
  SELECT DISTINCT unnest(names) AS community FROM checked WHERE list_id = (SELECT list_id FROM checked WHERE status = 'valid' ORDER BY written_at DESC, list_id DESC LIMIT 1)
),
vparsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM visited_lines
),
visited AS (
  SELECT DISTINCT json_extract_string(line, '$') AS community FROM vparsed WHERE kind = 'VARCHAR'
)
SELECT community FROM visited UNION SELECT community FROM frontier
