WITH vparsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM visited_lines
),
visited AS (
  SELECT DISTINCT json_extract_string(line, '$') AS community FROM vparsed WHERE kind = 'VARCHAR'
),
k AS (SELECT max(round_no) AS k FROM author_log),
fresh AS (
  SELECT * FROM author_log WHERE round_no = (SELECT k FROM k)
    AND author NOT IN (SELECT author FROM author_log WHERE round_no < (SELECT k FROM k))
),
discovered AS (
  SELECT DISTINCT unnest(communities) AS community FROM fresh
  EXCEPT SELECT community FROM visited
)
SELECT community FROM discovered
