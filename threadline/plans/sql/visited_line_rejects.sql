SELECT file, line_no,
  CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
       WHEN json_valid(line) THEN 'not_string'
       ELSE 'not_json' END AS reason, line
FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM visited_lines)
WHERE kind IS DISTINCT FROM 'VARCHAR'
