SELECT json_extract_string(line, '$') AS community, min(written_at) AS first_seen
FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM visited_lines)
WHERE kind = 'VARCHAR' GROUP BY 1
