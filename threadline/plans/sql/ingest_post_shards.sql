WITH parsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM post_lines
),
kept AS (
  SELECT shard, line_no,
         json_extract_string(line, '$.community') AS community,
         json_extract_string(line, '$.title') AS title,
         json_extract_string(line, '$.author') AS author,
         json_extract_string(line, '$.id') AS id,
         CAST(json_extract(line, '$.score') AS BIGINT) AS score,
         json_extract_string(line, '$.url') AS url,
         json_extract_string(line, '$.selftext') AS selftext,
         CAST(json_extract(line, '$.inner_urls') AS VARCHAR[]) AS inner_urls,
         CAST(json_extract(line, '$.author_recent_communities') AS VARCHAR[]) AS author_recent_communities
  FROM parsed
  WHERE kind = 'OBJECT' AND len(json_keys(line)) = len(list_distinct(json_keys(line)))
)
SELECT * FROM kept
