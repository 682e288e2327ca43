WITH parsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM post_lines
),
kept AS (
  SELECT TRY_CAST(regexp_extract(shard, 'round=(\d+)', 1) AS INTEGER) AS round,
         json_extract_string(line, '$.id') AS id, CAST(json_extract(line, '$.score') AS BIGINT) AS score
  FROM parsed
  WHERE kind = 'OBJECT' AND len(json_keys(line)) = len(list_distinct(json_keys(line)))
),
best AS (
  SELECT round, id, max(score) AS score FROM kept WHERE id IS NOT NULL AND round IS NOT NULL GROUP BY round, id
),
compared AS (
  SELECT *, max(score) OVER earlier AS before, count(*) OVER earlier AS seen FROM best
  WINDOW earlier AS (PARTITION BY id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT round, id, CASE WHEN seen = 0 THEN 'added' ELSE 'replaced' END AS change, score
FROM compared WHERE seen = 0 OR (score IS NOT NULL AND (before IS NULL OR score > before))
