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
l AS (SELECT * FROM checked ORDER BY written_at DESC, list_id DESC LIMIT 1),
m AS (SELECT * FROM checked WHERE list_id = (SELECT list_id FROM checked WHERE status = 'valid' ORDER BY written_at DESC, list_id DESC LIMIT 1)),
chosen AS (
  SELECT CASE WHEN (SELECT count(*) FROM l) > 0
              THEN (SELECT CASE WHEN status <> 'corrupt' THEN names ELSE [] END FROM l)
              ELSE coalesce((SELECT CASE WHEN status <> 'corrupt' THEN names END FROM m), []) END AS names
)
SELECT DISTINCT unnest(names) AS community FROM chosen
