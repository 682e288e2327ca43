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
)
SELECT list_id, status,
  CASE WHEN status = 'valid' THEN len(names) ELSE 0 END::BIGINT AS n_names,
  CASE WHEN status = 'valid' THEN len(list_distinct(names)) ELSE 0 END::BIGINT AS n_distinct,
  CASE WHEN status = 'valid' THEN len(list_filter(names, lambda x: regexp_matches(x, '^\s|\s$'))) ELSE 0 END::BIGINT AS padded
FROM checked
