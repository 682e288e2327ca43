WITH posts AS (
  SELECT id, min(created_at) AS created_at FROM submissions
  WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id
),
around AS (
  SELECT id, created_at, list(created_at) OVER (
    ORDER BY length(id), id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS near
  FROM posts
),
typical AS (SELECT id, created_at, list_sort(near)[(len(near) + 1) // 2] AS typical_at FROM around)
SELECT id, created_at, typical_at FROM typical WHERE created_at < typical_at - INTERVAL 7 DAY
