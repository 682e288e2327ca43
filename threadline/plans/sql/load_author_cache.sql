WITH cache AS (
  SELECT author, communities FROM (
    SELECT author, communities,
           row_number() OVER (PARTITION BY author ORDER BY round_no, communities) AS rn
    FROM author_log)
  WHERE rn = 1
)
SELECT author, communities FROM cache
