WITH k AS (SELECT max(round_no) AS k FROM author_log),
old AS (
  SELECT author, communities FROM (
    SELECT author, communities, row_number() OVER (PARTITION BY author ORDER BY round_no, communities) AS rn
    FROM author_log WHERE round_no < (SELECT k FROM k)) WHERE rn = 1
),
fresh AS (
  SELECT author, communities FROM (
    SELECT author, communities, row_number() OVER (PARTITION BY author ORDER BY round_no, communities) AS rn
    FROM author_log WHERE round_no = (SELECT k FROM k)) WHERE rn = 1
)
SELECT * FROM old
UNION ALL
SELECT * FROM fresh WHERE author NOT IN (SELECT author FROM old)
