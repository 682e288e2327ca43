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
frontier AS (
  SELECT DISTINCT unnest(names) AS community FROM checked WHERE list_id = (SELECT list_id FROM checked WHERE status = 'valid' ORDER BY written_at DESC, list_id DESC LIMIT 1)
),
vparsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS kind FROM visited_lines
),
visited AS (
  SELECT DISTINCT json_extract_string(line, '$') AS community FROM vparsed WHERE kind = 'VARCHAR'
),
cache AS (
  SELECT author, communities FROM (
    SELECT author, communities,
           row_number() OVER (PARTITION BY author ORDER BY round_no, communities) AS rn
    FROM author_log)
  WHERE rn = 1
),
base AS (
  SELECT community, title, author, id, score, url, selftext, created_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY community, id
      ORDER BY score DESC NULLS LAST, author DESC NULLS LAST, created_at DESC NULLS LAST, title DESC NULLS LAST,
               url DESC NULLS LAST, selftext DESC NULLS LAST) AS rn
    FROM submissions)
  WHERE rn = 1
),
best AS (
  SELECT community, id, max(score) AS score FROM submissions GROUP BY community, id
),
ranked AS (
  SELECT community, id, score,
         row_number() OVER (PARTITION BY community ORDER BY score DESC NULLS LAST, id) AS rank
  FROM best
),
top AS (
  SELECT b.community, CAST(r.rank AS INTEGER) AS rank, b.id, b.title, b.author, b.score, b.url,
         b.selftext, b.created_at
  FROM ranked r JOIN base b ON b.community = r.community AND b.id = r.id
  WHERE r.rank <= 3
),
narrow AS (
  SELECT community, id, author, created_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY community, id
      ORDER BY score DESC NULLS LAST, author DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM submissions)
  WHERE rn = 1
),
recent AS (
  SELECT * FROM (
    SELECT author,
           CAST(row_number() OVER (PARTITION BY author
                ORDER BY created_at DESC NULLS LAST, id DESC, community) AS INTEGER) AS rank,
           community, id, created_at
    FROM narrow WHERE author IS NOT NULL AND author <> '')
  WHERE rank <= 3
),
hist AS (
  SELECT author, list(community ORDER BY rank) AS communities FROM recent GROUP BY author
),
pending AS (SELECT community FROM frontier EXCEPT SELECT community FROM visited),
posts AS (SELECT * FROM top WHERE community IN (SELECT community FROM pending))
SELECT p.community, p.title, p.author, p.id, p.score, p.url, p.selftext,
       CASE WHEN len(list_filter(regexp_extract_all(p.selftext, '\[(?:[^\n]*?\]\((https?://[^\t-\r\x1c-\x20\x85\p{Z}]+?)\)|[^\n]*)', 1), lambda x: x IS NOT NULL AND x <> '')) > 0 THEN list_filter(regexp_extract_all(p.selftext, '\[(?:[^\n]*?\]\((https?://[^\t-\r\x1c-\x20\x85\p{Z}]+?)\)|[^\n]*)', 1), lambda x: x IS NOT NULL AND x <> '') END AS inner_urls,
       CASE WHEN p.author IS NULL OR p.author = '' THEN []
            ELSE coalesce(c.communities, h.communities, []) END AS author_recent_communities
FROM posts p LEFT JOIN cache c ON c.author = p.author LEFT JOIN hist h ON h.author = p.author
