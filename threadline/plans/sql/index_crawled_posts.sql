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
),
docs AS (
  SELECT id, title, url, community, author, score, selftext FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY score DESC NULLS LAST, title DESC NULLS LAST, url DESC NULLS LAST,
               community DESC NULLS LAST, author DESC NULLS LAST, selftext DESC NULLS LAST) AS rn
    FROM kept WHERE id IS NOT NULL)
  WHERE rn = 1
),
dtoks AS (
  SELECT id, score, coalesce(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '[\p{L}\p{N}]+'), []) AS t FROM docs
),
indexed AS (SELECT id, score, t, CAST(len(t) AS BIGINT) AS dl FROM dtoks WHERE len(t) > 0),
postings AS (
  SELECT term, id, count(*) AS tf, any_value(dl) AS dl, any_value(score) AS score
  FROM (SELECT id, score, dl, unnest(t) AS term FROM indexed) GROUP BY term, id
),
terms AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
stats AS (SELECT count(*) AS n_docs, CAST(avg(dl) AS DOUBLE) AS avgdl FROM indexed)
SELECT term, id, tf, dl FROM postings
