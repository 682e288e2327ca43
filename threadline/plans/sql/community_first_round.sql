WITH RECURSIVE base AS (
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
tauth AS (
  SELECT DISTINCT community AS source, author FROM top WHERE author IS NOT NULL AND author <> ''
),
edges AS (
  SELECT a.source, r.community AS target, count(*) AS weight
  FROM tauth a JOIN recent r ON r.author = a.author GROUP BY a.source, r.community
),
enriched AS (
  SELECT t.community, t.title, t.author, t.id, t.score, t.url, t.selftext,
         CASE WHEN len(list_filter(regexp_extract_all(t.selftext, '\[(?:[^\n]*?\]\((https?://[^\t-\r\x1c-\x20\x85\p{Z}]+?)\)|[^\n]*)', 1), lambda x: x IS NOT NULL AND x <> '')) > 0 THEN list_filter(regexp_extract_all(t.selftext, '\[(?:[^\n]*?\]\((https?://[^\t-\r\x1c-\x20\x85\p{Z}]+?)\)|[^\n]*)', 1), lambda x: x IS NOT NULL AND x <> '') END AS inner_urls,
         CASE WHEN t.author IS NOT NULL AND t.author <> '' THEN coalesce(h.communities, []) ELSE [] END
           AS author_recent_communities
  FROM top t LEFT JOIN hist h ON h.author = t.author
),
seeds AS (SELECT DISTINCT community FROM seed_feed),
bound AS (SELECT count(DISTINCT community) + 2 AS n FROM (SELECT community FROM submissions UNION ALL SELECT community FROM seeds)),
reach(community, lvl) AS (
  SELECT community, 1 FROM seeds
  UNION
  SELECT e.target, r.lvl + 1 FROM reach r JOIN edges e ON e.source = r.community
  WHERE r.lvl < (SELECT n FROM bound)
),
levels AS (SELECT community, CAST(min(lvl) AS INTEGER) AS round FROM reach GROUP BY community),
crawled AS (
  SELECT l.round, e.* FROM levels l JOIN enriched e ON e.community = l.community
)
SELECT l.community, l.round, count(c.id)::BIGINT AS posts
FROM levels l LEFT JOIN crawled c ON c.community = l.community GROUP BY l.community, l.round
