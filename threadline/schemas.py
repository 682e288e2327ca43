"""Spark schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

_S = T.StringType()

#: The archive both listings draw on: a community's posts by score, an
#: author's posts by time.
SUBMISSIONS = T.StructType(
    [
        T.StructField("community", _S),
        T.StructField("title", _S),
        T.StructField("author", _S),
        T.StructField("id", _S),
        T.StructField("score", T.LongType()),
        T.StructField("url", _S),
        T.StructField("selftext", _S),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

#: The seven base fields of a post, in record order.
POST_FIELDS = ["community", "title", "author", "id", "score", "url", "selftext"]

#: An enriched post as the crawl writes it.
POSTS = T.StructType(
    [f for f in SUBMISSIONS.fields if f.name in POST_FIELDS]
    + [
        T.StructField("inner_urls", T.ArrayType(_S)),
        T.StructField("author_recent_communities", T.ArrayType(_S)),
    ]
)
POSTS_COLUMNS = [f.name for f in POSTS.fields]

#: Raw lines of the enriched-post JSON Lines shards.
POST_LINES = T.StructType(
    [
        T.StructField("shard", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", _S),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

#: The author-history cache log, one record per author per round.
AUTHOR_LOG = T.StructType(
    [
        T.StructField("author", _S),
        T.StructField("round_no", T.IntegerType()),
        T.StructField("communities", T.ArrayType(_S)),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

#: The author cache as the crawl uses it.
AUTHOR_CACHE = T.StructType(
    [T.StructField("author", _S), T.StructField("communities", T.ArrayType(_S))]
)

#: Raw lines of the visited-communities logs.
VISITED_LINES = T.StructType(
    [
        T.StructField("file", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", _S),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

#: Stored frontier files, each one JSON document.
SEED_LISTS = T.StructType(
    [
        T.StructField("list_id", _S),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("body", _S),
    ]
)

#: Seed communities arriving on a stream.
SEED_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("community", _S),
    ]
)

#: Search-box inputs with the chosen ranking.
SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("query_id", _S),
        T.StructField("query_text", _S),
        T.StructField("ranking", _S),
        T.StructField("asked_at", T.TimestampNTZType()),
    ]
)

#: A set of community names (frontier, visited set).
COMMUNITIES = T.StructType([T.StructField("community", _S)])

TABLE_SCHEMAS = {
    "submissions": SUBMISSIONS,
    "post_lines": POST_LINES,
    "author_log": AUTHOR_LOG,
    "visited_lines": VISITED_LINES,
    "seed_lists": SEED_LISTS,
    "seed_feed": SEED_FEED,
    "search_requests": SEARCH_REQUESTS,
}
