"""Enriched-post shards: JSON Lines files that crawl rounds write.

Each good line is one JSON object with the seven post fields, an optional
``inner_urls`` (absent when a post has no links) and
``author_recent_communities``.  Ingestion keeps every line holding exactly
one JSON object (repeats included) and quarantines the rest with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.functions.json_text import first_value, line_status
from threadline.runtime import broadcast_if_small, settle
from threadline.schemas import POSTS, POSTS_COLUMNS

#: Reasons a shard line is dropped.
REJECT_REASONS = ("blank", "trailing_text", "not_object", "not_json")


def _field(value: Column, name: str, type_name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", type_name).alias(name)


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Classify and decode shard lines in one pass.

    Returns ``shard, line_no, status, line`` plus the post fields; ``status``
    is ``'ok'`` for kept lines and the reject reason otherwise.
    """
    parsed = lines.select(
        "shard", "line_no", "line",
        line_status(F.col("line"), "OBJECT", "trailing_text").alias("status"),
        first_value(F.col("line")).alias("_v"),
    )
    fields = [_field(F.col("_v"), f.name, f.dataType.simpleString()) for f in POSTS.fields]
    return parsed.select("shard", "line_no", "status", "line", *fields)


def kept_posts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "ok").select("shard", "line_no", *POSTS_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") != "ok").select(
        "shard", "line_no", F.col("status").alias("reason"), "line"
    )


def ingest_post_shards(lines: DataFrame) -> DataFrame:
    """Posts of every shard line that holds exactly one JSON object."""
    return kept_posts(parse_post_lines(lines))


def post_line_rejects(lines: DataFrame) -> DataFrame:
    """Shard lines that ingestion drops, with the reason."""
    return rejected_lines(parse_post_lines(lines))


def ingest_to_tables(lines: DataFrame, posts_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse once, store the posts table and the quarantine table.

    The parsed lines are written once, partitioned by status, so the JSON
    is decoded a single time; posts and rejects are then read back from
    their partitions.
    """
    spark = lines.sparkSession
    staged = posts_path.rstrip("/") + "_parsed"
    parse_post_lines(lines).write.mode("overwrite").partitionBy("status").parquet(staged)
    parsed = spark.read.parquet(staged)
    kept_posts(parsed).write.mode("overwrite").parquet(posts_path)
    rejected_lines(parsed).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(posts_path), spark.read.parquet(rejects_path)


def post_json(posts: DataFrame) -> Column:
    """One JSON object per post in the shard shape.

    ``author`` is written even when null; ``inner_urls`` only when it is
    not null; ``author_recent_communities`` is ``[]`` when empty or null.
    """
    opts = {"ignoreNullFields": "false"}
    history = F.coalesce(F.col("author_recent_communities"), F.array().cast("array<string>"))
    base = [F.col(c) for c in ("community", "title", "author", "id", "score", "url", "selftext")]
    with_links = F.struct(*base, F.col("inner_urls"), history.alias("author_recent_communities"))
    without_links = F.struct(*base, history.alias("author_recent_communities"))
    return F.when(F.col("inner_urls").isNull(), F.to_json(without_links, opts)).otherwise(
        F.to_json(with_links, opts)
    )


def round_folder(path: str, round_no: int) -> str:
    return f"{path.rstrip('/')}/round={round_no:03d}"


def write_posts_jsonl(posts: DataFrame, path: str, round_no: int) -> str:
    """Write a round's posts as JSON Lines under the round's own folder.

    The folder is replaced as a whole, and Spark's output committer makes
    the files visible only when the write job succeeds, so a failed round
    publishes nothing.
    """
    out = round_folder(path, round_no)
    posts.select(post_json(posts).alias("value")).write.mode("overwrite").text(out)
    return out


#: Largest number of file splits whose line offsets are broadcast.
BROADCAST_SPLIT_ROWS = 1_000_000


def read_post_shards(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the JSON Lines shards under ``path`` as ``shard, line_no, line``.

    ``line_no`` numbers the lines of each file from 1 in file order.  A
    large file is read as several splits by several tasks; each line is
    numbered inside its split, and each split's offset is the number of
    lines in the earlier splits of the same file, taken from a table of
    one row per split.  No file is ever gathered into one task.  The lines
    are stored with their split once, as a second scan could cut the files
    into other splits.
    """
    tagged = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("shard"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    raw = settle(tagged)
    splits = raw.groupBy("shard", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("shard").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "shard", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    offsets = broadcast_if_small(settle(offsets), BROADCAST_SPLIT_ROWS)
    numbered = raw.join(offsets, ["shard", "_start"])
    line_no = F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    return numbered.select("shard", line_no.cast("bigint").alias("line_no"), "line")
