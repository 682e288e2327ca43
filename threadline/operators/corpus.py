"""The post corpus: one row per (community, id), upserted round by round.

The corpus is stored as an append-only table of collapsed rounds.  Merging
a round adds files and never touches those already there, so it costs as
much as the round is large, and a failed merge loses nothing.  Reading
collapses the copies of each post to the highest-scored one, so merging a
round again, or in another order, does not change the corpus.

:func:`compact` writes the corpus to a new folder with one row per post;
point readers and later merges there once it has returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.operators.posts import best_copy_key

CORPUS_COLUMNS = ["community", "id", "title", "author", "score", "url", "selftext", "last_round"]
_BODY = ["title", "author", "url", "selftext"]


def round_from_shard(shard: F.Column) -> F.Column:
    """Round number encoded in a shard path ``round=NNN/...`` (null if none)."""
    return F.regexp_extract(shard, r"round=(\d+)", 1).try_cast("int")


def collapse_corpus(rows: DataFrame) -> DataFrame:
    """One row per (community, id): best copy, latest round seen."""
    best = rows.groupBy("community", "id").agg(
        F.max(best_copy_key(*_BODY)).alias("_best"), F.max("last_round").cast("int").alias("last_round")
    )
    return best.select(
        "community", "id", *[F.col(f"_best.{c}").alias(c) for c in ["score"] + _BODY], "last_round"
    ).select(*CORPUS_COLUMNS)


def merge_rounds(corpus_path: str, posts: DataFrame) -> None:
    """Upsert posts of one or more rounds, named by ``last_round``; posts without an id are left out."""
    collapse_corpus(posts.where(F.col("id").isNotNull())).write.mode("append").parquet(corpus_path)


def merge_round(corpus_path: str, posts: DataFrame, round_no: int) -> None:
    """Upsert one round's posts into the corpus stored at ``corpus_path``."""
    merge_rounds(corpus_path, posts.withColumn("last_round", F.lit(round_no)))


def read_corpus(spark, corpus_path: str) -> DataFrame:
    return collapse_corpus(spark.read.parquet(corpus_path))


def compact(spark, corpus_path: str, new_path: str) -> None:
    """Write the corpus to ``new_path``, which must not exist yet."""
    read_corpus(spark, corpus_path).write.mode("error").parquet(new_path)
