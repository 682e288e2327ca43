"""Operators over authors: who posted, where they posted last, and the
author-history cache that spares repeated lookups.

An author's history lists the communities of their newest submissions in
any community (created_at descending with null times last, then id
descending, then community ascending), newest first, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.operators.posts import BROADCAST_KEY_ROWS, collapse_copies
from threadline.runtime import broadcast_if_small, settle

#: Largest number of author names sent to every task to filter the archive
#: before it is shuffled by author (about 50 MB of names).
BROADCAST_AUTHOR_ROWS = 2_000_000


def empty_list() -> F.Column:
    return F.array().cast("array<string>")


def named(col: str = "author") -> F.Column:
    """A real author name: not null and not the empty string."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def distinct_authors(posts: DataFrame) -> DataFrame:
    """Distinct author names of ``posts``, leaving out null and empty ones."""
    return posts.where(named()).select("author").distinct()


def recent_submissions(
    submissions: DataFrame,
    authors: DataFrame | None = None,
    n_submissions: int = 3,
    max_authors: int | None = None,
) -> DataFrame:
    """``author, rank, community, id, created_at`` of each author's newest rows.

    Copies sharing (community, id) collapse to the highest-scored copy
    first.  With ``authors`` given, only posts that have a copy by one of
    them are collapsed; all copies of such a post are, since the highest-scored
    one may name somebody else.  The names and the posts are broadcast when
    they number at most :data:`BROADCAST_AUTHOR_ROWS` and
    :data:`BROADCAST_KEY_ROWS`, so that other rows are dropped at the scan; a
    caller that knows a bound on the authors passes it as ``max_authors``
    and, within the limit, the names are broadcast without a count.
    The row-number filter becomes a group limit that trims a prolific
    author to ``n_submissions`` rows per map task before the shuffle.
    """
    columns = ["community", "id", "score", "author", "created_at"]
    copies = submissions.select(*columns)
    if authors is not None:
        wanted = settle(authors.select("author").distinct())
        if max_authors is not None and max_authors <= BROADCAST_AUTHOR_ROWS:
            wanted = F.broadcast(wanted)
        else:
            wanted = broadcast_if_small(wanted, BROADCAST_AUTHOR_ROWS)
        theirs = submissions.join(wanted, "author", "left_semi").select("community", "id").distinct()
        copies = copies.join(broadcast_if_small(settle(theirs), BROADCAST_KEY_ROWS), ["community", "id"], "left_semi")
    base = collapse_copies(copies, ["community", "id"], columns).where(named())
    if authors is not None:
        base = base.join(wanted, "author", "left_semi")
    w = Window.partitionBy("author").orderBy(
        F.desc_nulls_last("created_at"), F.desc("id"), F.asc("community")
    )
    ranked = base.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n_submissions)
    return ranked.select("author", F.col("rank").cast("int").alias("rank"), "community", "id", "created_at")


def author_histories(recent: DataFrame, authors: DataFrame | None = None) -> DataFrame:
    """One ``author, communities`` row per author, newest first.

    ``recent`` is already limited per author, so each list is short.  With
    ``authors`` given, authors without rows get ``[]``.
    """
    lists = recent.groupBy("author").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "community"))), lambda x: x["community"]
        ).alias("communities")
    )
    if authors is None:
        return lists
    return authors.select("author").distinct().join(lists, "author", "left").select(
        "author", F.coalesce("communities", empty_list()).alias("communities")
    )


def uncached_authors(authors: DataFrame, cache: DataFrame) -> DataFrame:
    """Authors whose history is not in the cache (a cached ``[]`` is a hit)."""
    return authors.select("author").distinct().join(cache.select("author"), "author", "left_anti")


def enrich_posts(posts: DataFrame, cache: DataFrame, column: str = "author_recent_communities") -> DataFrame:
    """Adds the author's cached communities; ``[]`` for a null, empty or
    unknown author.  Every post is kept exactly once.
    """
    entries = cache.select("author", F.col("communities").alias("_hist"))
    joined = posts.join(entries, "author", "left")
    value = F.when(named(), F.coalesce(F.col("_hist"), empty_list())).otherwise(empty_list())
    return joined.withColumn(column, value).drop("_hist").select(*posts.columns, column)


def merge_author_cache(cache: DataFrame, fresh: DataFrame) -> DataFrame:
    """Insert fresh entries for new authors; existing entries never change."""
    entries = cache.select("author", "communities")
    new = fresh.select("author", "communities").join(entries.select("author"), "author", "left_anti")
    return entries.unionByName(new)


def related_communities(recent: DataFrame, k: int = 10) -> DataFrame:
    """``community, position, related, authors``: the ``k`` communities sharing most authors with each.

    ``recent`` is already limited per author, so an author adds few pairs.
    Equal counts go by name.
    """
    histories = recent.groupBy("author").agg(F.collect_set("community").alias("_all"))
    pairs = histories.select("_all", F.explode("_all").alias("community")).select(
        "community", F.explode("_all").alias("related")
    )
    shared = pairs.where(F.col("community") != F.col("related")).groupBy("community", "related").agg(
        F.count(F.lit(1)).alias("authors")
    )
    w = Window.partitionBy("community").orderBy(F.desc("authors"), F.asc("related"))
    ranked = shared.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("community", "position", "related", "authors")
