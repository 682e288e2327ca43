"""Operators over the submissions archive: projection, frontier filter,
snapshot dedup, per-community top posts and link extraction.

Copies of a post filed under the same community (re-snapshots with another
score, exact repeats) collapse to the copy with the highest score, a null
score being lower than any number.  Ranking runs on narrow columns
(community, id, score) so that the wide bodies travel only for the rows
that are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.links import inner_urls
from threadline.runtime import broadcast_if_small, settle
from threadline.schemas import POST_FIELDS

SUBMISSION_COLUMNS = POST_FIELDS + ["created_at"]

#: Largest number of ranked keys sent to every task when their rows are
#: looked up in the archive (a few narrow columns each, about 100 MB).
#: Above it the lookup is a shuffle join.
BROADCAST_KEY_ROWS = 1_000_000
#: Largest number of communities whose lowest kept scores are sent to every task.
BROADCAST_COMMUNITIES = 2_000_000


def project_posts(submissions: DataFrame) -> DataFrame:
    """The seven base post fields, every row kept."""
    return submissions.select(*POST_FIELDS)


def posts_in_frontier(submissions: DataFrame, frontier: DataFrame) -> DataFrame:
    """Submissions filed under a frontier community (exact names)."""
    names = frontier.select("community").distinct()
    return submissions.join(names, "community", "left_semi")


def best_copy_key(*tie_columns: str) -> F.Column:
    """Struct whose maximum is the highest-scored copy (null score lowest).

    ``tie_columns`` follow the score so that equal scores still pick one
    whole copy deterministically.
    """
    return F.struct(
        F.col("score").isNotNull().alias("_has_score"),
        F.col("score"),
        *[F.col(c) for c in tie_columns],
    )


def collapse_copies(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One whole row per ``keys``: the copy with the highest score."""
    rest = [c for c in columns if c not in keys and c != "score"]
    best = df.groupBy(*keys).agg(F.max(best_copy_key(*rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ["score"] + rest]).select(*columns)


def dedup_posts(submissions: DataFrame) -> DataFrame:
    """One whole submissions row per (community, id): the highest-scored copy."""
    return collapse_copies(submissions, ["community", "id"], SUBMISSION_COLUMNS)


def best_scores(submissions: DataFrame) -> DataFrame:
    """Narrow ``community, id, score``: each post's highest score."""
    return submissions.groupBy("community", "id").agg(F.max("score").alias("score"))


def top_post_keys(submissions: DataFrame, n_posts: int = 3) -> DataFrame:
    """Narrow ``community, rank, id, score`` of each community's top posts.

    Ranked by score descending (nulls last), then id ascending.  The
    row-number filter is planned as a group limit, which trims every
    community to ``n_posts`` rows on the map side before the shuffle, so a
    community holding a large share of the archive costs no more to shuffle
    than a small one.
    """
    w = Window.partitionBy("community").orderBy(F.desc_nulls_last("score"), F.asc("id"))
    ranked = best_scores(submissions).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n_posts).select("community", "rank", "id", "score")


def _above_lowest(submissions: DataFrame, keys: DataFrame) -> DataFrame:
    """The submissions that score no less than the lowest of ``keys`` in their community, filtered at the scan.

    A null score is the lowest.  With over :data:`BROADCAST_COMMUNITIES` communities nothing is filtered.
    """
    score = F.coalesce("score", F.lit(-(2**63)))
    lowest = settle(keys.groupBy("community").agg(F.min(score).alias("_lowest")))
    if lowest.count() > BROADCAST_COMMUNITIES:
        return submissions
    return submissions.join(F.broadcast(lowest), "community").where(score >= F.col("_lowest")).drop("_lowest")


def attach_bodies(
    keys: DataFrame,
    submissions: DataFrame,
    max_keys: int | None = None,
    columns: tuple[str, ...] = ("title", "url", "selftext"),
) -> DataFrame:
    """Author, time and ``columns`` of ranked narrow keys (one copy per key).

    The join matches each key to its copies holding the best score; where
    several copies share it, one whole copy is kept.  The keys are settled
    and, when their count is within :data:`BROADCAST_KEY_ROWS`, broadcast,
    so the archive is scanned in place and only the matching rows are
    shuffled; past that bound both sides are shuffled on (community, id),
    the archive without the rows below the lowest kept score of their community.
    A caller that knows a bound on the keys passes it as ``max_keys``; within
    the limit the keys are then broadcast without being counted first.
    """
    if max_keys is not None and max_keys <= BROADCAST_KEY_ROWS:
        keys = F.broadcast(keys)
    else:
        keys = settle(keys)
        if keys.count() <= BROADCAST_KEY_ROWS:
            keys = F.broadcast(keys)
        else:
            submissions = _above_lowest(submissions, keys)
    extra = [c for c in keys.columns if c not in ("community", "id", "score")]
    k = keys.withColumnRenamed("score", "_best_score")
    copies = submissions.join(k, ["community", "id"]).where(
        F.col("score").eqNullSafe(F.col("_best_score"))
    )
    # Author and time decide ties first, as they do for author histories, so
    # that both see the same copy of a post.
    rest = ["author", "created_at", *columns]
    one = copies.groupBy("community", "id", *extra).agg(
        F.max(best_copy_key(*rest)).alias("_best")
    )
    return one.select(
        "community", "id", *extra, *[F.col(f"_best.{c}").alias(c) for c in ["score"] + rest]
    )


def top_posts(submissions: DataFrame, n_posts: int = 3, max_communities: int | None = None) -> DataFrame:
    """Each community's ``n_posts`` best posts, whole rows, with ``rank``.

    ``max_communities``, when known, bounds the communities in
    ``submissions`` and so the number of kept posts.
    """
    bound = None if max_communities is None else max_communities * n_posts
    whole = attach_bodies(top_post_keys(submissions, n_posts), submissions, bound)
    return whole.select(
        "community", F.col("rank").cast("int").alias("rank"), "id", "title", "author",
        "score", "url", "selftext", "created_at",
    )


def top_post_authors(submissions: DataFrame, n_posts: int = 3) -> DataFrame:
    """``community, id, author, score`` of the top posts, without reading their texts."""
    found = attach_bodies(top_post_keys(submissions, n_posts), submissions, columns=())
    return found.select("community", "id", "author", "score")


def extract_links(posts: DataFrame) -> DataFrame:
    """Adds ``inner_urls``: the http(s) targets of inline Markdown links."""
    return posts.withColumn("inner_urls", inner_urls(F.col("selftext")))


def repeated_post_ids(submissions: DataFrame) -> DataFrame:
    """Ids held more than once, with how their copies differ.

    Ids are counted alone first, so only rows of repeated ids are compared
    whole.  Exact repeats among them combine on the map side and the rows of
    one heavily copied post spread over the tasks by their full value; the
    per-id summary then reads one row per distinct copy.
    """
    counts = submissions.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = broadcast_if_small(settle(counts.where("_n >= 2").select("_id")), BROADCAST_KEY_ROWS)
    held = submissions.join(repeated, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    whole = held.groupBy(*SUBMISSION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return whole.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count_distinct("score").cast("bigint").alias("scores"),
        F.count_distinct("community").cast("bigint").alias("communities"),
        F.max("score").alias("max_score"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
    )
