"""Snowball crawl of a forum archive, one breadth-first hop per round.

A round takes the pending frontier (frontier minus visited), keeps each
community's top posts, looks up the recent communities of authors not yet
in the author cache, enriches the posts from the cache, marks the frontier
visited and names the newly discovered communities as the next frontier.

The archive is fixed during a crawl, so the two per-group top-n tables
(each community's top posts with their links, each of their authors'
history) are computed once, before the first round, and stored.  Rounds
then only join small tables.  All state lives in a run folder:

``source/posts``, ``source/histories``
    the precomputed top-n tables;
``posts/round=N``
    the enriched posts of round N;
``cache/round=N``
    author entries added in round N (``round=0``: the initial cache);
``frontier/round=N``
    the frontier that round N processes (``round=1``: the seeds);
``visited/round=N``
    communities processed in round N (``round=0``: initially visited).

A round writes its posts, cache entries and next frontier first and its
visited entries last; a round counts as done only once that last write
succeeded.  A restarted crawl reads state from earlier rounds only and
redoes the first unfinished round, overwriting its folders.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators.authors import (
    author_histories,
    distinct_authors,
    enrich_posts,
    merge_author_cache,
    recent_submissions,
    uncached_authors,
)
from threadline.operators.frontier import discover_communities, mark_visited, pending_frontier
from threadline.operators.posts import extract_links, top_posts
from threadline.runtime import materialize, read_if_present, settle
from threadline.schemas import AUTHOR_CACHE, COMMUNITIES, POSTS, POSTS_COLUMNS

ROUNDED_POSTS_COLUMNS = ["round"] + POSTS_COLUMNS

#: Largest number of community names broadcast to filter the archive.
BROADCAST_NAME_ROWS = 2_000_000


@dataclass
class CrawlSource:
    """What every round draws on, computed once per archive."""

    posts: DataFrame
    """Top posts of every community with ``inner_urls`` and ``rank``."""
    histories: DataFrame
    """``author, communities`` for every named author of those posts."""
    n_posts: int = 3
    """Posts kept per community, which bounds the authors of a round."""
    n_submissions: int = 3
    """Entries per history, which bounds the communities a round names."""


@dataclass
class RoundResult:
    posts: DataFrame
    fresh: DataFrame
    next_frontier: DataFrame


def _exists(spark: SparkSession, path: str) -> bool:
    return read_if_present(spark, path) is not None


def top_posts_with_links(submissions: DataFrame, n_posts: int = 3, max_communities: int | None = None) -> DataFrame:
    """Every community's top posts with their ``inner_urls``."""
    return extract_links(top_posts(submissions, n_posts, max_communities))


def histories_of_posters(submissions: DataFrame, posts: DataFrame, n_submissions: int = 3) -> DataFrame:
    """``author, communities`` for every named author of ``posts``."""
    authors = distinct_authors(posts)
    return author_histories(recent_submissions(submissions, authors, n_submissions), authors)


def build_crawl_source(submissions: DataFrame, n_posts: int = 3, n_submissions: int = 3) -> CrawlSource:
    """The crawl's two top-n tables, as lazy frames."""
    top = top_posts_with_links(submissions, n_posts)
    return CrawlSource(top, histories_of_posters(submissions, top, n_submissions), n_posts, n_submissions)


def prepare_crawl_source(
    submissions: DataFrame, run_dir: str, n_posts: int = 3, n_submissions: int = 3
) -> CrawlSource:
    """The crawl's top-n tables, stored under ``run_dir/source`` (reused if present)."""
    spark = submissions.sparkSession
    posts_path, hist_path = f"{run_dir}/source/posts", f"{run_dir}/source/histories"
    if _exists(spark, hist_path):
        return CrawlSource(spark.read.parquet(posts_path), spark.read.parquet(hist_path), n_posts, n_submissions)
    posts = materialize(top_posts_with_links(submissions, n_posts), posts_path)
    histories = materialize(histories_of_posters(submissions, posts, n_submissions), hist_path)
    return CrawlSource(posts, histories, n_posts, n_submissions)


def expand_round(
    source: CrawlSource,
    pending: DataFrame,
    visited: DataFrame,
    cache: DataFrame,
    pending_count: int | None = None,
) -> RoundResult:
    """One hop from the pending communities, given the state before it.

    With ``pending_count`` known, the round's authors number at most
    ``n_posts`` per pending community and the communities its new
    histories name at most ``n_submissions`` per author.  When those bounds
    are small enough, the round's authors and names are broadcast to filter
    the author cache and the visited set, which grow with the crawl, so
    neither is shuffled in full every round.
    """
    posts = source.posts.join(pending.select("community"), "community", "left_semi")
    authors = distinct_authors(posts)
    max_authors = None if pending_count is None else pending_count * source.n_posts
    if max_authors is not None and max_authors <= BROADCAST_NAME_ROWS:
        authors = F.broadcast(authors)
        cache = cache.join(authors, "author", "left_semi")
    new_authors = uncached_authors(authors, cache)
    fresh = source.histories.join(new_authors, "author", "left_semi")
    enriched = enrich_posts(posts, merge_author_cache(cache, fresh)).select(*POSTS_COLUMNS)
    seen = mark_visited(visited, pending)
    if max_authors is not None and max_authors * source.n_submissions <= BROADCAST_NAME_ROWS:
        named = fresh.select(F.explode("communities").alias("community")).distinct()
        seen = seen.join(F.broadcast(named), "community", "left_semi")
    next_frontier = discover_communities(fresh, seen)
    return RoundResult(enriched, fresh, next_frontier)


def scoped_source(
    submissions: DataFrame,
    pending: DataFrame,
    cache: DataFrame,
    n_posts: int = 3,
    n_submissions: int = 3,
    pending_count: int | None = None,
) -> CrawlSource:
    """The two top-n tables of a single round, limited to what it needs.

    Only the pending communities' submissions are ranked (the names are
    broadcast when few enough, so the archive is filtered as it is read),
    and histories are looked up only for authors missing from the cache.
    The round's top posts and fresh histories are settled, so the archive is
    read for each once however many outputs the round writes.  With
    ``pending_count`` known, the kept posts and their authors number at
    most ``n_posts`` per pending community, which is the bound their
    broadcasts are checked against.  ``pending`` should be settled.
    """
    if pending_count is None:
        pending_count = pending.count()
    names = pending.select("community")
    if pending_count <= BROADCAST_NAME_ROWS:
        names = F.broadcast(names)
    scoped = submissions.join(names, "community", "left_semi")
    top = settle(top_posts_with_links(scoped, n_posts, pending_count))
    new_authors = uncached_authors(distinct_authors(top), cache)
    recent = recent_submissions(submissions, new_authors, n_submissions, pending_count * n_posts)
    fresh = settle(author_histories(recent, new_authors))
    return CrawlSource(top, fresh, n_posts, n_submissions)


def crawl_round(
    submissions: DataFrame,
    frontier: DataFrame,
    visited: DataFrame,
    cache: DataFrame,
    n_posts: int = 3,
    n_submissions: int = 3,
) -> RoundResult:
    """One hop straight from the archive, without a stored run."""
    pending = settle(pending_frontier(frontier, visited))
    pending_count = pending.count()
    source = scoped_source(submissions, pending, cache, n_posts, n_submissions, pending_count)
    return expand_round(source, pending, visited, cache, pending_count)


class CrawlRun:
    """The state folder of one crawl and the reads and writes on it."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.dir = run_dir.rstrip("/")

    def _table(self, name: str, schema, before: int | None = None, at: int | None = None) -> DataFrame:
        path = f"{self.dir}/{name}"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema).withColumn("round", F.lit(0))
        df = self.spark.read.parquet(path)
        if before is not None:
            df = df.where(F.col("round") < before)
        if at is not None:
            df = df.where(F.col("round") == at)
        return df

    def _write(self, df: DataFrame, name: str, round_no: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.dir}/{name}/round={round_no}")

    def completed_rounds(self) -> list[int]:
        """Rounds whose visited entries were written (0 is the initial state).

        Each round ends with a one-row commit record written right after its
        visited entries, so a round with an empty visited set still counts.
        """
        if not _exists(self.spark, f"{self.dir}/commits"):
            return []
        rows = self.spark.read.parquet(f"{self.dir}/commits").select("round").distinct().collect()
        return sorted(r["round"] for r in rows)

    def _commit(self, round_no: int) -> None:
        marker = self.spark.createDataFrame([(round_no,)], "committed int")
        self._write(marker, "commits", round_no)

    def initialize(self, seeds: DataFrame, visited: DataFrame | None, cache: DataFrame | None) -> None:
        empty_names = self.spark.createDataFrame([], COMMUNITIES)
        empty_cache = self.spark.createDataFrame([], AUTHOR_CACHE)
        self._write((cache if cache is not None else empty_cache).select("author", "communities"), "cache", 0)
        self._write(seeds.select("community").distinct(), "frontier", 1)
        self._write((visited if visited is not None else empty_names).select("community").distinct(), "visited", 0)
        self._commit(0)

    def visited(self, before: int) -> DataFrame:
        return self._table("visited", COMMUNITIES, before=before).select("community")

    def cache(self, before: int) -> DataFrame:
        return self._table("cache", AUTHOR_CACHE, before=before).select("author", "communities")

    def frontier(self, round_no: int) -> DataFrame:
        """The names that earlier rounds discovered and those that arrived for this round."""
        stored, arrived = (self._table(name, COMMUNITIES, at=round_no).select("community") for name in ("frontier", "arrivals"))
        return stored.union(arrived).distinct()

    def add_to_frontier(self, round_no: int, names: DataFrame) -> None:
        """Store ``names`` as arrived for the round, beside its stored frontier.

        The discovered names are never rewritten, so a failed write loses
        none of them; storing the same names again is harmless.
        """
        self._write(names.select("community").distinct(), "arrivals", round_no)

    def write_round(self, round_no: int, pending: DataFrame, result: RoundResult) -> None:
        self._write(result.posts, "posts", round_no)
        self._write(result.fresh.select("author", "communities"), "cache", round_no)
        self._write(result.next_frontier, "frontier", round_no + 1)
        self._write(pending, "visited", round_no)
        self._commit(round_no)

    def posts(self) -> DataFrame:
        """Posts of every completed round, with ``round``."""
        done = [r for r in self.completed_rounds() if r >= 1]
        if not done:
            return self.spark.createDataFrame([], POSTS).select(
                F.lit(0).cast("int").alias("round"), *POSTS_COLUMNS
            ).limit(0)
        df = self.spark.read.parquet(f"{self.dir}/posts").where(F.col("round").isin(done))
        return df.select(F.col("round").cast("int").alias("round"), *POSTS_COLUMNS)

    def round_stats(self) -> DataFrame:
        """Per completed round: communities, posts, new authors, discovered."""
        done = [r for r in self.completed_rounds() if r >= 1]
        rounds = self.spark.createDataFrame([(r,) for r in done], "round int")

        def counts(name: str, shift: int = 0) -> DataFrame:
            df = self._table(name, COMMUNITIES if name in ("visited", "frontier") else AUTHOR_CACHE)
            return df.groupBy((F.col("round") - shift).cast("int").alias("round")).agg(
                F.count(F.lit(1)).alias(name)
            )

        out = (
            rounds.join(counts("visited"), "round", "left")
            .join(counts("posts"), "round", "left")
            .join(counts("cache"), "round", "left")
            .join(counts("frontier", shift=1), "round", "left")
        )
        zero = F.lit(0).cast("bigint")
        return out.select(
            "round",
            F.coalesce("visited", zero).cast("bigint").alias("communities"),
            F.coalesce("posts", zero).cast("bigint").alias("posts"),
            F.coalesce("cache", zero).cast("bigint").alias("new_authors"),
            F.coalesce("frontier", zero).cast("bigint").alias("discovered"),
        )

    def first_rounds(self) -> DataFrame:
        """Every processed community with its round and its number of posts."""
        visited = self._table("visited", COMMUNITIES).where(F.col("round") >= 1)
        visited = visited.where(F.col("round").isin([r for r in self.completed_rounds() if r >= 1]))
        per = self.posts().groupBy("community", "round").agg(F.count(F.lit(1)).alias("posts"))
        return visited.select("community", F.col("round").cast("int").alias("round")).join(
            per, ["community", "round"], "left"
        ).select("community", "round", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


def snowball_crawl(
    submissions: DataFrame,
    seeds: DataFrame,
    run_dir: str,
    max_rounds: int | None = None,
    n_posts: int = 3,
    n_submissions: int = 3,
    visited: DataFrame | None = None,
    cache: DataFrame | None = None,
) -> DataFrame:
    """Breadth-first snowball sample; each community is processed once.

    Runs until the pending frontier is empty or ``max_rounds`` rounds are
    done.  If ``run_dir`` already holds a stopped crawl, it resumes from
    the stored state alone (``seeds``, ``visited`` and ``cache`` are then
    ignored) and redoes an unfinished round.  Returns every post with its
    round.
    """
    run = CrawlRun(submissions.sparkSession, run_dir)
    source = prepare_crawl_source(submissions, run.dir, n_posts, n_submissions)
    done = run.completed_rounds()
    if not done:
        run.initialize(seeds, visited, cache)
        done = [0]
    round_no = max(done) + 1
    while max_rounds is None or round_no <= max_rounds:
        if not run_stored_round(run, source, round_no, stop_when_idle=True):
            break
        round_no += 1
    return run.posts()


def run_stored_round(run: "CrawlRun", source: CrawlSource, round_no: int, stop_when_idle: bool = False) -> bool:
    """Run round ``round_no`` from the stored state of earlier rounds.

    Reads the round's stored frontier and the visited set and cache of
    rounds before it, so a redone round sees exactly what its first
    attempt saw.  With ``stop_when_idle``, an empty pending frontier
    writes nothing and returns False.
    """
    state_visited = run.visited(before=round_no)
    pending = materialize(
        pending_frontier(run.frontier(round_no), state_visited), f"{run.dir}/pending/round={round_no}"
    )
    pending_count = pending.count()
    if stop_when_idle and pending_count == 0:
        return False
    result = expand_round(source, pending, state_visited, run.cache(before=round_no), pending_count)
    run.write_round(round_no, pending, result)
    return True


def unpruned_crawl(
    submissions: DataFrame,
    seeds: DataFrame,
    run_dir: str,
    max_rounds: int,
    n_posts: int = 3,
    n_submissions: int = 3,
) -> DataFrame:
    """The same expansion with no memory between rounds.

    Every round looks every author up afresh and the next frontier is the
    round's history communities minus the round's own frontier, so
    communities and their posts can return; ``max_rounds`` is required.
    Each round's posts are appended under its own folder, repeats kept.
    A round's authors number at most ``n_posts`` per frontier community;
    within the broadcast limit they filter the stored histories in place.
    """
    spark = submissions.sparkSession
    run = CrawlRun(spark, run_dir)
    source = prepare_crawl_source(submissions, run.dir, n_posts, n_submissions)
    run._write(seeds.select("community").distinct(), "frontier", 1)
    for round_no in range(1, max_rounds + 1):
        frontier = run.frontier(round_no)
        frontier_count = frontier.count()
        if frontier_count == 0:
            break
        posts = source.posts.join(frontier, "community", "left_semi")
        authors = distinct_authors(posts)
        if frontier_count * source.n_posts <= BROADCAST_NAME_ROWS:
            authors = F.broadcast(authors)
        histories = source.histories.join(authors, "author", "left_semi")
        enriched = enrich_posts(posts, histories).select(*POSTS_COLUMNS)
        found = histories.select(F.explode("communities").alias("community")).distinct()
        run._write(enriched, "posts", round_no)
        run._write(found.join(frontier, "community", "left_anti"), "frontier", round_no + 1)
        run._write(frontier, "visited", round_no)
        run._commit(round_no)
    return run.posts()


def unpruned_frontiers(run_dir: str, spark: SparkSession, submissions: DataFrame) -> DataFrame:
    """``round, community, has_posts`` for each frontier an unpruned run processed."""
    run = CrawlRun(spark, run_dir)
    done = [r for r in run.completed_rounds() if r >= 1]
    frontiers = run._table("frontier", COMMUNITIES).where(F.col("round").isin(done))
    present = submissions.select("community").distinct().withColumn("has_posts", F.lit(True))
    return frontiers.join(present, "community", "left").select(
        F.col("round").cast("int").alias("round"),
        "community",
        F.coalesce("has_posts", F.lit(False)).alias("has_posts"),
    )


def outbound_links(crawled: DataFrame) -> DataFrame:
    """Distinct link targets of crawled posts: posts holding each, total
    occurrences and the earliest round."""
    links = crawled.select("round", "community", "id", F.explode("inner_urls").alias("url"))
    per_post = links.groupBy("url", "community", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("round").alias("_round")
    )
    return per_post.groupBy("url").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.sum("_n").cast("bigint").alias("occurrences"),
        F.min("_round").cast("int").alias("first_round"),
    )


def seeds_frame(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """A frontier frame from names given in code."""
    return spark.createDataFrame([(n,) for n in names], COMMUNITIES)
