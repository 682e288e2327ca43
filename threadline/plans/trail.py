"""Trace how a snowball crawl found each community, from the state that the crawl stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.plans.crawl import CrawlRun
from threadline.runtime import broadcast_if_small, settle
from threadline.schemas import AUTHOR_CACHE, COMMUNITIES

#: Largest number of communities whose paths are sent to every task.
BROADCAST_PATHS = 500_000


def discovery_trail(run: CrawlRun) -> DataFrame:
    """``community, round, finders, via_author, via_post, path`` for every community processed.

    ``finders`` counts the authors looked up the round before whose history names the community;
    the first by name and that author's first post lead to it.  ``path`` runs from a seed to the community.
    """
    done = [r for r in run.completed_rounds() if r >= 1]
    processed = run._table("visited", COMMUNITIES).where(F.col("round").isin(done)).select("community", F.col("round").cast("int").alias("round"))
    looked_up = run._table("cache", AUTHOR_CACHE).where("round >= 1")
    named = looked_up.select((F.col("round") + 1).cast("int").alias("round"), "author", F.explode(F.array_distinct("communities")).alias("community"))
    found = named.join(processed, ["community", "round"], "left_semi").groupBy("community", "round").agg(
        F.count(F.lit(1)).alias("finders"), F.min("author").alias("via_author")
    )
    first_posts = run.posts().groupBy((F.col("round") + 1).alias("round"), F.col("author").alias("via_author")).agg(
        F.min(F.struct("community", "id")).alias("via")
    )
    led = found.join(first_posts, ["round", "via_author"])
    steps = settle(processed.join(led, ["community", "round"], "left").select(
        "community", "round", F.coalesce("finders", F.lit(0)).cast("bigint").alias("finders"), "via_author",
        F.col("via.id").alias("via_post"), F.col("via.community").alias("via_community"),
    ))
    return steps.drop("via_community").join(_paths(steps), "community")


def _paths(steps: DataFrame) -> DataFrame:
    """``community`` and its ``path``; each pass doubles how far back the paths reach."""
    paths = settle(steps.select("community", F.array("community").alias("path"), F.col("via_community").alias("before")))
    while not paths.where("before is not null").isEmpty():
        earlier = paths.select(F.col("community").alias("before"), F.col("path").alias("start"), F.col("before").alias("further"))
        joined = paths.join(broadcast_if_small(earlier, BROADCAST_PATHS), "before", "left")
        paths = settle(joined.select("community", F.concat(F.coalesce("start", F.array().cast("array<string>")), "path").alias("path"), F.col("further").alias("before")))
    return paths.select("community", "path")
