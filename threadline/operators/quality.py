"""Data-quality reports over the archive, the seed feed and the crawl's shards.

Community names match exactly everywhere in the crawl, so a seed typed
with another case or a stray space finds nothing.  These reports show
where spellings diverge and how much of the crawl's output was replayed
or rejected, so seeds and shards can be fixed at the source.

A name's *folded* form is its lower-case form with surrounding spaces
removed; names with the same folded form are spellings of one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.ordering import numbered
from threadline.operators.authors import named
from threadline.operators.corpus import round_from_shard
from threadline.operators.posts import top_post_keys
from threadline.sources.shards import parse_post_lines
from threadline.sources.visited_log import parse_visited_lines

#: Posts whose neighbours in id order are looked up in one task.
ORDER_BLOCK = 100_000


def folded(name: Column) -> Column:
    """Lower-case form of a name without surrounding spaces."""
    return F.lower(F.trim(name))


def community_name_variants(submissions: DataFrame) -> DataFrame:
    """``folded, community, rows, spellings`` for names that share a folded
    form with another name.

    One row per community name whose folded form has two or more
    spellings in the archive; ``rows`` counts the name's submissions and
    ``spellings`` the names sharing its folded form.
    """
    per_name = submissions.groupBy("community").agg(F.count(F.lit(1)).alias("rows"))
    named = per_name.select(folded(F.col("community")).alias("folded"), "community", "rows")
    spellings = named.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings")).where("spellings >= 2")
    return named.join(spellings, "folded").select(
        "folded", "community", F.col("rows").cast("bigint").alias("rows"),
        F.col("spellings").cast("bigint").alias("spellings"),
    )


def unmatched_seeds(seed_feed: DataFrame, submissions: DataFrame) -> DataFrame:
    """``community, arrivals, suggestions`` for seeds that name no community.

    One row per distinct seed string of the feed that matches no archive
    community exactly; ``arrivals`` counts its feed rows and
    ``suggestions`` lists, sorted, the archive names with the same folded
    form (empty when there are none).
    """
    names = submissions.select("community").distinct()
    seeds = seed_feed.groupBy("community").agg(F.count(F.lit(1)).alias("arrivals"))
    missing = seeds.join(names, "community", "left_anti").withColumn("folded", folded(F.col("community")))
    candidates = (
        names.select(folded(F.col("community")).alias("folded"), "community")
        .join(missing.select("folded").distinct(), "folded", "left_semi")
        .groupBy("folded")
        .agg(F.array_sort(F.collect_set("community")).alias("suggestions"))
    )
    return missing.join(candidates, "folded", "left").select(
        "community",
        F.col("arrivals").cast("bigint").alias("arrivals"),
        F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"),
    )


def shard_replay_report(post_lines: DataFrame) -> DataFrame:
    """Per shard: its round, lines, kept posts, rejected lines and replays.

    ``replayed`` counts lines whose exact text already appeared earlier in
    the same shard (lines minus distinct texts).  Identical lines are
    counted together first, so a shard full of one replayed line costs one
    row per task in the shuffle.
    """
    parsed = parse_post_lines(post_lines).select("shard", "line", (F.col("status") == "ok").alias("_ok"))
    per_text = parsed.groupBy("shard", "line").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_ok").cast("long")).alias("_kept")
    )
    per_shard = per_text.groupBy("shard").agg(
        F.sum("_n").alias("lines"), F.sum("_kept").alias("kept"), F.count(F.lit(1)).alias("_texts")
    )
    return per_shard.select(
        round_from_shard(F.col("shard")).alias("round"),
        "shard",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("kept").cast("bigint").alias("kept"),
        (F.col("lines") - F.col("kept")).cast("bigint").alias("rejected"),
        (F.col("lines") - F.col("_texts")).cast("bigint").alias("replayed"),
    )


def author_activity_profile(submissions: DataFrame) -> DataFrame:
    """Per author: posts, communities, and the share of their top community.

    Automated accounts stand out by many posts in few communities.  Copies of
    a post count once; equal top communities go by name.
    """
    posts = submissions.where(named()).select("author", "community", "id").distinct()
    per_community = posts.groupBy("author", "community").agg(F.count(F.lit(1)).alias("n"))
    found = per_community.groupBy("author").agg(
        F.sum("n").alias("submissions"),
        F.count(F.lit(1)).alias("communities"),
        F.min(F.struct((-F.col("n")).alias("less"), "community")).alias("top"),
    )
    return found.select(
        "author", "submissions", "communities", F.col("top.community").alias("top_community"),
        (-F.col("top.less") / F.col("submissions")).alias("top_share"),
    )


def late_submissions(submissions: DataFrame, days: int = 7, reach: int = 5, block: int = ORDER_BLOCK) -> DataFrame:
    """``id, created_at, typical_at`` of posts stamped over ``days`` days before posts with nearby ids.

    Author histories go by posting time, so late stamps put them out of order.
    Ids count up in base 36: shorter ones come first.  A post's typical time is
    the lower median of the ``reach`` posts on either side.  Posts are numbered in
    that order and dealt in blocks of ``block``, more than twice ``reach``; those near a border go to both sides.
    """
    posts = submissions.where("id is not null and created_at is not null").groupBy("id").agg(F.min("created_at").alias("created_at"))
    placed = numbered(posts.withColumn("_length", F.length("id")), "_length", "id")
    block_of = lambda place: F.floor(place / block)
    sides = F.array_distinct(F.array(block_of(F.col("line_no") - reach), block_of(F.col("line_no") + reach)))
    dealt = placed.withColumn("_block", F.explode(sides))
    order = Window.partitionBy("_block").orderBy("line_no")
    before, after = (F.collect_list("created_at").over(order.rowsBetween(*x)) for x in ((-reach, -1), (1, reach)))
    near = dealt.withColumn("_near", F.array_sort(F.concat(before, after))).where(F.col("_block") == block_of(F.col("line_no")))
    typical = near.select("id", "created_at", F.get("_near", F.floor((F.size("_near") - 1) / 2).cast("int")).alias("typical_at"))
    return typical.where(F.col("created_at") < F.col("typical_at") - F.make_dt_interval(F.lit(days)))


def stale_communities(visited_lines: DataFrame, submissions: DataFrame, n_posts: int = 3) -> DataFrame:
    """``community, last_visit, new_top_posts, new_posts`` of visited communities with a new top post.

    A crawl never returns to a community, so these are the ones to visit again.  A
    post is new if a copy of it is stamped after the community's last visit.
    """
    visits = parse_visited_lines(visited_lines).where("status = 'ok'").groupBy("community").agg(F.max("written_at").alias("last_visit"))
    newest = submissions.groupBy("community", "id").agg(F.max("created_at").alias("_newest"))
    new = newest.join(visits, "community").where("_newest > last_visit")
    top = top_post_keys(submissions, n_posts).select("community", "id", "rank")
    return (
        new.join(top, ["community", "id"], "left")
        .groupBy("community", "last_visit")
        .agg(F.count("rank").alias("new_top_posts"), F.count(F.lit(1)).alias("new_posts"))
        .where("new_top_posts > 0")
    )
