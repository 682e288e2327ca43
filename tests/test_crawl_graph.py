"""Crawl rounds, snowball and memoryless crawls on a small community graph."""

from pyspark.sql import functions as F

from tests.small_tables import cache_frame, graph_submissions, names_frame
from threadline.plans import crawl as C

ANN = ["gamma", "beta", "beta"]
BOB = ["alpha"]
DEE = ["alpha", "delta", "gamma"]


def posts_by_id(df):
    return {r["id"]: r for r in df.collect()}


def names(df, col="community"):
    return sorted(r[col] for r in df.collect())


def empty_state(spark):
    return names_frame(spark, []), cache_frame(spark, {})


def test_first_round_posts_and_histories(spark):
    subs = graph_submissions(spark)
    visited, cache = empty_state(spark)
    result = C.crawl_round(subs, names_frame(spark, ["alpha"]), visited, cache)
    posts = posts_by_id(result.posts)
    assert sorted(posts) == ["a1", "a2", "a3"]
    assert posts["a1"]["author_recent_communities"] == ANN
    assert posts["a2"]["author_recent_communities"] == BOB
    assert posts["a3"]["author"] is None and posts["a3"]["author_recent_communities"] == []
    assert {r["author"]: r["communities"] for r in result.fresh.collect()} == {"ann": ANN, "bob": BOB}
    assert names(result.next_frontier) == ["beta", "gamma"]


def test_cached_author_is_not_looked_up_again(spark):
    subs = graph_submissions(spark)
    visited = names_frame(spark, [])
    result = C.crawl_round(subs, names_frame(spark, ["alpha"]), visited, cache_frame(spark, {"ann": ["omega"]}))
    assert posts_by_id(result.posts)["a1"]["author_recent_communities"] == ["omega"]
    assert names(result.fresh, "author") == ["bob"]
    assert names(result.next_frontier) == []


def test_cached_empty_history_counts_as_cached(spark):
    subs = graph_submissions(spark)
    visited = names_frame(spark, [])
    result = C.crawl_round(subs, names_frame(spark, ["alpha"]), visited, cache_frame(spark, {"ann": []}))
    assert posts_by_id(result.posts)["a1"]["author_recent_communities"] == []
    assert names(result.fresh, "author") == ["bob"]


def test_visited_frontier_names_are_skipped(spark):
    subs = graph_submissions(spark)
    result = C.crawl_round(subs, names_frame(spark, ["alpha", "beta"]), names_frame(spark, ["alpha"]), cache_frame(spark, {}))
    assert sorted(posts_by_id(result.posts)) == ["b1", "b2"]


def test_snowball_rounds(spark, scratch):
    subs = graph_submissions(spark)
    posts = C.snowball_crawl(subs, names_frame(spark, ["alpha"]), f"{scratch}/run")
    rounds = {r["id"]: r["round"] for r in posts.collect()}
    assert rounds == {"a1": 1, "a2": 1, "a3": 1, "b1": 2, "b2": 2, "g1": 2, "g2": 2, "d1": 3}
    by_id = posts_by_id(posts)
    assert by_id["g2"]["author_recent_communities"] == DEE
    assert by_id["d1"]["author_recent_communities"] == DEE
    assert by_id["b1"]["author_recent_communities"] == ANN


def test_snowball_round_stats_and_first_rounds(spark, scratch):
    subs = graph_submissions(spark)
    C.snowball_crawl(subs, names_frame(spark, ["alpha", "nowhere"]), f"{scratch}/run")
    run = C.CrawlRun(spark, f"{scratch}/run")
    stats = sorted(tuple(r) for r in run.round_stats().collect())
    assert stats == [(1, 2, 3, 2, 2), (2, 2, 4, 1, 1), (3, 1, 1, 0, 0)]
    first = {r["community"]: (r["round"], r["posts"]) for r in run.first_rounds().collect()}
    assert first == {
        "alpha": (1, 3), "nowhere": (1, 0), "beta": (2, 2), "gamma": (2, 2), "delta": (3, 1),
    }


def test_snowball_round_limit(spark, scratch):
    subs = graph_submissions(spark)
    posts = C.snowball_crawl(subs, names_frame(spark, ["alpha"]), f"{scratch}/run", max_rounds=2)
    assert sorted(r["round"] for r in posts.select("round").distinct().collect()) == [1, 2]


def test_resumed_crawl_equals_unbroken_run(spark, scratch):
    subs = graph_submissions(spark)
    seeds = names_frame(spark, ["alpha"])
    whole = sorted(tuple(r) for r in C.snowball_crawl(subs, seeds, f"{scratch}/whole").collect())
    for stop in (1, 2, 3):
        run_dir = f"{scratch}/stopped-{stop}"
        C.snowball_crawl(subs, seeds, run_dir, max_rounds=stop)
        resumed = C.snowball_crawl(subs, names_frame(spark, []), run_dir)
        assert sorted(tuple(r) for r in resumed.collect()) == whole
        again = C.snowball_crawl(subs, names_frame(spark, []), run_dir)
        assert again.count() == len(whole)


def test_interrupted_round_is_redone_once(spark, scratch):
    """Posts written by a round that never wrote its visited set are replaced."""
    subs = graph_submissions(spark)
    seeds = names_frame(spark, ["alpha"])
    run_dir = f"{scratch}/run"
    C.snowball_crawl(subs, seeds, run_dir, max_rounds=1)
    run = C.CrawlRun(spark, run_dir)
    partial = run.posts().where(F.col("round") == 1).drop("round")
    run._write(partial, "posts", 2)
    posts = C.snowball_crawl(subs, names_frame(spark, []), run_dir)
    assert posts.count() == 8
    assert posts.select("community", "id").distinct().count() == 8


def test_unknown_seed_is_marked_visited(spark, scratch):
    subs = graph_submissions(spark)
    posts = C.snowball_crawl(subs, names_frame(spark, ["nowhere"]), f"{scratch}/run")
    assert posts.count() == 0
    run = C.CrawlRun(spark, f"{scratch}/run")
    assert names(run.visited(before=2)) == ["nowhere"]


def test_unpruned_frontiers_cycle(spark, scratch):
    subs = graph_submissions(spark)
    run_dir = f"{scratch}/run"
    posts = C.unpruned_crawl(subs, names_frame(spark, ["alpha"]), run_dir, max_rounds=4)
    seq = {}
    for r in C.unpruned_frontiers(run_dir, spark, subs).collect():
        seq.setdefault(r["round"], []).append(r["community"])
    assert {k: sorted(v) for k, v in seq.items()} == {
        1: ["alpha"], 2: ["beta", "gamma"], 3: ["alpha", "delta"], 4: ["beta", "gamma"],
    }
    per_round = {}
    for r in posts.collect():
        per_round.setdefault(r["round"], set()).add(r["id"])
    assert per_round[1] == {"a1", "a2", "a3"}
    assert per_round[3] == {"a1", "a2", "a3", "d1"}
    assert per_round[2] == per_round[4]


def test_outbound_links_count_posts_and_repeats(spark):
    rows = [
        (1, "c", "p1", ["https://x.org/a", "https://x.org/a"]),
        (2, "c", "p2", ["https://x.org/a", "http://x.org/a"]),
        (2, "d", "p3", None),
    ]
    crawled = spark.createDataFrame(rows, "round int, community string, id string, inner_urls array<string>")
    got = {r["url"]: tuple(r)[1:] for r in C.outbound_links(crawled).collect()}
    assert got == {"https://x.org/a": (2, 3, 1), "http://x.org/a": (1, 1, 2)}
