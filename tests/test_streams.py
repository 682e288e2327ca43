"""Streams stopped and started again give the same result as one batch run."""

import json

from tests.small_tables import graph_submissions, post_lines_frame, visited_lines_frame
from threadline.plans import crawl as C
from threadline.schemas import AUTHOR_LOG, POST_LINES, SEED_FEED, VISITED_LINES
from threadline.sources import shards as SH
from threadline.sources import visited_log as VL
from threadline.streaming import jobs as ST

GOOD = json.dumps({"community": "c", "title": "t", "author": "ann", "id": "p1", "score": 1,
                   "url": "u", "selftext": "", "author_recent_communities": []})


def land(df, folder, name):
    """Deliver ``df`` as one more file of the landing folder."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_post_shards_across_a_restart(spark, scratch):
    first = post_lines_frame(spark, [GOOD, "", GOOD + " x"], shard="round=001/a.jsonl")
    second = post_lines_frame(spark, [GOOD, "{bad", GOOD], shard="round=002/a.jsonl")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, part in enumerate((first, second)):
        land(part, landing, f"part-{i}")
        stream = spark.readStream.schema(POST_LINES).parquet(f"{landing}/*")
        ST.start_post_shards(stream, f"{out}/corpus", f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in ST.read_post_corpus(spark, f"{out}/corpus").collect())
    expected = sorted(tuple(r) for r in SH.ingest_post_shards(first.unionByName(second)).collect())
    assert got == expected and len(got) == 3
    rejects = spark.read.parquet(f"{out}/quarantine").count()
    assert rejects == 3


def test_visited_set_across_a_restart(spark, scratch):
    first = visited_lines_frame(spark, ['"alpha"', "42", '"beta"'], file="v1.jsonl")
    second = visited_lines_frame(spark, ['"alpha"', '"gamma"', "{bad"], file="v2.jsonl")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, part in enumerate((first, second)):
        land(part, landing, f"part-{i}")
        stream = spark.readStream.schema(VISITED_LINES).parquet(f"{landing}/*")
        ST.start_visited_set(stream, f"{out}/visited", f"{out}/checkpoint").awaitTermination()
    got = sorted(r["community"] for r in ST.read_visited_set(spark, f"{out}/visited").collect())
    assert got == sorted(r[0] for r in VL.load_visited(first.unionByName(second)).collect())


def test_author_cache_earlier_round_arriving_late_wins(spark, scratch):
    schema = "author string, round_no int, communities array<string>, logged_at timestamp_ntz"
    first = spark.createDataFrame([("ann", 3, ["x"], None), ("bob", 1, [], None)], schema)
    second = spark.createDataFrame([("ann", 2, ["y", "z"], None), ("ann", 2, ["y"], None), ("bob", 1, [], None)], schema)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, part in enumerate((first, second)):
        land(part, landing, f"part-{i}")
        stream = spark.readStream.schema(AUTHOR_LOG).parquet(f"{landing}/*")
        ST.start_author_cache(stream, f"{out}/cache", f"{out}/checkpoint").awaitTermination()
    got = {r["author"]: r["communities"] for r in ST.read_author_cache(spark, f"{out}/cache").collect()}
    assert got == {"ann": ["y"], "bob": []}


def test_seed_expansion_never_reprocesses_a_visited_name(spark, scratch):
    subs = graph_submissions(spark)
    landing, run_dir, checkpoint = f"{scratch}/landing", f"{scratch}/crawl", f"{scratch}/checkpoint"
    for i in range(2):
        land(spark.createDataFrame([(i, None, "alpha")], SEED_FEED), landing, f"part-{i}")
        stream = spark.readStream.schema(SEED_FEED).parquet(f"{landing}/*")
        ST.start_seed_expansion(stream, subs, run_dir, checkpoint).awaitTermination()
    run = C.CrawlRun(spark, run_dir)
    by_round = {}
    for r in run.posts().collect():
        by_round.setdefault(r["round"], set()).add(r["community"])
    assert by_round == {1: {"alpha"}, 2: {"beta", "gamma"}}
    drained = ST.drain_frontier(subs, run_dir)
    whole = C.snowball_crawl(subs, spark.createDataFrame([("alpha",)], "community string"), f"{scratch}/whole")
    assert sorted(tuple(r) for r in drained.collect()) == sorted(tuple(r)[1:] for r in whole.collect())
