"""Spelling variants, unmatched seeds and shard replay counts."""

import json
import os

from pyspark.sql import functions as F

from tests.small_tables import post_lines_frame, submission, submissions_frame, visited_lines_frame
from threadline.operators import quality as Q
from threadline.operators.authors import related_communities
from threadline.operators.posts import repeated_post_ids
from threadline.schemas import SEED_FEED
from threadline.sources.shards import ingest_post_shards, post_line_rejects
from threadline.sources.tables import read_table


def archive(spark):
    rows = [submission("Foo", "1"), submission("foo", "2"), submission("foo", "3"), submission(" FOO", "4"),
            submission("bar", "5"), submission("Baz", "6")]
    return submissions_frame(spark, rows)


def test_name_variants(spark):
    got = sorted(tuple(r) for r in Q.community_name_variants(archive(spark)).collect())
    assert got == [("foo", " FOO", 1, 3), ("foo", "Foo", 1, 3), ("foo", "foo", 2, 3)]


def test_unmatched_seeds(spark):
    feed = spark.createDataFrame(
        [(1, None, "foo"), (2, None, "FOO "), (3, None, "FOO "), (4, None, "baz"), (5, None, "nowhere"), (6, None, "bar")],
        SEED_FEED,
    )
    got = {r["community"]: (r["arrivals"], r["suggestions"]) for r in Q.unmatched_seeds(feed, archive(spark)).collect()}
    assert got == {"FOO ": (2, [" FOO", "Foo", "foo"]), "baz": (1, ["Baz"]), "nowhere": (1, [])}


def test_shard_replay_report(spark):
    post = json.dumps({"community": "c", "id": "1", "title": "t"})
    first = post_lines_frame(spark, [post, post, "{bad", post, ""], shard="round=003/a.jsonl")
    second = post_lines_frame(spark, [post], shard="b.jsonl")
    got = {r["shard"]: tuple(r) for r in Q.shard_replay_report(first.unionByName(second)).collect()}
    assert got == {
        "round=003/a.jsonl": (3, "round=003/a.jsonl", 5, 3, 2, 2),
        "b.jsonl": (None, "b.jsonl", 1, 1, 0, 0),
    }


def test_shard_replay_report_agrees_with_ingestion(spark):
    lines = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "post_lines")
    report = Q.shard_replay_report(lines).agg(
        F.sum("lines"), F.sum("kept"), F.sum("replayed")
    ).collect()[0]
    distinct_texts = lines.select("shard", "line").distinct().count()
    assert report[0] == lines.count()
    assert report[1] == ingest_post_shards(lines).count()
    assert report[2] == lines.count() - distinct_texts


def test_author_activity_counts_copies_once(spark):
    rows = [("alpha", "p1", "ann", 1), ("alpha", "p1", "ann", 5), ("alpha", "p2", "ann", 1), ("beta", "p3", "ann", 1), ("beta", "p4", "bob", 1), ("alpha", "p5", "bob", 1), ("alpha", "p6", "", 1), ("alpha", "p7", None, 1)]
    found = Q.author_activity_profile(submissions_frame(spark, [submission(*r) for r in rows])).orderBy("author").collect()
    assert [tuple(r) for r in found] == [("ann", 3, 2, "alpha", 2 / 3), ("bob", 2, 2, "alpha", 0.5)]


def test_related_communities_share_authors(spark):
    recent = spark.createDataFrame([("ann", "a"), ("ann", "b"), ("ann", "b"), ("bob", "a"), ("bob", "b"), ("cy", "a"), ("cy", "c"), ("dee", "d")], "author string, community string")
    found = related_communities(recent, k=1).orderBy("community").collect()
    assert [tuple(r) for r in found] == [("a", 1, "b", 2), ("b", 1, "a", 2), ("c", 1, "a", 1)]


def test_late_submissions_across_blocks(spark):
    """Ids go by length first; results do not depend on where blocks end."""
    days = {"8": 20, "9": 20, "a": 20, "z": 1, "10": 20, "11": 20, "12": None, "13": 14, "14": 12}
    frame = submissions_frame(spark, [submission("c", i, score=1, day=d) for i, d in days.items()] * 2)
    for block in (5, 7, 100):
        found = Q.late_submissions(frame, days=7, reach=2, block=block).collect()
        assert [(r["id"], r["created_at"].day, r["typical_at"].day) for r in found] == [("z", 1, 20)]
    assert Q.late_submissions(frame.where("id = 'z'")).collect() == []


def test_stale_communities(spark):
    """alpha has a new top post and a new lesser one, beta only a lesser one, gamma none."""
    rows = [("alpha", "a1", 9, 5), ("alpha", "a2", 8, 1), ("alpha", "a3", 7, 1), ("alpha", "a4", 1, 6), ("alpha", "a1", 9, 7),
            ("beta", "b1", 9, 1), ("beta", "b2", 8, 1), ("beta", "b3", 7, None), ("beta", "b4", 1, 9), ("gamma", "g1", 1, 1), ("new", "n1", 1, 9)]
    frame = submissions_frame(spark, [submission(c, i, score=s, day=d) for c, i, s, d in rows])
    visits = visited_lines_frame(spark, ['"alpha"', '"beta"', '"alpha"', "{bad", '"gamma"'])
    found = Q.stale_communities(visits, frame).collect()
    assert [(r["community"], r["last_visit"].second, r["new_top_posts"], r["new_posts"]) for r in found] == [("alpha", 2, 1, 2)]


def test_repeated_post_ids(spark):
    """p1 has an exact repeat, another score and another community; p2 is held once."""
    rows = [("alpha", "p1", "ann", 1), ("alpha", "p1", "ann", 1), ("alpha", "p1", "ann", None), ("beta", "p1", "ann", 4), ("beta", "p2", "ann", 4)]
    found = repeated_post_ids(submissions_frame(spark, [submission(*r) for r in rows])).collect()
    assert [tuple(r) for r in found] == [("p1", 4, 2, 2, 4, 1)]


def test_unicode_white_space_around_lines(spark):
    """Lines made up for the test: only a no-break space, and a post after an ideographic space."""
    lines = post_lines_frame(spark, [" ", "　" + json.dumps({"community": "c", "id": "1", "title": "t"}) + " "])
    assert [r["id"] for r in ingest_post_shards(lines).collect()] == ["1"]
    assert [r["reason"] for r in post_line_rejects(lines).collect()] == ["blank"]
