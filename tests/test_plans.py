"""Plan shape: per-group limits before the shuffle, pruned scans, no Python."""

import os

import pytest

from threadline.operators import authors as A
from threadline.operators import posts as P
from threadline.plans import jobs
from threadline.sources.tables import read_table


@pytest.fixture(scope="module")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_posts_limit_each_community_before_the_shuffle(spark, tables):
    text = plan(P.top_post_keys(read_table(spark, tables, "submissions"), 3))
    assert "WindowGroupLimit" in text


def test_top_posts_look_up_bodies_without_shuffling_the_archive(spark, tables):
    text = plan(P.top_posts(read_table(spark, tables, "submissions"), 3))
    assert "BroadcastHashJoin" in text


def test_many_top_posts_filter_the_archive_by_score_before_the_shuffle(spark, tables, monkeypatch):
    subs = read_table(spark, tables, "submissions")
    expected = sorted(P.top_posts(subs, 3).collect(), key=str)
    monkeypatch.setattr(P, "BROADCAST_KEY_ROWS", 10)
    found = P.top_posts(subs, 3)
    assert sorted(found.collect(), key=str) == expected
    text = plan(found)
    # A plan prints its inputs last: scores are compared below the shuffle of the texts.
    assert text.index("_lowest") > text.index("Exchange hashpartitioning(community")
    kept = P._above_lowest(subs, P.top_post_keys(subs, 3)).count()
    assert len(expected) <= kept < subs.count()
    monkeypatch.setattr(P, "BROADCAST_COMMUNITIES", 10)
    assert sorted(P.top_posts(subs, 3).collect(), key=str) == expected


def test_recent_submissions_filter_authors_before_the_shuffle(spark, tables):
    subs = read_table(spark, tables, "submissions")
    authors = A.distinct_authors(P.top_posts(subs, 3))
    text = plan(A.recent_submissions(subs, authors, 3))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    # A plan prints its inputs last: the archive is filtered below its first shuffle.
    assert text.rindex("LeftSemi") > text.rindex("Exchange hashpartitioning(community")


def test_top_post_authors_do_not_read_texts(spark, tables):
    text = plan(jobs.run_distinct_authors(spark, tables))
    assert "author" in text and "selftext" not in text and "title" not in text


def test_recent_submissions_limit_each_author(spark, tables):
    text = plan(A.recent_submissions(read_table(spark, tables, "submissions"), None, 3))
    assert "WindowGroupLimit" in text


def test_documented_limit_still_uses_a_group_limit(spark, tables):
    text = plan(jobs.run_top_posts_documented_limit(spark, tables))
    assert "WindowGroupLimit" in text


def test_projection_reads_only_needed_columns(spark, tables):
    df = jobs.run_project_posts(spark, tables)
    text = plan(df)
    assert "created_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_post_keys_read_narrow_columns(spark, tables):
    text = plan(P.top_post_keys(read_table(spark, tables, "submissions"), 3))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "selftext" not in schema and "title" not in schema


@pytest.mark.parametrize("name", [
    "top_posts_with_histories", "community_graph_edges", "extract_links", "bm25_scores",
    "search_requests_top10", "load_visited", "ingest_post_shards", "seed_list_validation",
])
def test_no_python_in_plans(spark, tables, name):
    text = plan(getattr(jobs, "run_" + name)(spark, tables))
    assert "Python" not in text and "ArrowEval" not in text
