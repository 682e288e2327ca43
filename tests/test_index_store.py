"""A stored index that is kept current holds what a new index of all posts would.

Posts and texts are made up for the tests.
"""

import os

import pytest

from tests.helpers import rows_of
from threadline.plans.index_store import IndexStore

POST = "id string, title string, url string, community string, author string, score bigint, selftext string"
ROUNDS = {
    1: [("a", "spark job", 5), ("b", "data lake", None), ("c", "?!", 1), ("a", "spark old", 2), (None, "no id", 9)],
    2: [("a", "spark rewritten twice", 7), ("b", "data pond", 0), ("c", "now with words", 1), ("d", "lake", None)],
    3: [("a", "spark late copy", 7), ("c", "words at last", 3), ("d", "", 4)],
}


def posts(spark, *rounds):
    rows = [(i, title, "u", "c", "ann", score, None) for r in rounds for i, title, score in ROUNDS[r]]
    return spark.createDataFrame(rows, POST)


def contents(index):
    return rows_of(index.postings), rows_of(index.terms), rows_of(index.stats), rows_of(index.documents)


def files(path):
    return {(folder, name) for folder, _, names in os.walk(path) for name in names}


@pytest.fixture()
def store(spark, scratch):
    return IndexStore(spark, f"{scratch}/index")


def test_a_round_applied_again_changes_nothing(spark, store):
    for r in (1, 2, 3):
        store.apply_round(posts(spark, r), r)
    before, log = contents(store.index()), rows_of(store.changes())
    for r in (3, 1, 2):
        assert store.apply_round(posts(spark, r), r) == 0
    assert contents(store.index()) == before and rows_of(store.changes()) == log


def test_a_round_touches_no_stored_file(spark, store):
    store.apply_round(posts(spark, 1), 1)
    stored = {(*f, os.stat("/".join(f)).st_mtime_ns) for f in files(store.path)}
    store.apply_round(posts(spark, 2), 2)
    assert stored <= {(*f, os.stat("/".join(f)).st_mtime_ns) for f in files(store.path)}
    assert {r["id"] for r in spark.read.parquet(f"{store.path}/postings/batch=2").collect()} == {"a", "b", "d"}


def test_an_unfinished_round_does_not_count(spark, store, monkeypatch):
    store.apply_round(posts(spark, 1), 1)
    before = contents(store.index())
    write = IndexStore._write

    def fail(self, df, name, batch):
        if name == "terms":
            raise RuntimeError("stopped")
        write(self, df, name, batch)

    monkeypatch.setattr(IndexStore, "_write", fail)
    with pytest.raises(RuntimeError):
        store.apply_round(posts(spark, 2), 2)
    monkeypatch.undo()
    assert contents(store.index()) == before
    assert store.apply_round(posts(spark, 2), 2) == 3


def test_an_empty_index(spark, store):
    assert store.apply_round(posts(spark), 1) == 0
    assert store.changes().collect() == [] and store.index().postings.collect() == []
    assert store.index().stats.first()["n_docs"] == 0
