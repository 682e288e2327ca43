"""State kept in single JSON documents.  All file contents are made up, some broken on purpose."""

import os

import pytest

from threadline.sources import state_files as S


def put(folder, name, body):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(body)
    return path


def names(df):
    return sorted(r[0] for r in df.collect())


def test_author_file(spark, scratch):
    found = S.read_author_file(spark, put(scratch, "a.json", '{"ann": ["gamma", "beta"],\n "bob": [], "cy": 3}'))
    assert {r["author"]: r["communities"] for r in found.collect()} == {"ann": ["gamma", "beta"], "bob": [], "cy": []}


@pytest.mark.parametrize("body", [None, "", " \n", "{bad", '{"ann": []} x', "42"])
def test_unusable_files_count_as_empty(spark, scratch, body):
    path = os.path.join(scratch, "none.json") if body is None else put(scratch, "f.json", body)
    assert S.read_author_file(spark, path).collect() == []
    assert S.read_visited_file(spark, path).collect() == []


def test_visited_file(spark, scratch):
    assert names(S.read_visited_file(spark, put(scratch, "v.json", '["beta", "alpha", "beta", 42, null, "\\u0041"]'))) == ["A", "alpha", "beta"]


@pytest.mark.parametrize(
    "given, shared, expected",
    [
        ('["alpha",\n "beta"]', '["x"]', ["alpha", "beta"]),
        (None, '["x"]', ["x"]),
        ("{bad", '["x"]', ["seed"]),
        ("", '["x"]', ["seed"]),
        ("[]", '["x"]', []),
        (None, "{bad", ["seed"]),
        (None, None, ["seed"]),
    ],
)
def test_frontier_precedence(spark, scratch, given, shared, expected):
    paths = [os.path.join(scratch, n) if b is None else put(scratch, n, b) for n, b in (("given.json", given), ("shared.json", shared))]
    assert names(S.read_frontier_files(spark, *paths, default=["seed"])) == expected


def test_import_stores_tables_and_reports(spark, scratch):
    authors, visited = put(scratch, "a.json", "{bad"), put(scratch, "v.json", '["alpha"]')
    missing, shared = os.path.join(scratch, "none.json"), put(scratch, "s.json", '["beta"]')
    S.import_state(spark, f"{scratch}/tables", authors, visited, missing, shared)
    stored = {k: spark.read.parquet(f"{scratch}/tables/{k}") for k in ("author", "visited", "frontier", "report")}
    assert stored["author"].count() == 0
    assert names(stored["visited"]) == ["alpha"]
    assert names(stored["frontier"]) == ["beta"]
    assert {r["path"]: r["status"] for r in stored["report"].collect()} == {authors: "not_json", visited: "ok", missing: "missing", shared: "ok"}
