"""Shard lines, frontier files, visited logs and the author-cache log."""

import json

from pyspark.sql import functions as F

from tests.small_tables import names_frame, post_lines_frame, seed_lists_frame, visited_lines_frame
from threadline.sources import author_log as AL
from threadline.sources import frontier_files as FF
from threadline.sources import shards as SH
from threadline.sources import visited_log as VL

POST = json.dumps({
    "community": "alpha", "title": "Été ☃", "author": None, "id": "a1", "score": 5,
    "url": "https://forum.test/a1", "selftext": "x", "author_recent_communities": [],
})


def test_post_lines_kept_and_rejected(spark):
    lines = [POST, POST, "", "   ", POST[:-5], POST + " x", "42", '["a"]', "{bad", "  " + POST + "\t"]
    df = post_lines_frame(spark, lines)
    kept = SH.ingest_post_shards(df).collect()
    assert sorted(r["line_no"] for r in kept) == [1, 2, 10]
    assert all(r["title"] == "Été ☃" and r["author"] is None and r["inner_urls"] is None for r in kept)
    assert kept[0]["author_recent_communities"] == []
    reasons = {r["line_no"]: r["reason"] for r in SH.post_line_rejects(df).collect()}
    assert reasons == {
        3: "blank", 4: "blank", 5: "not_json", 6: "trailing_text", 7: "not_object", 8: "not_object", 9: "not_json",
    }


def test_escaped_and_raw_text_decode_alike(spark):
    raw = json.dumps({"community": "c", "id": "1", "title": "Été"}, ensure_ascii=False)
    escaped = json.dumps({"community": "c", "id": "1", "title": "Été"})
    got = SH.ingest_post_shards(post_lines_frame(spark, [raw, escaped])).select("title").collect()
    assert [r[0] for r in got] == ["Été", "Été"]


def test_frontier_file_precedence(spark):
    lists = seed_lists_frame(spark, {
        "compact": '["alpha","beta"]',
        "indented": '[\n  "alpha",\n  "beta",\n  "alpha"\n]',
        "shared": '["gamma"]',
        "bad": "{bad",
        "empty": "[]",
        "object": '{"a": 1}',
    })

    def load(list_id, fallback=None, default=()):
        return sorted(r[0] for r in FF.load_frontier(lists, list_id, fallback, default).collect())

    assert load("compact") == load("indented") == ["alpha", "beta"]
    assert load("missing", "shared", ["dflt"]) == ["gamma"]
    assert load("missing", "bad", ["dflt"]) == ["dflt"]
    assert load("bad", "shared", ["dflt"]) == ["dflt"]
    assert load("object", "shared", ["dflt"]) == ["dflt"]
    assert load("empty", "shared", ["dflt"]) == []


def test_seed_list_validation(spark):
    lists = seed_lists_frame(spark, {
        "ok": '[" a", "b", "b"]', "empty": " [] ", "trunc": '["a", "b', "nums": '["a", 1]',
        "null": "null", "bare": '"a"', "blank": "  ",
    })
    got = {r["list_id"]: tuple(r)[1:] for r in FF.seed_list_validation(lists).collect()}
    assert got == {
        "ok": ("valid", 3, 2, 1), "empty": ("empty", 0, 0, 0), "trunc": ("corrupt", 0, 0, 0),
        "nums": ("corrupt", 0, 0, 0), "null": ("corrupt", 0, 0, 0), "bare": ("corrupt", 0, 0, 0),
        "blank": ("corrupt", 0, 0, 0),
    }


def test_visited_log_fold_and_rejects(spark):
    lines = ['"alpha"', '"alpha"', "42", "{bad", "", ' "beta" ', '"a""b"', '"\\u0041x"', "null", "[1]", '"trunc']
    df = visited_lines_frame(spark, lines)
    assert sorted(r[0] for r in VL.load_visited(df).collect()) == ["Ax", "alpha", "beta"]
    reasons = {r["line_no"]: r["reason"] for r in VL.visited_line_rejects(df).collect()}
    assert reasons == {3: "not_string", 4: "not_json", 5: "blank", 7: "not_json", 9: "not_string", 10: "not_string", 11: "not_json"}


def test_visited_log_written_sorted_and_read_back(spark, scratch):
    path = f"{scratch}/visited"
    numbered = VL.write_visited_log(names_frame(spark, ["beta", "alpha", "Beta", "alpha"]), path)
    assert [tuple(r) for r in numbered.collect()] == [(1, "Beta"), (2, "alpha"), (3, "beta")]
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert sorted(lines) == ['"Beta"', '"alpha"', '"beta"']
    back = VL.load_visited(VL.read_visited_log(spark, path))
    assert sorted(r[0] for r in back.collect()) == ["Beta", "alpha", "beta"]


def test_frontier_file_is_sorted_array(spark, scratch):
    doc = FF.write_frontier_file(names_frame(spark, ["b", "B", "a", "b"]), f"{scratch}/frontier.json")
    assert doc.collect()[0]["names"] == ["B", "a", "b"]
    text = spark.read.text(f"{scratch}/frontier.json", wholetext=True).collect()[0][0]
    assert json.loads(text) == ["B", "a", "b"]
    assert sorted(r[0] for r in FF.read_frontier_file(spark, f"{scratch}/frontier.json").collect()) == ["B", "a", "b"]
    empty = FF.write_frontier_file(names_frame(spark, []), f"{scratch}/empty.json")
    assert empty.collect()[0]["names"] == []


def test_post_json_shape(spark, scratch):
    rows = [
        ("c", "t", None, "p1", 3, "u", "", None, []),
        ("c", "t", "ann", "p2", None, "u", "[a](https://x.org)", ["https://x.org"], ["c", "c"]),
    ]
    posts = spark.createDataFrame(rows, "community string, title string, author string, id string, score bigint, "
                                  "url string, selftext string, inner_urls array<string>, author_recent_communities array<string>")
    out = SH.write_posts_jsonl(posts, f"{scratch}/posts", 7)
    assert out.endswith("round=007")
    docs = {d["id"]: d for d in (json.loads(r[0]) for r in spark.read.text(out).collect())}
    assert docs["p1"]["author"] is None and docs["p1"]["author_recent_communities"] == []
    assert "inner_urls" not in docs["p1"]
    assert docs["p2"]["inner_urls"] == ["https://x.org"] and docs["p2"]["score"] is None
    back = SH.ingest_post_shards(SH.read_post_shards(spark, f"{scratch}/posts"))
    assert sorted((tuple(r)[2:] for r in back.collect()), key=lambda r: r[3]) == sorted(rows, key=lambda r: r[3])


def test_author_cache_log_round_trip(spark, scratch):
    hist = spark.createDataFrame([("ann", ["b", "a", "b"]), ("bob", None), ("cy", [])], "author string, communities array<string>")
    AL.write_author_cache_log(hist, f"{scratch}/log", 2, format="json")
    log = AL.read_author_cache_log(spark, f"{scratch}/log", format="json")
    got = {r["author"]: r["communities"] for r in AL.load_author_cache(log).collect()}
    assert got == {"ann": ["b", "a", "b"], "bob": [], "cy": []}
    assert {r["round_no"] for r in log.collect()} == {2}


def test_author_cache_first_round_then_smallest_list_wins(spark):
    log = spark.createDataFrame(
        [("ann", 2, ["x"]), ("ann", 1, ["b", "c"]), ("ann", 1, ["b"]), ("bob", 3, []), ("bob", 3, [])],
        "author string, round_no int, communities array<string>",
    ).withColumn("logged_at", F.localtimestamp())
    got = {r["author"]: r["communities"] for r in AL.load_author_cache(log).collect()}
    assert got == {"ann": ["b"], "bob": []}


def test_shard_lines_numbered_across_file_splits(spark, scratch):
    """A file read as many splits is numbered in file order, from 1."""
    import os

    folder = f"{scratch}/shards/round=001"
    os.makedirs(folder)
    sizes = {"a": 3000, "b": 7, "c": 1}
    for name, n in sizes.items():
        with open(f"{folder}/{name}.jsonl", "w") as fh:
            fh.writelines(f'{{"id": "{name}{i}"}}\n' for i in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = SH.read_post_shards(spark, f"{scratch}/shards").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == sum(sizes.values())
    for r in rows:
        name = r["shard"].rsplit("/", 1)[1][0]
        assert r["line"] == f'{{"id": "{name}{r["line_no"]}"}}'
