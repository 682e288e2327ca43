"""Merging crawl rounds into the post corpus."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from threadline.operators.corpus import compact, merge_round, read_corpus

SCHEMA = "community string, id string, title string, author string, url string, selftext string, score bigint"


def round_rows(spark, rows):
    return spark.createDataFrame(
        [(c, i, f"title {s}", "ann", "u", "", s) for c, i, s in rows], SCHEMA
    )


def corpus_rows(spark, path):
    return sorted(
        (r["community"], r["id"], r["score"], r["last_round"], r["title"])
        for r in read_corpus(spark, path).collect()
    )


def test_merge_keeps_best_copy_and_latest_round(spark, scratch):
    first = round_rows(spark, [("c", "p1", 5), ("c", "p2", None), ("d", "p1", 3), ("c", None, 9)])
    second = round_rows(spark, [("c", "p1", 7), ("c", "p2", 1), ("e", "p9", None)] + [("f", "hot", 4)] * 50)
    path = f"{scratch}/corpus"
    merge_round(path, first, 1)
    merge_round(path, second, 2)
    expected = [
        ("c", "p1", 7, 2, "title 7"),
        ("c", "p2", 1, 2, "title 1"),
        ("d", "p1", 3, 1, "title 3"),
        ("e", "p9", None, 2, "title None"),
        ("f", "hot", 4, 2, "title 4"),
    ]
    assert corpus_rows(spark, path) == expected
    merge_round(path, second, 2)
    assert corpus_rows(spark, path) == expected


def test_merge_order_does_not_matter(spark, scratch):
    first = round_rows(spark, [("c", "p1", 5), ("c", "p2", 2)])
    second = round_rows(spark, [("c", "p1", 3), ("c", "p2", 8), ("c", "p3", 1)])
    forward, backward = f"{scratch}/forward", f"{scratch}/backward"
    merge_round(forward, first, 1)
    merge_round(forward, second, 2)
    merge_round(backward, second, 2)
    merge_round(backward, first, 1)
    got = [r[:4] for r in corpus_rows(spark, forward)]
    assert got == [r[:4] for r in corpus_rows(spark, backward)]
    assert got == [("c", "p1", 5, 2), ("c", "p2", 8, 2), ("c", "p3", 1, 2)]


def files_in(path):
    return {p.name: p.read_bytes() for p in Path(path).glob("*.parquet")}


def test_merging_leaves_stored_files_untouched(spark, scratch):
    path = f"{scratch}/corpus"
    keys = [f"p{i}" for i in range(20)]
    merge_round(path, round_rows(spark, [("c", k, 1) for k in keys]), 1)
    before = files_in(path)
    merge_round(path, round_rows(spark, [("c", k, 2) for k in keys]), 2)
    assert before.items() < files_in(path).items()
    assert corpus_rows(spark, path) == sorted(("c", k, 2, 2, "title 2") for k in keys)


def test_a_failed_merge_loses_nothing(spark, scratch):
    path = f"{scratch}/corpus"
    merge_round(path, round_rows(spark, [("c", "p1", 5)]), 1)
    broken = round_rows(spark, [("c", "p1", 9), ("c", "p2", 1)]).withColumn("title", F.raise_error(F.lit("no title")).cast("string"))
    with pytest.raises(Exception, match="no title"):
        merge_round(path, broken, 2)
    assert corpus_rows(spark, path) == [("c", "p1", 5, 1, "title 5")]


def test_compacting_keeps_the_corpus_and_drops_old_copies(spark, scratch):
    path, small = f"{scratch}/corpus", f"{scratch}/compacted"
    for n in (1, 2, 3):
        merge_round(path, round_rows(spark, [("c", "p1", n), ("c", f"q{n}", n)]), n)
    compact(spark, path, small)
    assert corpus_rows(spark, small) == corpus_rows(spark, path)
    assert spark.read.parquet(small).count() == 4
