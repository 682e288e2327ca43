"""Places in a shuffled order are a permutation, and shards differ by a row at most."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadline.llm import sharding


@pytest.mark.parametrize("count", [1, 2, 3, 5, 10, 97, 1000, 12_345])
def test_every_place_is_taken_once(spark, count):
    walks = sharding._walks(spark, count, seed=7)
    places = [r[0] for r in spark.range(count).select(sharding.place_of(F.col("id"), count, 7, walks)).collect()]
    assert sorted(places) == list(range(count))
    assert count < 90 or sum(a + 1 == b for a, b in zip(places, places[1:])) < count / 20


def test_shards_hold_every_row_in_gapless_slots(spark):
    rows = [(i, f"text {i}") for i in range(200)] + [(None, None), (None, "x"), (7, "")] + [(5, "again")] * 50
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as shard", "1 as place", "2 as row", "3 as content")
    found = sharding.deal(docs, ["doc_id"], 16, seed=3).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.deal(docs.repartition(5), ["doc_id"], 16, seed=3).collect()
    key = lambda x: sorted((r["shard"], r["slot"], str(r["doc_id"]), str(r["text"])) for r in x)
    assert key(found) == key(again)
    assert key(found) != key(sharding.deal(docs, ["doc_id"], 16, seed=4).collect())


def test_no_rows_have_no_places(spark):
    assert sharding.deal(spark.createDataFrame([], "doc_id bigint"), ["doc_id"], 16).collect() == []
