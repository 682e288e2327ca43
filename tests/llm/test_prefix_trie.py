"""The trie of conversations against one made of plain lists.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from threadline.llm import prefix_trie


def plain_trie(rows, ids):
    turns = {c: [] for c in ids} | {r[0]: [] for r in rows if r[0] is not None}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[c].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node, held in members.items():
        below = [node]
        for x in below:
            below += children[x]
        ends = ",".join(map(str, sorted(c for c in held if len(turns[c]) == len(node))))
        yield (
            len(node), min(held), min(members[node[:-1]]) if node else None, len(held), len(children[node]),
            sum(not children[x] for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
            hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("shard_turns", [30_000, 40, 1])
def test_trie_matches_plain_lists(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    pick = random.Random(2)
    rows = [(c, turn if pick.random() < 0.9 else None, pick.choice(["user", None]), pick.choice(["hi", "hello", "日本", None])) for c in range(-3, 150) for turn in range(pick.randint(0, 5))]
    rows += [(None, 1, "user", "hi"), (500, 1, "user", "x" * 20_000), *[(501 + i % 2, i // 2, "user", "long") for i in range(600)], *[(600 + i, 0, "user", "hot") for i in range(90)]]
    ids = range(200)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "'x' as node", "1 as content")
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    found = trie.nodes.join(prefix_trie.end_digests(trie), "node")
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    assert sorted(map(tuple, found.select(*columns).collect()), key=str) == sorted(plain_trie(rows, ids), key=str)


def test_no_conversations_have_no_nodes(spark):
    trie = prefix_trie.build_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert trie.nodes.collect() == [] and trie.ends.collect() == [] and prefix_trie.end_digests(trie).collect() == []
