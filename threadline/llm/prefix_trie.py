"""The trie of conversations that begin alike, found with vertical bitmaps.

A node of the trie is a distinct sequence of first turns.  Conversations are dealt into shards
by ranges of their ids.  A shard indexes each (position, turn) to a bitmap of the
conversations that hold it there.  From the root, which all of them share, the search goes
depth first: the bitmap of a node and that of a turn at the next position give the bitmap of a
child, whose number of bits is the shard's count of members.  Nodes of different shards that
stand for the same turns are then added up, and each shard adds up its own part of what lies
below a node, so no node's members ever meet in one task.

A conversation's turns are ordered by ``turn`` (null first), then by role and text.  A null role or
text counts as empty.  Rows without a conv_id are left out.  Turns of one conversation that
repeat stay separate.  No conversations give no nodes.  A task holds about 100 bytes for each
turn of a shard, and a shard holds whole conversations.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.runtime import settle

#: Turns in a shard, unless a single conversation has more.
SHARD_TURNS = 30_000
_LOCAL = "shard string, at bigint, last bigint, up bigint, node binary, depth bigint, chars bigint, n bigint, first_id bigint, ends array<bigint>"


class Trie(NamedTuple):
    """``nodes`` has one row per node: ``node`` (a digest of its turns), ``depth``, ``conv_id`` (the
    smallest member, whose first ``depth`` turns it stands for), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children below it, or itself) and
    ``saved_chars``: characters that need not be stored or read again below it, and in its own
    last turn, as conversations share them.

    ``ends`` has the conversations that end at a node, as lists ``conv_ids`` in ascending
    order.  Lists of one node do not overlap; ordered by their first ids they make up the whole.
    """

    nodes: DataFrame
    ends: DataFrame


def _search(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The nodes of a shard in depth-first order: last node below, parent, digest, depth, characters, members, first id and ended ids."""
    postings = defaultdict(int)
    for i, (_, turns) in enumerate(conversations):
        for position, (turn, _) in enumerate(turns):
            postings[position, turn] |= 1 << i
    ended = defaultdict(int)
    for i, (_, turns) in enumerate(conversations):
        ended[len(turns)] |= 1 << i
    nodes, todo = [], [(-1, b"", 0, 0, (1 << len(conversations)) - 1)]
    while todo:
        up, node, depth, chars, members = todo.pop()
        at, ending = len(nodes), members & ended[depth]
        first = conversations[(members & -members).bit_length() - 1][0]
        nodes.append([at, up, node, depth, chars, members.bit_count(), first, [conversations[i][0] for i in _bits(ending)]])
        going = members ^ ending
        while going:
            turn, size = conversations[(going & -going).bit_length() - 1][1][depth]
            child = going & postings[depth, turn]
            todo.append((at, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1, size, child))
            going ^= child
    for at in range(len(nodes) - 1, 0, -1):
        up = nodes[at][1]
        nodes[up][0] = max(nodes[up][0], nodes[at][0])
    return nodes


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _search_shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Search shards of about ``most`` turns one after another in rows that are sorted by conversation."""
    shard, held = [], 0

    def found() -> pa.RecordBatch:
        nodes = _search(shard)
        last, up, node, depth, chars, n, first, ends = zip(*nodes)
        name = f"{shard[0][0]}"
        return pa.record_batch({
            "shard": [name] * len(nodes), "at": range(len(nodes)), "last": last, "up": up, "node": pa.array(node, pa.binary()),
            "depth": depth, "chars": chars, "n": n, "first_id": first, "ends": pa.array(ends, pa.list_(pa.int64())),
        })

    for batch in batches:
        for conv_id, turn, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "content", "chars"))):
            if not shard or shard[-1][0] != conv_id:
                if held >= most:
                    yield found()
                    shard, held = [], 0
                shard.append((conv_id, []))
                held += 1
            if turn is not None:
                shard[-1][1].append((turn, chars))
                held += 1
    if shard:
        yield found()


def _add_below(shard: pa.Table) -> pa.Table:
    """For each node of a shard, what the shard's own nodes add to it: nodes that hold its smallest member."""
    shard = shard.sort_by("at")
    column = lambda name: shard[name].to_numpy()
    own = column("first_id") == column("conv_id")
    leaf = own & (column("n_ended") == column("n_convs"))
    saved = np.where(own, (column("n_convs") - 1) * column("chars"), 0)
    below = lambda values: (total := np.append(0, np.cumsum(values, dtype=np.int64)))[column("last") + 1] - total[:-1]
    up = column("up")
    top = up < 0
    children = np.bincount(up[~top & own], minlength=len(up))
    parents = pa.array(column("conv_id")[up], mask=top)
    kept = shard.select(["node", "depth", "conv_id", "n_convs"])
    for name, values in {"parent_conv_id": parents, "n_children": children, "n_leaves": below(leaf), "saved_chars": below(saved)}.items():
        kept = kept.append_column(name, pa.array(values, pa.int64()))
    return kept


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names conversations that count even if they have no turns.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    content = F.unhex(F.md5(F.concat(F.length(text("role")).cast("string"), F.lit(" "), text("role"), text("text"))))
    order = [F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), text("role").alias("role"), F.substring(text("text"), 1, 100).alias("head"), content.alias("content")]
    rows = turns.select(F.col("conv_id").cast("bigint"), *order, F.length(text("text")).cast("bigint").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    rows = rows.filter("conv_id is not null")
    dealt = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "numbered", "turn", "role", "head", "content")
    most = SHARD_TURNS
    local = settle(dealt.select("conv_id", "content", "chars").mapInArrow(lambda batches: _search_shards(batches, most), _LOCAL))
    merged = local.groupBy("node").agg(F.sum("n").alias("n_convs"), F.min("first_id").alias("conv_id"), F.sum(F.size("ends")).alias("n_ended"))
    known = local.select("shard", "at", "last", "up", "node", "depth", "chars", "first_id").join(merged, "node")
    kinds = "node binary, depth bigint, conv_id bigint, n_convs bigint, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_chars bigint"
    parts = known.groupBy("shard").applyInArrow(_add_below, kinds)
    sums = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")]
    nodes = parts.groupBy("node", "depth", "conv_id", "parent_conv_id", "n_convs").agg(*sums)
    return Trie(nodes, local.filter(F.size("ends") > 0).select("node", F.col("ends").alias("conv_ids")))


def end_digests(trie: Trie) -> DataFrame:
    """``node`` and ``ends_sha256`` of the decimal ids that end there, ascending, joined by commas.

    A digest reads its ids in order, so each node's lists stream through one task, which holds one list at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for i in range(len(batch)):
                listed = ",".join(map(str, batch["conv_ids"][i].as_py())).encode()
                if batch["node"][i].as_py() == node:
                    digest.update(b"," + listed)
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = batch["node"][i].as_py(), hashlib.sha256(listed)
            if done:
                yield pa.record_batch(dict(zip(("node", "ends_sha256"), map(list, zip(*done)))))
        if node is not None:
            yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})

    ordered = trie.ends.withColumn("first", F.get("conv_ids", F.lit(0))).repartition("node").sortWithinPartitions("node", "first")
    digests = ordered.select("node", "conv_ids").mapInArrow(run, "node binary, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.select("node").join(digests, "node", "left").select("node", F.coalesce("ends_sha256", none).alias("ends_sha256"))
