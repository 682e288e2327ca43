"""Group near-duplicate documents with Order MinHash.

A document is a sequence of shingles, each ``SHINGLE`` words; repeats are told apart by
their number.  Two documents are linked if the shingles that an alignment matches, in the
order of both texts, make up at least ``SIMILARITY`` of all their shingles.  Groups are the
connected components of the links.

For each of ``TABLES`` hash functions a document's sketch is its ``PICKS`` smallest shingles,
kept in the order of the text.  Documents at the threshold agree in a table with a
probability of about a half.  Documents that agree somewhere meet in that table's bucket,
and every two members of a bucket end up in one group or are compared:

1. Each member is compared with a few others, first the one that meets most documents in all
   tables, which in a family of edited copies is the original.  This joins most families.
   Only pairs that agree in at least two tables are aligned here.
2. Buckets that still hold several groups are dealt into blocks of about ``BLOCK`` members.
   Within a block all members of different groups are compared.
3. If a bucket of several blocks still holds several groups, the members outside its largest
   group are compared with those of all other blocks.

The first two steps grow with the number of documents.  Only the third grows with the square
of a bucket, and only with as many members as resemble nothing in its largest group.

Texts with the same words are one document from the start.  Null texts and texts without a
word are each a group of their own.  Texts of fewer words than a shingle are one shingle.
Repeated ids give repeated rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.components import components
from threadline.llm.words import Words, hash_words, mix, sequences
from threadline.runtime import broadcast_if_small, rows_per_batch, settle

SHINGLE, SIMILARITY = 5, 0.8
TABLES, PICKS, LEADERS = 12, 3, 6
#: Members of a bucket whose texts one task holds together.
BLOCK = 512
#: Ids of compared documents that may be sent to every task, 8 bytes each, so that other texts stay where they are.
SENT_IDS = 1_000_000
_NONE = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all rows in order, repeats in a row numbered, and the bounds of each row."""
    counts = np.diff(words.bounds)
    size = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(size)])
    rows = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(rows)) - bounds[rows] + words.bounds[rows]
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE, np.uint64)])
    found = sequences(padded, SHINGLE)[at]
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE)):  # no words of the next row
        own = words.hashes[words.bounds[row] : words.bounds[row + 1]]
        found[bounds[row]] = sequences(np.pad(own, (0, SHINGLE - len(own))), SHINGLE)[0]
    key = found ^ mix(rows.astype(np.uint64), 7)
    order = np.argsort(key, kind="stable")
    same = np.concatenate([[False], key[order][1:] == key[order][:-1]]) if len(order) else np.zeros(0, bool)
    place = np.arange(len(order))
    nth = np.zeros(len(order), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return np.where(nth > 0, mix(found + nth * _STEP, 11), found), bounds


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per document with shingles, one column per table."""
    size = np.diff(bounds)
    full = np.flatnonzero(size)
    starts, size = bounds[:-1][full], size[full]
    out = np.zeros((len(full), TABLES), np.uint64)
    if not len(full):
        return out
    for table in range(TABLES):
        rank = mix(values, 1000 + table)
        picks = np.full((len(full), PICKS), len(values))
        for pick in range(PICKS):
            least = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero(rank == np.repeat(least, size))
            at = at[rank[at] != _NONE]
            picks[np.searchsorted(starts, at, "right") - 1, pick] = at
            rank[at] = _NONE
        picks.sort(axis=1)
        chosen = np.append(values, np.uint64(0))[picks]
        code = np.full(len(full), table, np.uint64)
        for pick in range(PICKS):
            code = mix(code * _STEP + chosen[:, pick])
        out[:, table] = code
    return out


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shingles of both sequences that the best alignment matches.

    Only places within the band that the threshold allows are matched; beyond it more
    shingles would be unmatched than the threshold admits.
    """
    band = (1 - SIMILARITY) / (1 + SIMILARITY) * (len(a) + len(b))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band + 1
    order = np.argsort(i[near])
    places = j[near][order]
    if len(places) < SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b)) - 1e-9:
        return 0.0
    if np.all(np.diff(places) > 0):
        n = len(places)
    else:
        ends: list[int] = []  # of the longest rising runs of each length
        for x in places.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        n = len(ends)
    return n / (len(a) + len(b) - n)


def _sketched(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                words = hash_words(part["text"])
                values, bounds = shingles(words)
                full = np.flatnonzero(np.diff(bounds))
                place = (np.arange(len(words.hashes)) - words.bounds[words.rows()]).astype(np.uint64)
                same = [np.add.reduceat(mix(words.hashes + place * _STEP, seed), words.bounds[:-1][full]).view(np.int64) if len(full) else np.zeros(0, np.int64) for seed in (21, 22)]
                flat = sketches(values, bounds).view(np.int64).ravel()
                yield pa.record_batch({
                    "doc_id": part["doc_id"].take(pa.array(full)),
                    "size": np.diff(bounds)[full],
                    "same": same[0],
                    "same2": same[1],
                    "sketch": pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * TABLES, pa.int32()), flat),
                })

    return docs.mapInArrow(run, "doc_id bigint, size bigint, same bigint, same2 bigint, sketch array<bigint>")


def _members(texts: DataFrame) -> DataFrame:
    """``bucket``, its number of members ``n`` and each ``doc_id`` in it, for buckets that several of ``texts`` share."""
    members = texts.select("doc_id", F.explode("sketch").alias("bucket"))
    crowded = settle(members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"))
    return settle(members.join(crowded, "bucket"))


def _candidates(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``texts`` (doc_id, size, sketch) that may be similar, a few for each of ``members``."""
    central = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    # the best connected member, then members at random
    first = lambda i: F.max(F.struct(F.col("met") if i == 0 else F.xxhash64("doc_id", F.lit(i)), F.col("doc_id")))["doc_id"]
    leaders = members.join(central, "doc_id").groupBy("bucket").agg(F.array_distinct(F.array(*[first(i) for i in range(LEADERS)])).alias("leaders"))
    pairs = members.join(leaders, "bucket").select("doc_id", F.explode("leaders").alias("leader"))
    pairs = pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).filter("a < b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    agree = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    near = F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b")
    return pairs.filter(near & (agree >= 2)).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                (a, x), (b, y) = (shingles(hash_words(part[c])) for c in ("text_a", "text_b"))
                keep += [aligned(a[x[i] : x[i + 1]], b[y[i] : y[i + 1]]) >= SIMILARITY for i in range(len(part))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(docs.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.mapInArrow(run, "a bigint, b bigint")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``doc_id`` of ``wanted``."""
    ids = broadcast_if_small(settle(wanted.select("doc_id").distinct()), SENT_IDS)
    return docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def similar_roots(texts: pa.Array, roots: np.ndarray, sides: np.ndarray) -> list[tuple[int, int]]:
    """Links between ``roots`` that join all groups with similar texts on different ``sides``."""
    values, bounds = shingles(hash_words(texts))
    size, starts = np.diff(bounds), bounds[:-1]
    distinct, number = np.unique(values, return_inverse=True)
    held, group, links = np.zeros(len(distinct), np.int64), roots.copy(), []
    for i in range(len(roots) - 1):
        other = (group != group[i]) & (sides != sides[i])
        other[: i + 1] = False
        if not other.any():
            continue
        own = number[starts[i] : bounds[i + 1]]
        held[own] = 1
        total = np.append(0, np.cumsum(held[number[starts[i + 1] :]]))
        held[own] = 0
        common = np.diff(total[bounds[i + 1 :] - bounds[i + 1]])
        enough = (common > 0) & (common >= SIMILARITY / (1 + SIMILARITY) * (size[i] + size[i + 1 :]) - 1e-9)
        for j in i + 1 + np.flatnonzero(other[i + 1 :] & enough):
            if group[i] != group[j] and aligned(values[starts[i] : bounds[i + 1]], values[starts[j] : bounds[j + 1]]) >= SIMILARITY:
                links.append((int(roots[i]), int(roots[j])))
                group[group == group[j]] = group[i]
    return links


def _joined(met: DataFrame, docs: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` after comparing all rows of ``met`` (doc_id, root, bucket, one, two, side) that share bucket, ``one`` and ``two``."""

    def run(table: pa.Table) -> pa.Table:
        links = similar_roots(table["text"], table["root"].to_numpy(), table["side"].to_numpy())
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    met = settle(met)
    links = met.join(_texts_of(docs, met), "doc_id").groupBy("bucket", "one", "two").applyInArrow(run, "a bigint, b bigint")
    new = components(links).select(F.col("node").alias("root"), F.col("root").alias("_root"))
    known = roots.join(new, "root", "left").select("node", F.coalesce("_root", "root").alias("root"))
    alone = new.join(roots.select(F.col("node").alias("root")), "root", "left_anti").select(F.col("root").alias("node"), F.col("_root").alias("root"))
    return settle(known.union(alone))


def _open(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` with their ``root``, of buckets that hold several groups; ``main`` is the root of the largest, ``strays`` the number outside it."""
    members = settle(members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")))
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("held"))
    largest = groups.groupBy("bucket").agg(F.max(F.struct("held", "root")).alias("most"), F.sum("held").alias("all"))
    several = largest.select("bucket", F.col("most.root").alias("main"), (F.col("all") - F.col("most.held")).alias("strays")).filter("strays > 0")
    return members.join(several, "bucket")


def _compare_rest(members: DataFrame, docs: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` after comparing all ``members`` of a bucket that are still in different groups."""
    blocks = lambda n: F.ceil(n / BLOCK)
    dealt = lambda n: F.pmod(F.xxhash64("doc_id", "bucket"), n)
    block = dealt(blocks(F.col("n")))
    roots = _joined(_open(members, roots).select("doc_id", "root", "bucket", block.alias("one"), block.alias("two"), F.col("doc_id").alias("side")), docs, roots)

    rest = _open(members.filter(F.col("n") > BLOCK), roots)
    stray, first = F.col("root") != F.col("main"), blocks(F.col("strays"))  # blocks of strays come first
    rest = rest.withColumn("first", first).withColumn("blocks", first + blocks(F.col("n") - F.col("strays")))
    rest = rest.withColumn("block", F.when(stray, dealt(F.col("first"))).otherwise(F.col("first") + dealt(F.col("blocks") - F.col("first"))))
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(stray, F.col("blocks")).otherwise(F.col("first")) - 1)))
    side = F.when(F.col("block") == F.col("other"), F.col("doc_id")).otherwise(F.col("block"))
    rest = settle(rest.select("doc_id", "root", "bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), side.alias("side")))
    return roots if rest.isEmpty() else _joined(rest, docs, roots)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest id of its group, for every row of ``docs`` (doc_id, text)."""
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    with rows_per_batch(docs.sparkSession, 2 * BLOCK):
        return _groups(docs)


def _groups(docs: DataFrame) -> DataFrame:
    sketched = settle(_sketched(docs))
    copies = settle(sketched.groupBy("same", "same2").agg(F.min("doc_id").alias("first")))
    texts = settle(sketched.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", "size", "sketch").dropDuplicates(["doc_id"]))
    members = _members(texts)
    pairs = settle(_candidates(texts, members))
    roots = components(_verified(pairs, _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))))
    roots = _compare_rest(members, docs, roots)
    copies = copies.join(roots.withColumnRenamed("node", "first"), "first", "left").select("same", "same2", F.coalesce("root", "first").alias("group_id"))
    grouped = sketched.join(copies, ["same", "same2"]).select("doc_id", "group_id")
    wordless = docs.select("doc_id").join(sketched.select("doc_id"), "doc_id", "left_anti")
    return grouped.union(wordless.select("doc_id", "doc_id"))
