"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks.  A block keeps, per dimension, its rows in the order of that
component.  A query reads these lists from the end that suits the sign of its own
component; the sum of what the lists offer at a depth bounds every row not yet seen.
Reading stops where that bound cannot reach the k-th best score so far.  Each block of
queries meets each block of vectors once, and only the k best rows of a meeting go on.

Vectors that are null or hold null or non-finite components take no part.  Shorter vectors
count as ending in zeros.  A query never finds rows of its own id, and one row is asked for a repeated query id.  Ties go to the smaller
id, then to any of the rows that repeat it.  Products must fit 53 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.runtime import settle

#: Vectors and queries in a block.
BLOCK, QUERY_BLOCK = 8192, 2048
#: Rows read from each list before the first bound is taken.
FIRST_DEPTH = 16


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the floor of ``scale`` times each component; unusable vectors are dropped."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    return whole.select(F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def _matrix(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for to, row in zip(out, rows):
        to[: len(row)] = row
    return out


def packed(vectors: DataFrame, size: int, ordered: bool) -> DataFrame:
    """Blocks of at most ``size`` vectors: ids in ascending order, values and, if ``ordered``, the list of each dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, size) for i in range(0, len(batch), size)):
                ids = part["vec_id"].to_numpy(zero_copy_only=False)
                by_id = np.argsort(ids, kind="stable")
                values = _matrix([np.asarray(x.values) for x in part["v"]])[by_id]
                lists = np.argsort(-values, axis=0, kind="stable").T.astype(np.uint16) if ordered else np.zeros(0)
                yield pa.record_batch({"ids": [ids[by_id].tobytes()], "v": [values.astype(np.float64).tobytes()], "lists": [lists.tobytes()]})

    return vectors.mapInArrow(pack, "ids binary, v binary, lists binary")


def search_block(queries: np.ndarray, own: np.ndarray, values: np.ndarray, ids: np.ndarray, lists: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query its ``k`` best rows and their scores; rows are in ascending order of ``ids``."""
    n, k = len(ids), min(k, len(ids))
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    depths = np.unique(np.append(np.geomspace(min(FIRST_DEPTH, n), n, 24).astype(int), n)) - 1
    offers = np.take_along_axis(values, lists.T.astype(np.int64), 0)  # each list's components, largest first
    bounds = up @ offers[depths].T + down @ offers[n - 1 - depths].T  # of all rows below each depth
    found = []
    for q, query in enumerate(queries):
        seen = np.zeros(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        read = 0
        for step, depth in enumerate(depths + 1):
            new = np.where(query[:, None] >= 0, lists[:, read:depth], lists[:, n - depth : n - read]).ravel()
            read = depth
            fresh = np.zeros(n, bool)
            fresh[new] = True
            fresh &= ~seen
            seen |= fresh
            if seen.sum() * 2 > n:  # most rows are due: score all the others with them
                fresh |= ~seen
                seen[:] = True
            new = np.flatnonzero(fresh)
            new = new[ids[new] != own[q]]
            rows, scores = np.append(rows, new), np.append(scores, values[new] @ query)
            if len(rows) > k:
                high = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[high], scores[high]
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            if seen.all() or (len(rows) == k and bounds[q, step] < scores[-1]):
                break
        found.append((rows, scores))
    return found


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product per query: query_id, rank, vec_id, score.

    Both frames come from :func:`quantized`.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                values, wanted = np.frombuffer(row["v"]).reshape(len(ids), -1), np.frombuffer(row["q_v"]).reshape(len(own), -1)
                size = max(values.shape[1], wanted.shape[1])
                lists = np.frombuffer(row["lists"], np.uint16).reshape(-1, len(ids))
                lists = np.concatenate([lists, np.tile(np.arange(len(ids), dtype=np.uint16), (size - len(lists), 1))])
                values, wanted = (np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (values, wanted))
                found = search_block(wanted, own, values, ids, lists, k)
                yield pa.record_batch({
                    "query_id": np.repeat(own, [len(x) for x, _ in found]),
                    "vec_id": ids[np.concatenate([x for x, _ in found])],
                    "score": np.concatenate([x for _, x in found]).astype(np.int64),
                })

    asked = settle(packed(queries.dropDuplicates(["vec_id"]), QUERY_BLOCK, False).select("ids", "v").withColumn("at", F.monotonically_increasing_id()))
    numbers = asked.select("at", F.row_number().over(Window.orderBy("at")).alias("block"))  # one number per QUERY_BLOCK queries
    asked = asked.join(numbers, "at")
    blocks = packed(vectors, BLOCK, True).withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(max(1, asked.count())))))
    meetings = blocks.join(asked.select("block", F.col("ids").alias("q_ids"), F.col("v").alias("q_v")), "block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = meetings.select("ids", "v", "lists", "q_ids", "q_v").mapInArrow(meet, "query_id bigint, vec_id bigint, score bigint")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
