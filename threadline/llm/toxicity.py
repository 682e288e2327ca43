"""Score texts for toxicity with a logistic regression trained by FTRL-proximal.

Features are the distinct words, word pairs and pairs with one word between them, hashed
into ``2 ** BITS`` places.  Each place has a learning rate of its own, and the L1 penalty
leaves most weights at zero, so that the model sent to the tasks is small.

The model is fitted on at most ``SAMPLE`` labelled texts, taken by the hash of their id;
every text is scored whole.  A null or empty text has no features and gets the score of
the intercept.  Rows without a label, and labels without a text, teach nothing; without
any labelled text all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.words import Words, hash_words, mix

BITS = 20
SAMPLE = 16_000
PASSES = 5
#: Learning rate, its damping, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.0
_BIAS = 1 << BITS


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Place and row of every word, pair and skip-pair; repeats are kept."""
    rows, h = words.rows(), words.hashes
    places, owners = [mix(h, 1)], [rows]
    for gap in (1, 2):
        same = rows[:-gap] == rows[gap:]
        places.append(mix(h[:-gap] * np.uint64(0x9E3779B97F4A7C15) + h[gap:], 1 + gap)[same])
        owners.append(rows[:-gap][same])
    return (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def fit(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """Places with a weight, and the weights, from (distinct places, label) pairs; the last is the intercept."""
    z, n = np.zeros(_BIAS + 1), np.zeros(_BIAS + 1)
    l1 = np.full(_BIAS + 1, L1)
    l1[_BIAS] = 0

    def weights(i):
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1[i], 0) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(passes):
        for places, label in examples:
            i = np.append(places, _BIAS)
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += error - (np.sqrt(n[i] + error**2) - np.sqrt(n[i])) / ALPHA * w
            n[i] += error**2
    w = weights(np.arange(_BIAS + 1))
    kept = np.append(np.flatnonzero(w[:_BIAS]), _BIAS)
    return kept, w[kept]


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit on ``docs`` (doc_id, text) by ``labels`` (doc_id, label 0 or 1)."""
    known = labels.filter("doc_id is not null and label is not null")
    sample = known.select("doc_id", "label", F.xxhash64("doc_id").alias("at")).orderBy("at", "doc_id", "label").limit(SAMPLE)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                places, rows = features(hash_words(part["text"]))
                code = np.unique(rows << BITS | places)
                each = np.split((code & _BIAS - 1).astype(np.int32), np.searchsorted(code, np.arange(1, len(part)) << BITS))
                found += zip(part["at"].to_pylist(), each, part["label"].to_pylist())
        found.sort(key=lambda x: (x[0], x[2], len(x[1])))
        if found:
            places, weights = fit([x[1:] for x in found])
            yield pa.record_batch({"place": places, "weight": weights})

    texts = docs.select("doc_id", F.col("text").cast("string")).filter("text is not null").join(F.broadcast(sample), "doc_id")  # at most SAMPLE rows
    model = texts.select("text", "at", "label").repartition(1).mapInArrow(learn, "place bigint, weight double").toPandas()
    return (model["place"].to_numpy(), model["weight"].to_numpy()) if len(model) else None


class Scorer:
    """Scores each text of a column with the weights from :func:`train`."""

    def __init__(self, model: tuple[np.ndarray, np.ndarray] | None):
        self.weight = np.zeros(_BIAS + 1)
        self.weight[_BIAS] = -np.inf
        if model is not None:
            self.weight[model[0]] = model[1]

    def __call__(self, column: pa.Array) -> np.ndarray:
        total = np.full(len(column), self.weight[_BIAS])
        for at in range(0, len(column), 256):
            places, rows = features(hash_words(column.slice(at, 256)))
            telling = self.weight[places] != 0
            code = np.unique(rows[telling] << BITS | places[telling])
            part = total[at : at + 256]
            part += np.bincount(code >> BITS, self.weight[code & _BIAS - 1], len(part))
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-total))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scorer(batch["text"])})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id bigint, score double")


def keep_harmless(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below one half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch["text"]) < 0.5))

    return docs.mapInArrow(run, docs.schema)
