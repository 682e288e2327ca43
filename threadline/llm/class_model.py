"""Score texts with a Brown class-based bigram model.

Words are lower-cased (ASCII) runs without white space; an end token closes each text and
is the context of the next one's first word.  The model gives a word the probability of its
class after the class before it, times that of the word within its class.

The most frequent words, at most ``VOCABULARY``, are put into ``CLASSES`` classes by exchange
clustering: each word in turn moves to the class that gives the training text the highest
probability.  Every other word seen ``LEAST_COUNT`` times then joins the class that fits its
neighbours best, each word by itself, so that the classed vocabulary grows with the corpus.
All bigrams are counted over all training texts.

The words left form one class, in which absolute discounting keeps a share for words never
seen; each of them gets a small part of it, and less than any word that was seen.

Words are told apart by 64-bit hashes.  Counts and classes of up to ``SENT`` frequent words go
to every task.  Words beyond these have no class of their own; they are looked up by a join.

Null and empty texts consist of the end token.  Repeated rows are scored, and learnt, each.
Without training texts all scores are those of an even choice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.words import NOT_SPACE, hash_words, text_parts
from threadline.runtime import settle

VOCABULARY, CLASSES, SWEEPS = 2000, 50, 5
LEAST_COUNT = 5
SENT = 400_000
#: Rows handled together in a task.
PART = 2048


def _level(n: F.Column) -> F.Column:
    """Counts in steps of about 4 %, so that a histogram of them stays small."""
    return F.floor(F.log2(n.cast("double")) * 16)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, summed in each task before anything moves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            word, n = np.unique(hash_words(batch["text"], NOT_SPACE).hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"word": word, "n": n})

    return texts.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _numbers(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``known``, or its length."""
    at = np.searchsorted(known, words)
    return np.where(np.append(known, 0)[at] == words, at, len(known)) if len(known) else np.zeros(len(words), np.int64)


def _with_ends(bounds: np.ndarray, values: np.ndarray, end: int) -> np.ndarray:
    """``values`` with the end token after each row, and before the first."""
    return np.insert(values, np.append(0, bounds[1:]), end)


def word_classes(texts: DataFrame, known: np.ndarray, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Class of each of the ``known`` words, of other words (last but one) and of ends (last), and the bigrams of classes.

    The bigrams of words are counted over all texts.  There are at most
    ``(VOCABULARY + 2) ** 2`` different ones, which one task clusters.
    """
    size = len(known) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            words = hash_words(batch["text"], NOT_SPACE)
            at = _with_ends(words.bounds, _numbers(words.hashes.view(np.int64), known), size - 1)
            pair, n = np.unique(at[:-1] * size + at[1:], return_counts=True)
            yield pa.record_batch({"pair": pair, "n": n})

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros(size * size)
        for batch in batches:
            bigrams[batch["pair"].to_numpy()] = batch["n"].to_numpy()
        bigrams = bigrams.reshape(size, size)
        member = exchange(bigrams, classes)
        yield pa.record_batch({"member": [member], "between": [_between(bigrams, member).ravel()]})

    pairs = texts.select("text").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    found = pairs.repartition(1).mapInArrow(cluster, "member array<bigint>, between array<double>").first()
    if found is None:  # no texts
        return np.array([0, 1]), np.zeros((2, 2))
    member = np.array(found["member"], np.int64)
    return member, np.array(found["between"]).reshape(member[-1] + 1, -1)


def _kinds(texts: pa.Array, words: np.ndarray, classes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``words`` and class of each token, ends included; ``size`` counts the classes."""
    found = hash_words(texts, NOT_SPACE)
    at = _numbers(found.hashes.view(np.int64), words)
    return _with_ends(found.bounds, at, len(words)), _with_ends(found.bounds, np.append(classes, size - 2)[at], size - 1)


def fitting_classes(texts: DataFrame, words: np.ndarray, classes: np.ndarray, wanted: np.ndarray, between: np.ndarray) -> np.ndarray:
    """``classes`` of ``words``, where each of the ``wanted`` ones gets the class that makes its neighbours likeliest."""
    size = len(between)
    steps = np.log2((between + 1) / (between.sum(1, keepdims=True) + size))
    fit = steps[:, None, :-2] + steps.T[None, :, :-2] - np.log2(np.maximum(between.sum(0)[:-2], 1))  # class before, class after, own class
    fit = np.round(fit.reshape(size * size, -1) * 2**16)  # whole numbers, so that sums do not depend on their order

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            at, kinds = _kinds(batch["text"], words, classes, size)
            inner = np.flatnonzero(np.append(wanted, False)[at[1:-1]]) + 1
            code, n = np.unique((at[inner] * size + kinds[inner - 1]) * size + kinds[inner + 1], return_counts=True)
            yield pa.record_batch({"word": (code // size**2).astype(np.int32), "around": (code % size**2).astype(np.int32), "n": n.astype(np.int32)})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = np.zeros(0, np.int32), np.zeros((0, fit.shape[1]))  # a word may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            word = batch["word"].to_numpy()
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sums = np.add.reduceat(fit[batch["around"].to_numpy()] * batch["n"].to_numpy()[:, None], starts)
            word = word[starts]
            if len(last) and last[0] == word[0]:
                sums[0] += held[0]
            else:
                word, sums = np.append(last, word), np.concatenate([held, sums])
            last, held = word[-1:], sums[-1:]
            yield pa.record_batch({"word": word[:-1], "class": sums[:-1].argmax(1).astype(np.int32)})
        yield pa.record_batch({"word": last, "class": held.argmax(1).astype(np.int32)})

    around = texts.select("text").mapInArrow(neighbours, "word int, around int, n int")
    found = around.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word int, class int").toPandas()  # at most SENT rows
    out = classes.copy()
    out[found["word"].to_numpy()] = found["class"].to_numpy()
    return out


def class_bigrams(texts: DataFrame, words: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` classes follows each other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            _, kinds = _kinds(batch["text"], words, classes, size)
            pair, n = np.unique(kinds[:-1] * size + kinds[1:], return_counts=True)
            yield pa.record_batch({"pair": pair, "n": n})

    found = texts.select("text").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy()
    return out.reshape(size, size)


def _between(bigrams: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Bigrams of classes from those of words."""
    belongs = np.equal.outer(member, np.arange(member[-1] + 1)).astype(float)
    return belongs.T @ bigrams @ belongs


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word; the last two places, other words and ends, keep classes of their own."""
    words = len(bigrams) - 2
    classes = min(classes, words)
    total = bigrams.sum(0)
    member = np.append(np.argsort(np.argsort(-total[:words], kind="stable")) % max(classes, 1), [classes, classes + 1])
    between = _between(bigrams, member)
    size = np.bincount(member, total, classes + 2)
    own = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for word in np.argsort(-total[:words], kind="stable"):
            old, itself = member[word], bigrams[word, word]
            after = np.bincount(member, bigrams[word], classes + 2)
            before = np.bincount(member, bigrams[:, word], classes + 2)
            after[old] -= itself
            before[old] -= itself
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            size[old] -= total[word]
            rows, columns = between[:classes], between[:, :classes].T
            gain = (_information(rows + after) - _information(rows) + _information(columns + before) - _information(columns)).sum(1)
            corner = between[own, own]  # counted twice above, with half of what it gets
            gain += _information(corner + after[own] + before[own] + itself) + _information(corner) - _information(corner + after[own]) - _information(corner + before[own])
            gain -= 2 * (_information(size[:classes] + total[word]) - _information(size[:classes]))
            new = int(gain.argmax())
            member[word] = new
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            size[new] += total[word]
            moved += new != old
        if not moved:
            break
    return member


class Model(NamedTuple):
    """What tasks need: ``words`` sorted by hash with count, class and log probability within it."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    emission: np.ndarray
    transition: np.ndarray
    end_count: int
    tokens: int
    distinct: int
    rare: float
    discount: float
    unseen: float

    def base(self, n):
        """Log probability of a word seen ``n`` times under add-one counts."""
        return np.log10((n + 1) / (self.tokens + self.distinct + 1))


def train(texts: DataFrame, classes: int = CLASSES) -> tuple[Model, DataFrame]:
    """Fit the model to ``texts``; returns it with the stored counts of the words it leaves out."""
    counts = settle(word_counts(texts).withColumn("level", _level(F.col("n"))))
    levels = counts.groupBy("level").agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).orderBy(F.desc("level")).collect()
    ends = texts.count()

    def least(most: int) -> int:
        """The lowest level at which at most ``most`` words lie at or above it."""
        held, out = 0, 1 << 30
        for row in levels:
            held += row["words"]
            if held > most:
                break
            out = row["level"]
        return out

    sent = counts.filter(F.col("level") >= least(SENT)).orderBy("word").toPandas()  # at most SENT rows
    words, n, frequent = sent["word"].to_numpy(np.int64), sent["n"].to_numpy(np.int64), sent["level"].to_numpy(np.int64) >= least(VOCABULARY)
    member, between = word_classes(texts, words[frequent], classes)
    classes = len(between)
    place = np.full(len(words), classes - 2)
    place[frequent] = member[:-2]
    classed = frequent | (frequent.any() & (n >= LEAST_COUNT))  # without any classes there is none to join
    if not np.array_equal(classed, frequent):
        place = fitting_classes(texts, words, place, classed & ~frequent, between)
        between = class_bigrams(texts, words, place, classes)
    follows = (between.sum(0) + 1) / (between.sum() + classes)
    kinds = (between > 0).sum(1, keepdims=True) + 1  # Witten-Bell: the more classes follow, the more others may
    transition = np.log10((between + kinds * follows) / (between.sum(1, keepdims=True) + kinds))
    all_words = sum(x["n"] for x in levels)
    once, twice = (sum(x[k] for x in levels) - np.count_nonzero(n[classed] == i) for i, k in ((1, "once"), (2, "twice")))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    rare = float(all_words - n[classed].sum())
    size = np.bincount(place[classed], n[classed], classes)
    emission = np.log10(np.where(classed, n / np.maximum(size[place], 1), (n - discount) / max(rare, 1)))
    distinct = sum(x["words"] for x in levels) + (ends > 0)
    # The share kept for unseen words is dealt to so many of them that none beats a word seen once.
    # Where all words have classes, the class of the others already has about the share of one word.
    discount = min(discount, 0.99)
    unseen = np.log10(min(discount, 1 - discount) / 2 / rare if rare else 0.5)
    model = Model(words, n, place, emission, transition, ends, all_words + ends, distinct, rare, discount, float(unseen))
    return model, counts.filter(F.col("level") < least(SENT)).select("word", "n")


def score(docs: DataFrame, model: Model, others: DataFrame) -> DataFrame:
    """Every column of ``docs`` but ``text``, with n_tokens, n_known, train_tokens, base_score and score.

    ``docs`` has ``text`` and columns of any names but these and ``rare``, ``row`` and ``word``.
    """
    kept = [c for c in docs.columns if c != "text"]
    end, tail = len(model.transition) - 1, len(model.transition) - 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, PART) for b in batches for i in range(0, len(b), PART)):
            words = hash_words(batch["text"], NOT_SPACE)
            rows, h, size = words.rows(), words.hashes.view(np.int64), len(batch)
            at = _numbers(h, model.words)
            known = at < len(model.words)
            classes = _with_ends(words.bounds, np.append(model.classes, tail)[at], end)
            steps = model.transition[classes[:-1], classes[1:]]
            total = np.add.reduceat(steps, words.bounds[:-1] + np.arange(size))  # each row's words and its end
            total += np.bincount(rows, np.append(model.emission, 0)[at], size)
            base = np.bincount(rows[known], model.base(model.counts[at[known]]), size) + model.base(model.end_count)
            order = np.lexsort((h[~known], rows[~known]))
            rare_rows, rare = rows[~known][order], h[~known][order]
            yield pa.record_batch({
                **{c: batch[c] for c in kept},
                "n_tokens": np.diff(words.bounds) + 1,
                "n_known": np.bincount(rows[known], minlength=size) + (model.end_count > 0),
                "base_score": base,
                "score": total,
                "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare_rows, np.arange(size + 1)), pa.int32()), rare),
            })

    kinds = [f"`{c}` {t}" for c, t in docs.dtypes if c != "text"]
    partly = settle(docs.mapInArrow(run, ", ".join([*kinds, "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"])).withColumn("row", F.monotonically_increasing_id()))
    looked_up = partly.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("k")).join(others, "word", "left")
    n = F.coalesce("n", F.lit(0))
    all_tokens = model.tokens + model.distinct + 1
    sums = looked_up.groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("k")).otherwise(0)).alias("_known"),
        F.sum(F.col("k") * F.log10((n + 1) / all_tokens)).alias("_base"),
        F.sum(F.col("k") * F.when(n > 0, F.log10((n - model.discount) / max(model.rare, 1.0))).otherwise(model.unseen)).alias("_score"),
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return partly.join(sums, "row", "left").select(*[F.col(f"`{c}`") for c in kept], "n_tokens", plus("n_known", "_known"), F.lit(model.tokens).cast("bigint").alias("train_tokens"), plus("base_score", "_base"), plus("score", "_score"))
