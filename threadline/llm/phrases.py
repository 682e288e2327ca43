"""Mine the phrases that are frequent in a corpus, with Toivonen's sampling algorithm.

A phrase is a run of up to ``LONGEST`` words within a piece of text, and is frequent if it
occurs ``least`` times in the texts of its language.  A sample of the documents proposes phrases, with a lower
threshold.  A pass over all texts then counts these and their negative border, exactly: every
word, and every longer phrase whose two parts (without its last or its first word) were both
proposed.  If a phrase of the border turns out frequent, longer ones that hold it may have
been missed, so another pass counts all phrases not counted yet whose parts are frequent or
uncounted as well.  What is proposed only decides how many passes it takes, not what is found.

Phrases are known to tasks by bitmaps of ``BITS`` bits, whatever their number.  Two that
share a bit can only cause more to be counted.  Phrases are counted by the 64-bit hashes of their words, words by
their text, and each task adds up its own before anything moves.

A null text has no words, a null language is ``und``.  ASCII capitals are folded.  Repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.words import hash_words, mix
from threadline.runtime import settle

LONGEST = 4
#: One document in so many is in the sample.
SAMPLED = 8
#: Size of each of the bitmaps that go to all tasks (16 MB).
BITS = 1 << 27
#: Texts and words handled together in a task.
PART, WORDS = 512, 1 << 17

#: What ends a piece of text; blanks and tabs only part words.
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?\n\v\f\r"]] = True
_WORD = ~_STOPS
_WORD[[*b" \t"]] = False
_COUNTS = "lang string, size int, phrase binary, n bigint"


def _extend(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases, each longer by a word."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C55) + words)


def _language_keys(langs: list[str]) -> np.ndarray:
    return hash_words(pa.array([f"lang{x.encode().hex()}" for x in langs])).hashes if langs else np.zeros(0, np.uint64)


class Proposed:
    """Bitmaps that say which phrases were proposed for the first count and, later, which of those counted are frequent."""

    def __init__(self, proposed: np.ndarray, frequent: np.ndarray | None = None):
        self.proposed, self.frequent = proposed, frequent

    def holds(self, bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64(8 * len(bitmap) - 1)
        return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def to_count(self, keys: list[np.ndarray], whole: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each size from 1 on, which of the phrases that start at each word are to be counted.

        ``keys`` has the key of the phrase of each size, ``whole`` whether it lies within a piece.
        """
        n = len(whole[0])
        counted, alive = whole[0], whole[0]
        yield counted if self.frequent is None else np.zeros(n, bool)
        for size in range(1, LONGEST):
            known = self.holds(self.proposed, keys[size - 1]) & counted
            both = known & np.append(known[1:], False) & whole[size]
            if self.frequent is None:
                counted = both
                yield both
                continue
            alive = np.where(counted, self.holds(self.frequent, keys[size - 1]), alive)
            possible = alive & np.append(alive[1:], False) & whole[size]
            yield possible & ~both
            counted, alive = both, possible


def _count(docs: DataFrame, choose) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of the phrases that ``choose`` picks, and of all words together (size 0).

    A phrase is the text of its single word, or the 8-byte hashes of its words.
    """

    step = WORDS

    def part(texts: pa.Array, langs: pa.Array) -> Iterator[pa.RecordBatch]:
        words = hash_words(texts, _WORD)
        coded = langs.dictionary_encode()
        names, rows = coded.dictionary, words.rows()
        lang = coded.indices.to_numpy(zero_copy_only=False)[rows]
        by_lang = _language_keys(names.to_pylist())[lang]
        piece = np.searchsorted(np.flatnonzero(_STOPS[words.data]), words.starts) + rows  # grows where a new piece or text begins
        total = np.bincount(lang, minlength=len(names))
        yield pa.record_batch({"lang": names, "size": np.zeros(len(names), np.int32), "phrase": pa.array([b""] * len(names), pa.binary()), "n": total})
        for start in range(0, len(rows), step):
            near = slice(start, start + step + LONGEST - 1)
            hashes, pieces = words.hashes[near], piece[near]
            n = len(hashes)
            keys, whole = [mix(hashes + by_lang[near])], [np.ones(n, bool)]
            for size in range(1, LONGEST):
                later = np.append(hashes[size:], np.zeros(min(size, n), np.uint64))
                keys.append(_extend(keys[-1], later))
                whole.append(np.append(pieces[size:] == pieces[:-size], np.zeros(min(size, n), bool)))
            for size, wanted in enumerate(choose(keys, whole), 1):
                at = np.flatnonzero(wanted[:step])
                _, first, count = np.unique(keys[size - 1][at], return_index=True, return_counts=True)
                at = at[first]
                if size == 1:
                    ends = zip(words.starts[at + start].tolist(), words.ends[at + start].tolist())
                    phrase = [words.data[i:j].tobytes().lower() for i, j in ends]
                else:
                    phrase = np.stack([hashes[at + i] for i in range(size)], 1)
                    phrase = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * size), len(at), [None, pa.py_buffer(phrase.tobytes())]).cast(pa.binary())
                yield pa.record_batch({"lang": names.take(pa.array(lang[at + start])), "size": np.full(len(at), size, np.int32), "phrase": pa.array(phrase, pa.binary()), "n": count})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), PART):
                yield from part(batch["text"][i : i + PART], batch["lang"][i : i + PART])

    return docs.select("text", "lang").mapInArrow(run, _COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _keyed(phrases: DataFrame) -> DataFrame:
    """``phrases`` with the ``key`` by which bitmaps hold them and ``words``, the hashes of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["size"].to_numpy()
            coded = batch["lang"].dictionary_encode()
            lang = _language_keys(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            keys, words = np.zeros(len(size), np.uint64), np.full(len(size), b"", object)
            for k in range(1, LONGEST + 1):
                at = np.flatnonzero(size == k)
                chosen = batch["phrase"].take(pa.array(at))
                if k == 1:
                    hashes = _whole_word_hashes(chosen)[:, None]
                else:
                    hashes = np.frombuffer(b"".join(chosen.to_pylist()), np.uint64).reshape(-1, k)
                key = mix(hashes[:, 0] + lang[at])
                for i in range(1, k):
                    key = _extend(key, hashes[:, i])
                keys[at] = key
                words[at] = [x.tobytes() for x in hashes]
            yield pa.record_batch({**{c: batch[c] for c in ("lang", "size", "phrase", "n")}, "key": keys.view(np.int64), "words": pa.array(words, pa.binary())})

    return phrases.mapInArrow(run, f"{_COUNTS}, key bigint, words binary")


def _whole_word_hashes(words: pa.Array) -> np.ndarray:
    return hash_words(words.cast(pa.string()), _WORD).hashes


def _bitmap(keyed: DataFrame) -> np.ndarray:
    """One bit for each key; the driver gets ``BITS`` bits at most, in blocks of 4 KB."""
    bit = F.pmod("key", F.lit(BITS)) + 1
    blocks = keyed.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(BITS // 8, np.uint8)
    for row in blocks.collect():
        start = (row["block"] - 1) * 4096
        found[start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return found


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """All frequent phrases of ``docs`` (text, lang): ``lang``, ``size``, ``words`` (8 bytes each), ``phrase`` and ``n``.

    ``phrase`` is the text of a single word.  The row of size 0 has the number of all words of a language.
    """
    docs = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    expected = least / SAMPLED
    lower = max(2, int(expected - 2 * expected**0.5))  # what is missed costs a pass, so allow for chance
    sample = docs.sample(1 / SAMPLED, seed=1)
    shorter = lambda keys, whole: whole[:-1]  # the longest are in no border's parts
    seen = _count(sample, shorter).filter((F.col("n") >= lower) & (F.col("size") > 0))
    proposed = _bitmap(_keyed(seen))
    frequent = (F.col("n") >= least) | (F.col("size") == 0)
    found = settle(_keyed(_count(docs, Proposed(proposed).to_count).filter(frequent)))

    def missed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"missed": ~Proposed(proposed).holds(proposed, batch["key"].to_numpy().view(np.uint64))})

    parts = found.filter(F.col("size").between(1, LONGEST - 1))
    if parts.select("key").mapInArrow(missed, "missed boolean").filter("missed").isEmpty():
        return found.drop("key")
    rest = _count(docs, Proposed(proposed, _bitmap(parts)).to_count).filter((F.col("n") >= least) & (F.col("size") > 0))
    return found.union(settle(_keyed(rest))).drop("key")


def collocations(phrases: DataFrame, most: int, covered: int = 80) -> DataFrame:
    """The phrases of two words or more whose words occur together most: the ``most`` best per language.

    ``phrases`` comes from :func:`frequent_phrases`.  A cut of a phrase into two parts scores
    two million times its count over the sum of theirs, rounded down; the worst cut counts, the first of
    equals.  A phrase is left out if a longer one holds it and has at least ``covered``
    hundredths of its count.  Ties go to the more frequent, then by the phrase's bytes.
    """
    counts = phrases.select("lang", "words", "n")
    longer = phrases.filter("size > 1").select("lang", "words", "size", "n")
    cut = lambda start, length: F.substring("words", start, length)
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("*", F.substr("words", F.lit(1), 8 * F.col("k")).alias("head"), F.substr("words", 8 * F.col("k") + 1).alias("rest"))
    for part, name in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("(2000000BD * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) + r)")
    scored = cuts.groupBy("lang", "words", "size", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spans = [(start, size) for size in range(2, LONGEST) for start in range(LONGEST - size + 1)]
    inner = F.array(*[F.when(F.col("size") >= F.lit(max(start + size, size + 1)), cut(8 * start + 1, 8 * size)) for start, size in spans])
    held = longer.filter("size > 2").select("lang", F.explode(inner).alias("words"), "n").filter("words is not null")
    held = held.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    kept = scored.join(held, ["lang", "words"], "left").filter(f"longer is null or 100 * longer < {covered} * n")
    place = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"))
    top = kept.withColumn("place", F.rank().over(place)).filter(F.col("place") <= most)
    return _ranked(_spelled(settle(top), phrases), phrases, most)


def _spelled(top: DataFrame, phrases: DataFrame) -> DataFrame:
    """Adds the text of each phrase, from the texts of its words."""
    texts = phrases.filter("size = 1").select("lang", F.col("words").alias("word"), F.col("phrase").cast("string").alias("text"))
    at = F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    words = top.select("lang", "words", at.alias("at")).withColumn("word", F.substr("words", 8 * F.col("at") + 1, F.lit(8)))
    joined = words.join(texts, ["lang", "word"]).groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("parts"))
    return top.join(joined.select("lang", "words", F.array_join("parts.text", " ").alias("phrase")), ["lang", "words"])


def _ranked(top: DataFrame, phrases: DataFrame, most: int) -> DataFrame:
    totals = phrases.filter("size = 0").select("lang", F.col("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    ranked = top.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    columns = [F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"]
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", *columns)
