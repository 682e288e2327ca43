"""Tell the language of texts by cross-parsing entropy.

A suffix automaton of a sample text per language knows every substring of that text.  A
document is cut greedily into the longest phrases that occur in the sample; the fewer
phrases, the closer the language.  A phrase costs the logarithm of the longest sample's
length in every language, so that a language with a tiny sample, in which most bytes are
phrases of their own, does not get them cheaper than others.

Words are parsed with the blanks around them and phrases end with them, so each distinct
word is parsed once a part of a batch, all words side by side.  Words over ``LONGEST`` bytes are
parsed in parts of that length.  Texts are always read whole.

The samples hold at most ``SAMPLE_DOCS`` documents and ``SAMPLE_BYTES`` bytes a language.
Null texts and texts without a letter are ``und`` with score 0; ties go to the language
that sorts first; without labelled text everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.words import Words, hash_words, text_parts

SAMPLE_DOCS, SAMPLE_BYTES = 64, 32_768
LONGEST = 48
#: ASCII letters, and every character outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] = _FOLDED[97:123]
UNDETERMINED = "und"
#: Mean bytes of a phrase below which a text resembles no language.
LEAST_PHRASE = 0.95


def suffix_automaton(text: bytes, code: np.ndarray) -> np.ndarray:
    """Transitions of the automaton of all substrings: state by ``code`` of the byte, -1 for none, 0 the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new, at = len(following), last
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and byte not in following[at]:
            following[at][byte] = new
            at = link[at]
        if at >= 0:
            target = following[at][byte]
            if length[target] > length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and following[at].get(byte) == target:
                    following[at][byte] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    table = np.full((len(following), code.max() + 1), -1, np.int32)
    for state, to in enumerate(following):
        table[state, code[list(to)]] = list(to.values())
    return table


def _normal(texts: list[str]) -> bytes:
    words = hash_words(pa.array(texts, pa.large_string()), LETTERS)
    data = _FOLDED[words.data].tobytes()
    return b" " + b"".join(data[a:b] + b" " for a, b in zip(words.starts.tolist(), words.ends.tolist()))


class Parser:
    """Counts phrases of words against one language's sample."""

    def __init__(self, sample: bytes):
        self.bytes_seen = np.unique(np.frombuffer(sample, np.uint8))
        self.code = np.full(256, len(self.bytes_seen), np.int64)
        self.code[self.bytes_seen] = np.arange(len(self.bytes_seen))
        self.table = suffix_automaton(sample, self.code)  # the last column is for bytes not seen

    def _step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code = self.code[byte]
        to = self.table[state, code]
        new = (to < 0) | (state == 0)  # the start is left only by beginning a phrase
        return np.where(to < 0, np.maximum(self.table[0, code], 0), to), new

    def phrases(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases in each word, which must come with the longest first."""
        blank = np.full(len(starts), 32, np.uint8)
        state, count = self._step(np.zeros(len(starts), np.int64), blank)
        count = count.astype(np.int64)
        for i in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -i))  # words longer than i
            state[:n], new = self._step(state[:n], data[starts[:n] + i])
            count[:n] += new
        return count + self._step(state, blank)[1]


def _units(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of what is parsed, the longest first, and for each occurrence its unit and row."""
    lengths, rows = words.ends - words.starts, words.rows()
    short = lengths <= LONGEST
    _, first, unit = np.unique(words.hashes[short], return_index=True, return_inverse=True)
    starts, sizes = words.starts[short][first], lengths[short][first]
    parts = -(-lengths[~short] // LONGEST)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.concatenate([starts, np.repeat(words.starts[~short], parts) + nth * LONGEST])
    sizes = np.concatenate([sizes, np.minimum(LONGEST, np.repeat(lengths[~short], parts) - nth * LONGEST)])
    unit = np.concatenate([unit, len(first) + np.arange(len(nth))])
    order = np.argsort(-sizes, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return starts[order], sizes[order], place[unit], np.concatenate([rows[short], np.repeat(rows[~short], parts)])


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A sample text per language from ``labelled`` (doc_id, text, lang)."""
    known = labelled.filter("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang", F.row_number().over(order).alias("at")).filter(F.col("at") <= SAMPLE_DOCS)
    texts = known.join(F.broadcast(ids), ["doc_id", "lang"]).select("lang", "at", F.substring("text", 1, SAMPLE_BYTES).alias("text"))  # SAMPLE_DOCS rows a language
    found: dict[str, list[str]] = {}
    for row in sorted(texts.collect()):
        found.setdefault(row["lang"], []).append(row["text"])
    samples = {lang: _normal(x)[:SAMPLE_BYTES] for lang, x in sorted(found.items())}
    return {lang: x for lang, x in samples.items() if len(x) > 1}


class Identifier:
    """Names the language of each text of a column."""

    def __init__(self, samples: dict[str, bytes]):
        self.langs = np.array([*samples, UNDETERMINED], object)
        self.parsers = [Parser(x) for x in samples.values()]
        self.phrase_bits = np.log2(max(map(len, samples.values()), default=0) + 1)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, its score against the others, and the mean length of its phrases."""
        n, words = len(column), hash_words(column, LETTERS)
        starts, sizes, unit, rows = _units(words)
        phrases = np.array([np.bincount(rows, p.phrases(words.data, starts, sizes)[unit], n) for p in self.parsers]).reshape(-1, n)
        bits = phrases * self.phrase_bits
        found = np.array([len(self.parsers) > 0 and x is not None and any(map(str.isalpha, x)) for x in column.to_pylist()], bool)
        if not found.any():
            return np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n)
        best = np.where(found, bits.argmin(0), len(self.parsers))
        share = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
        size = np.bincount(rows, sizes[unit], n) / np.maximum(phrases.min(0), 1)
        return self.langs[best], np.where(found, share, 0.0), np.where(found, size, 0.0)


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, its ``score`` (0 to 1) and ``phrase_bytes`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(samples)
        for batch in text_parts(batches):
            lang, share, size = identifier(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(lang, pa.string()), "score": share, "phrase_bytes": size})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id bigint, lang_pred string, score double, phrase_bytes double")


def keep_known(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in one of the languages.

    Texts without a letter go, and those in which even the best language's phrases are
    about single bytes, as in another script.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(samples)
        for batch in text_parts(batches):
            lang, _, size = identifier(batch["text"])
            yield batch.filter(pa.array((lang != UNDETERMINED) & (size >= LEAST_PHRASE), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
