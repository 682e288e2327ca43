"""Find benchmark passages in documents, with up to a fifth of their words edited.

Edit distance is hard to index, Hamming distance is not.  A CGK walk turns a word sequence
into one of fixed length: at every step it writes the current word and, by a random bit of
that word, stays or moves on.  Sequences with few edits then agree in most places.  A few
places, drawn at random, form the key of a hash table; many walks and draws together miss
almost no passage.  Half of the walks go backwards from a passage's last word, so that edits
gathered at either end leave the others a clean run.

Every window of a document is a candidate, but most are ruled out first without loss: an
item with ``d`` edited words keeps all but ``2 d`` of its word pairs, so windows with fewer
of the benchmark's pairs hold no item.  What the keys find is verified by edit distance over
words, which alone decides.

Words are runs of letters and digits with capitals folded, or single characters of scripts
without blanks.  Items of fewer than
``LEAST_WORDS`` words say nothing about a leak and are not searched.  Null and empty texts
match nothing; repeated documents and items are reported each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.words import hash_words, mix

#: Share of an item's words that may be inserted, deleted or replaced.
EDITS = 0.2
LEAST_WORDS = 5
#: Walks, every second one backwards, draws from each, and places in a draw.
WALKS, DRAWS, PLACES = 6, 12, 3
#: Words of windows embedded at once; longer windows are embedded fewer at a time, so that a task's memory stays the same.
WINDOW_WORDS = 1 << 20
#: Benchmark text searched for in one pass over the documents; a larger benchmark takes more passes.
PASS_BYTES = 64 << 20


def embed(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """CGK embedding of the sequences from ``starts``: one column each, one row per step."""
    moves = mix(words, 100 + walk)
    at = starts.copy()
    out = np.zeros((steps, len(starts)), np.uint64)
    for step in range(steps):
        inside = at < stops
        place = np.minimum(at, len(words) - 1)
        out[step] = np.where(inside, words[place], np.uint64(0))
        if step and step % 64 == 0:
            moves = mix(moves, step)
        at += ((moves[place] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
    return out


def _view(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequences as ``walk`` reads them: every second walk from their end."""
    return (words[::-1], len(words) - stops, len(words) - starts) if walk % 2 else (words, starts, stops)


def _keys(embedded: np.ndarray, walk: int) -> np.ndarray:
    """One row of keys per draw."""
    places = np.random.default_rng([walk, len(embedded)]).integers(0, len(embedded), (DRAWS, PLACES))
    out = np.zeros((DRAWS, embedded.shape[1]), np.uint64)
    for at in places.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + embedded[at])
    return mix(out + np.arange(DRAWS, dtype=np.uint64)[:, None] * np.uint64(0x632BE59BD9B4E019), walk)


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits between ``item`` and any stretch of ``text``, and where that stretch ends (bit-parallel columns)."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    more, less, now = full, 0, len(item)
    best, end = now, 0
    for j, word in enumerate(text, 1):
        equal = places.get(word, 0)
        down = equal | less
        across = (((equal & more) + more) ^ more) | equal
        rise, fall = less | full & ~(across | more), more & across
        now += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        more, less = fall | full & ~(down | rise), rise & down
        if now < best:
            best, end = now, j
    return best, end


class _Group(NamedTuple):
    """Items of similar length: numbers, sorted keys and the item of each, and what a window must hold."""

    shortest: int
    longest: int
    steps: int
    keys: list[np.ndarray]
    items: list[np.ndarray]
    least_pairs: int


class Searcher:
    """Looks for a set of items in batches of documents."""

    def __init__(self, texts: list[str]):
        words = hash_words(pa.array(texts, pa.large_string()))
        self.lengths = lengths = np.diff(words.bounds)
        self.items = [words.hashes[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:])]
        inside = np.flatnonzero(words.rows()[:-1] == words.rows()[1:]) if len(words.hashes) else np.zeros(0, np.int64)
        pairs = np.unique(_pairs(words.hashes)[inside]) if len(inside) else np.zeros(0, np.uint64)
        self.shift = np.uint64(64 - max(16, int(len(pairs) * 64).bit_length()))
        self.pairs = np.zeros(1 << 64 - int(self.shift), bool)
        self.pairs[(pairs >> self.shift).astype(np.int64)] = True
        self.groups = []
        octaves = np.where(lengths >= LEAST_WORDS, np.log2(np.maximum(lengths, 1) / LEAST_WORDS + 1e-9).astype(int), -1)
        for octave in np.unique(octaves[octaves >= 0]):
            members = np.flatnonzero(octaves == octave)
            n = lengths[members]
            steps = int(n.min() * 1.5)
            keys, owners = [], []
            for walk in range(WALKS):
                view = _view(words.hashes, words.bounds[members], words.bounds[members + 1], walk)
                for row in _keys(embed(*view, steps, walk), walk):
                    order = np.argsort(row)
                    keys.append(row[order])
                    owners.append(members[order])
            self.groups.append(_Group(int(n.min()), int(n.max()), steps, keys, owners, int((n - 1 - 2 * (n * EDITS).astype(int)).min())))

    def _candidates(self, group: _Group, words: np.ndarray, begins: np.ndarray, stops: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows that share a key with an item start, if they are as long as the item, and the items."""
        n, reach = np.arange(len(words)), int(group.longest * (1 + EDITS))
        held = before[np.maximum(np.minimum(n + reach, stops) - 1, n)] - before[n], before[n] - before[np.maximum(n + 1 - reach, begins)]
        found = []
        for back in (0, 1):  # windows from each place, and up to each place
            places = np.flatnonzero(held[back] >= max(1, group.least_pairs))
            at_once = max(1, WINDOW_WORDS // group.steps)
            for at in (places[i : i + at_once] for i in range(0, len(places), at_once)):
                for walk in range(back, WALKS, 2):
                    view = _view(words, begins[at] if back else at, at + 1 if back else stops[at], walk)
                    for draw, row in enumerate(_keys(embed(*view, group.steps, walk), walk)):
                        keys, items = group.keys[walk * DRAWS + draw], group.items[walk * DRAWS + draw]
                        low, high = np.searchsorted(keys, row), np.searchsorted(keys, row, "right")
                        hit = np.flatnonzero(high > low)
                        many = high[hit] - low[hit]
                        item = items[np.repeat(low[hit] - np.cumsum(many) + many, many) + np.arange(many.sum())]
                        start = np.repeat(at[hit], many)
                        start = np.maximum(start + 1 - self.lengths[item], begins[start]) if back else start
                        found.append(np.unique(np.stack([start, item]), axis=1))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Row, item, share of its words unedited, and the word of the row where the passage ends."""
        text = hash_words(column)
        if not len(text.hashes):
            return
        rows = text.rows()
        begins, stops = text.bounds[rows], text.bounds[rows + 1]
        shared = self.pairs[(_pairs(text.hashes) >> self.shift).astype(np.int64)] & (rows[:-1] == rows[1:])
        before = np.concatenate([[0], np.cumsum(shared)])
        for group in self.groups:
            starts, items = self._candidates(group, text.hashes, begins, stops, before)
            order = np.lexsort((starts, rows[starts], items))
            starts, items = starts[order], items[order]
            reach = int(group.longest * (1 + EDITS))
            new = (np.diff(items, prepend=-1) != 0) | (np.diff(rows[starts], prepend=-1) != 0) | (np.diff(starts, prepend=0) > reach)
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for run in np.split(np.arange(len(starts)), np.flatnonzero(new)[1:]) if len(starts) else []:
                row, item = int(rows[starts[run[0]]]), self.items[items[run[0]]]
                low = max(int(text.bounds[row]), int(starts[run[0]]) - reach // 4)
                edits, end = best_match(item, text.hashes[low : min(int(stops[starts[run[0]]]), int(starts[run[-1]]) + reach)].tolist())
                if edits <= EDITS * len(item):
                    at = (row, int(items[run[0]]))
                    best[at] = max(best.get(at, (0.0, 0)), (1 - edits / len(item), low + end - int(text.bounds[row])))
            for (row, item), (similarity, end) in best.items():
                yield row, item, similarity, end


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, similarity, last_word."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    kind = "doc_id bigint, item_id bigint, similarity double, last_word bigint"

    def search(part: list) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher([x["text"] for x in part])
            for batch in batches:
                found = [(i + row, item, similarity, end) for i in range(0, len(batch), 512) for row, item, similarity, end in searcher.find(batch["text"].slice(i, 512))]
                rows, hits, similarity, ends = zip(*found) if found else ([], [], [], [])
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())),
                    "item_id": pa.array([part[i]["item_id"] for i in hits], pa.int64()),
                    "similarity": pa.array(similarity, pa.float64()),
                    "last_word": pa.array(ends, pa.int64()),
                })

        return texts.mapInArrow(run, kind)

    out = None
    for i in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()  # about PASS_BYTES
        out = search(part) if out is None else out.unionByName(search(part))
    return out
