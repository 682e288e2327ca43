"""Encode texts into SentencePiece ids, and decode them, with a lattice made of joins.

A text falls into pre-tokens, such as words with the blank before them, whose borders no
piece crosses.  Every distinct pre-token of the corpus is encoded once: its substrings, none longer than the
longest piece, are exploded and joined to the table of pieces; the matches are the edges of
its lattice, gathered per pre-token.  In order of their ends, they give the
best score of every prefix (Viterbi), for all pre-tokens of a batch at once; the ids are read back from the end.

The encodings of the most common words, up to ``COMMON_BYTES``, go to all tasks, which then encode
documents where they are.  If the corpus has more words than that, documents meet the rest of them in
blocks: each holds about ``BLOCK_BYTES`` of text, so a block and its words fit a task however
large the corpus is.

Null and empty texts have no ids.  A character that no piece covers becomes its UTF-8 bytes.
Repeated ids stay separate rows.  Decoding gives the text back, except that the character
that stands for a blank in pieces comes back as a blank.  A stretch of ``CUT`` characters or more is cut
between characters that no piece joins, as in most text without blanks; what cannot be cut is
encoded in one task, in time that grows with its length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.pieces import BLANK, Pieces
from threadline.runtime import rows_per_batch, settle

BLOCK_BYTES = 8 << 20
COMMON_BYTES = 96 << 20
#: Characters from which on a stretch without blanks is cut further, and its words are looked up per block.
CUT = 64
#: Characters of texts handled together in a task, and words encoded in one.
GROUP_CHARS, TASK_WORDS = 1_000_000, 20_000
#: Texts, or words, that a task and its Python worker hold at once while words are counted and encoded.
BATCH_ROWS = 1_024
#: So many characters from a start on tell which lengths a piece there can have.
HEAD = 4
#: Characters of a long word in a row.
SPAN = 256


def _hashes(words: list[str]) -> np.ndarray:
    """The same hashes as Spark's ``xxhash64``."""
    return np.fromiter((xxhash.xxh64_intdigest(w.encode(), 42) for w in words), np.uint64, len(words)).view(np.int64)


class WordIds(NamedTuple):
    """Words by their ``hashes``, in ascending order; word ``i`` has ``ids[ends[i]:ends[i + 1]]``."""

    hashes: np.ndarray
    ends: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> WordIds:
        """From a table with ``hash`` and ``ids``."""
        table = table.combine_chunks()
        if not len(table):
            return cls(np.zeros(0, np.int64), np.zeros(1, np.int32), np.zeros(0, np.uint8))
        order = np.argsort(table["hash"].to_numpy(), kind="stable")
        lists = table["ids"].combine_chunks().take(pa.array(order))
        ids = lists.flatten().to_numpy()
        return cls(table["hash"].to_numpy()[order], lists.offsets.to_numpy() - lists.offsets[0].as_py(), ids.astype(np.min_scalar_type(ids.max(initial=0))))

    def places(self, words: list[str]) -> np.ndarray:
        """Place of each word, or -1."""
        hashes = _hashes(words)
        at = np.searchsorted(self.hashes, hashes)
        return np.where(np.append(self.hashes, 0)[at] == hashes, at, -1) if len(self.hashes) else np.full(len(words), -1)


def _splitter(pieces: Pieces):
    """Function that splits a text into pre-tokens."""
    find = re.compile(pieces.pre_tokens).findall
    joined = {k[i : i + 2].replace(BLANK, " ") for k in pieces.ids for i in range(len(k) - 1)}

    def split(text: str | None) -> list[str]:
        words = find(" " + text) if text else []
        if max(map(len, words), default=0) < CUT:
            return words
        out = []
        for word in words:
            if len(word) < CUT:
                out.append(word)
                continue
            borders = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined), len(word)]
            out += [word[i:j] for i, j in zip(borders, borders[1:])]
        return out

    return split


def _groups(texts: list[str | None], split) -> Iterator[tuple[list[str], np.ndarray, list[int]]]:
    """The distinct pre-tokens of some texts at a time, the place there of each pre-token, and how many each text has."""

    def group(words: list[str], counts: list[int]) -> tuple[list[str], np.ndarray, list[int]]:
        place = {word: i for i, word in enumerate(dict.fromkeys(words))}
        return list(place), np.fromiter(map(place.__getitem__, words), np.int64, len(words)), counts

    words, counts, size = [], [], 0
    for text in texts:
        found = split(text)
        words += found
        counts.append(len(found))
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield group(words, counts)
            words, counts, size = [], [], 0
    if counts:
        yield group(words, counts)


def piece_table(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``piece``, ``id`` and ``score`` of all ordinary pieces, blanks written as such."""
    rows = [(k.replace(BLANK, " "), i, pieces.scores[k]) for k, i in pieces.ids.items()]
    return docs.sparkSession.createDataFrame(rows, "piece string, id int, score double")


def _substrings(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``start``, ``size`` and text of all substrings that have the length of a piece with the same first characters.

    Words go by their ``hash``, ``count`` and length ``n`` from here on.  Long ones are first dealt into spans, so
    that no row has more than a span of text.
    """
    sizes = defaultdict(lambda: set(range(1, HEAD)))
    for piece in pieces.ids:
        if len(piece) >= HEAD:
            sizes[piece[:HEAD].replace(BLANK, " ")].add(len(piece))
    heads = words.sparkSession.createDataFrame([(head, sorted(found)) for head, found in sizes.items()], "head string, sizes array<int>")
    key, length, longest = ["hash", "count", "n"], F.length("word"), max(map(len, pieces.ids))
    spans = words.select("hash", "count", length.alias("n"), "word", F.explode(F.sequence(F.lit(0), length - 1, F.lit(SPAN))).alias("before"))
    spans = spans.select(*key, "before", F.substr("word", F.col("before") + 1, F.lit(SPAN + longest)).alias("text"))
    starts = spans.select(*key, "before", "text", F.explode(F.sequence(F.lit(1), F.least(F.lit(SPAN), F.col("n") - F.col("before")))).alias("at"))
    starts = starts.select(*key, (F.col("before") + F.col("at")).alias("start"), F.substr("text", "at", F.lit(longest)).alias("text"))
    known = starts.withColumn("head", F.substr("text", F.lit(1), F.lit(HEAD))).join(F.broadcast(heads), "head", "left")
    parts = known.select(*key, "start", "text", F.explode(F.coalesce("sizes", F.sequence(F.lit(1), F.lit(HEAD - 1)))).alias("size"))
    return parts.filter("start + size - 1 <= n").withColumn("piece", F.substr("text", F.lit(1), "size"))


def _best_paths(lengths: np.ndarray, word: np.ndarray, end: np.ndarray, size: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.ListArray:
    """The ids on the best path through the lattice of each word (Viterbi), all words side by side.

    Edges have the place of their ``word``, their ``end`` and ``size`` in it, an id and a score.  Of equal paths, the one with the shorter last edge wins.
    """
    first = np.cumsum(lengths + 1) - lengths - 1  # where the places of a word begin
    order = np.lexsort((size, word, end))
    node, size, ids, score = (first[word] + end)[order], size[order], ids[order], score[order]
    best = np.zeros(int((lengths + 1).sum()))
    into = np.zeros(len(best), np.int64)  # the best edge into each place
    heads = np.flatnonzero(np.diff(node, prepend=-1))
    steps = np.append(np.flatnonzero(np.diff(end[order][heads], prepend=-1)), len(heads))
    bounds = np.append(heads, len(node))
    for low, high in zip(steps.tolist(), steps[1:].tolist()):  # one end after another
        part = slice(bounds[low], bounds[high])
        reached = score[part] + best[node[part] - size[part]]
        at = heads[low:high] - bounds[low]
        top = np.maximum.reduceat(reached, at)
        winners = np.flatnonzero(reached == np.repeat(top, np.diff(bounds[low : high + 1])))
        winners = winners[np.diff(node[part][winners], prepend=-1) != 0]
        best[node[heads[low:high]]], into[node[heads[low:high]]] = top, winners + bounds[low]
    at, rows, found = first + lengths, np.arange(len(lengths)), []
    while len(rows):  # back from the ends
        edge = into[at]
        found.append((rows, ids[edge]))
        at = at - size[edge]
        left = at > first[rows]
        at, rows = at[left], rows[left]
    rows, values = (np.concatenate(x[::-1]) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int32))
    ends = np.append(0, np.cumsum(np.bincount(rows, minlength=len(lengths))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[np.argsort(rows, kind="stable")], pa.int32()))


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``hash``, ``count``, length ``n`` and ``ids`` for every row of ``words`` (word, hash, count), which must be distinct.

    A character that no piece covers becomes the ids of its bytes.
    """
    table = F.broadcast(piece_table(words, pieces))  # the vocabulary of one model
    edges = _substrings(words, pieces).join(table, "piece", "left").filter("id is not null or size = 1")
    edge = F.struct((F.col("start") + F.col("size") - 1).alias("end"), "size", F.coalesce("id", -F.ascii("piece")).alias("id"), F.coalesce("score", F.lit(pieces.unknown)).alias("score"))
    lattice = edges.groupBy("hash", "count", "n").agg(F.collect_list(edge).alias("edges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = batch["edges"].flatten()
            word = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["edges"]).to_numpy())
            found = _best_paths(batch["n"].to_numpy().astype(np.int64), word, *(edges.field(c).to_numpy() for c in ("end", "size", "id", "score")))
            yield pa.record_batch({"hash": batch["hash"], "count": batch["count"], "n": batch["n"], "ids": _with_bytes(found, pieces)})

    return lattice.mapInArrow(run, "hash bigint, count bigint, n int, ids array<int>")


def _with_bytes(found: pa.ListArray, pieces: Pieces) -> pa.ListArray:
    """Lists of ids with those of bytes in place of unknown characters, which have their negative code point."""
    unknown = found.flatten().to_numpy() < 0
    if not unknown.any():
        return found
    ids = found.to_pylist()
    for row in np.unique(np.repeat(np.arange(len(ids)), [len(x) for x in ids])[unknown]).tolist():
        ids[row] = [b for i in ids[row] for b in ([i] if i >= 0 else [pieces.byte_ids[x] for x in chr(-i).encode()])]
    return pa.array(ids, pa.list_(pa.int32()))


def _count_words(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and its ``count``, added up in each task before anything moves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(pieces)
        for batch in batches:
            for names, index, _ in _groups(batch["text"].to_pylist(), split):
                yield pa.record_batch({"word": pa.array(names, pa.string()), "count": np.bincount(index, minlength=len(names))})

    return docs.select("text").mapInArrow(run, "word string, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _common(words: DataFrame) -> tuple[WordIds, DataFrame]:
    """The most common short words, within ``COMMON_BYTES``, and all others."""
    level = F.floor(F.log2(F.col("count").cast("double")) * 16)  # steps of 4 %, so that there are few levels
    levelled = words.withColumn("level", F.when(F.col("n") < CUT, level).otherwise(-1))
    size, least = 0, 1 << 30
    for row in levelled.filter("level >= 0").groupBy("level").agg(F.sum(F.size("ids") * 4 + 12).alias("size")).orderBy(F.desc("level")).collect():
        size += row["size"]
        if size > COMMON_BYTES:
            break
        least = row["level"]
    return WordIds.of(levelled.filter(F.col("level") >= least).select("hash", "ids").toArrow()), levelled.filter(F.col("level") < least).drop("level")


def _speller(pieces: Pieces):
    """Function that turns lists of ids, one per text, into the texts they spell."""
    names = [b""] * (max([*pieces.ids.values(), *pieces.byte_ids]) + 1)
    for name, i in [*((k.replace(BLANK, " ").encode(), i) for k, i in pieces.ids.items()), *((bytes([b]), i) for b, i in enumerate(pieces.byte_ids))]:
        names[i] = name
    names = pa.array(names, pa.large_binary())

    def spell(ids: pa.ListArray) -> pa.Array:
        parts = names.take(ids.flatten())
        if not len(parts):
            return pa.array([""] * len(ids), pa.string())
        ends = np.frombuffer(parts.buffers()[1], np.int64)[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        spelled = np.frombuffer(parts.buffers()[2], np.uint8)[: ends[-1]]
        filled = ends[1:] > ends[:-1]
        spelled = np.delete(spelled, ends[:-1][filled])  # the blank put in front of each text
        ends = ends - np.append(0, np.cumsum(filled))
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(spelled.tobytes())])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that don't come from a text
            return pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())

    return spell


def encode(docs: DataFrame, pieces: Pieces, with_text: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (doc_id, text); ``with_text`` adds the ``text`` that the ids decode to."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.replace(F.col("text").cast("string"), F.lit(BLANK), F.lit(" ")), F.lit("")).alias("text"))
    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        counts = settle(_count_words(docs, pieces))
        tasks = counts.count() // TASK_WORDS + 1  # few bytes but much work: more tasks than their size suggests
        words = settle(encode_words(counts.withColumn("hash", F.xxhash64("word")).repartition(tasks, "hash"), pieces))
    common, others = _common(words)

    def spelled(batch: pa.RecordBatch | pa.Table, known: list[WordIds], split, spell) -> Iterator[pa.RecordBatch]:
        row = 0
        for names, index, counts in _groups(batch["text"].to_pylist(), split):
            ids, start, size = [], np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
            for part in known:  # the ids of the distinct words, one after another
                place = part.places(names)
                at = np.flatnonzero((place >= 0) & (size == 0))
                first, many = part.ends[place[at]].astype(np.int64), np.diff(part.ends)[place[at]]
                start[at] = sum(map(len, ids)) + np.cumsum(many) - many
                size[at] = many
                ids.append(part.ids[np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)].astype(np.int32))
            many = size[index]
            ends = np.append(0, np.cumsum(many))
            values = np.concatenate(ids)[np.arange(ends[-1]) + np.repeat(start[index] - ends[:-1], many)]
            lists = pa.ListArray.from_arrays(pa.array(ends[np.append(0, np.cumsum(counts))], pa.int32()), values)
            doc_ids = batch["doc_id"][row : row + len(counts)]
            row += len(counts)
            doc_ids = doc_ids.combine_chunks() if isinstance(doc_ids, pa.ChunkedArray) else doc_ids
            yield pa.record_batch({"doc_id": doc_ids, "ids": lists} | ({"text": spell(lists)} if with_text else {}))
        pa.default_memory_pool().release_unused()  # tasks of other stages run in the same process

    kinds = "doc_id bigint, ids array<int>" + (", text string" if with_text else "")
    if others.isEmpty():

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            split, spell = _splitter(pieces), _speller(pieces)
            for batch in batches:
                yield from spelled(batch, [common], split, spell)

        return docs.mapInArrow(run, kinds)

    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    def rarer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each text that are not common."""
        split = _splitter(pieces)
        for batch in batches:
            row = 0
            for names, index, counts in _groups(batch["text"].to_pylist(), split):
                rare, hashes = common.places(names) < 0, _hashes(names)
                at = np.flatnonzero(rare[index])
                rows = np.repeat(np.arange(row, row + len(counts)), counts)[at]
                yield pa.record_batch({"block": batch["block"].take(pa.array(rows)), "hash": hashes[index[at]]})
                row += len(counts)

    def join(texts: pa.Table, rare: pa.Table) -> pa.Table:
        found = list(spelled(texts, [common, WordIds.of(rare)], _splitter(pieces), _speller(pieces)))
        return pa.Table.from_batches(found) if found else pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))} | ({"text": pa.array([], pa.string())} if with_text else {}))

    used = dealt.select("block", "text").mapInArrow(rarer, "block int, hash bigint").distinct()
    known = used.join(others.select("hash", "ids"), "hash").select("block", "hash", "ids")
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(join, kinds)


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids spell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = _speller(pieces)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": spell(batch["ids"])})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
