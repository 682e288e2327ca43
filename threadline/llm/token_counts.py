"""Count the tokens of documents under a unigram piece model.

A text falls into pre-tokens, such as words with the blank before them, whose borders no
piece crosses.  The distinct pre-tokens of a batch form a trie.  It is
walked depth first, in sorted order, so that the best score of every prefix is computed
once for all pre-tokens that share it; the count at a pre-token's last node is kept.

A character that no piece covers counts as its UTF-8 bytes.  Null and empty texts have no
tokens.  Repeated rows are counted each.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from threadline.llm.pieces import BLANK, Pieces

#: Characters of texts handled together, and pre-tokens remembered between them.
GROUP_CHARS, REMEMBERED = 4_000_000, 500_000


class PreTokenCounter:
    """Counts pieces in the best segmentation of pre-tokens."""

    def __init__(self, pieces: Pieces):
        self.scores = {k.replace(BLANK, " "): v for k, v in pieces.scores.items()}
        self.unknown = pieces.unknown
        lengths = defaultdict(set)
        for piece in self.scores:
            lengths[piece[-2:]].add(len(piece))
        self.lengths = {end: sorted(x) for end, x in lengths.items()}

    def count(self, pre_tokens: Iterable[str]) -> dict[str, int]:
        """Pieces in each of the distinct ``pre_tokens``."""
        counts, last = {}, ""
        best, used = [0.0], [0]  # by prefix of the current path: score and number of pieces
        scores, lengths = self.scores, self.lengths
        for word in sorted(pre_tokens):
            shared = len(os.path.commonprefix((last, word)))
            del best[shared + 1 :], used[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                letter = word[end - 1]
                if letter in scores:
                    top, n = best[end - 1] + scores[letter], used[end - 1] + 1
                else:
                    top, n = best[end - 1] + self.unknown, used[end - 1] + len(letter.encode("utf-8", "replace"))
                for size in lengths.get(word[max(0, end - 2) : end], ()):
                    if 1 < size <= end:
                        score = scores.get(word[end - size : end])
                        if score is not None and best[end - size] + score > top:
                            top, n = best[end - size] + score, used[end - size] + 1
                best.append(top)
                used.append(n)
            counts[word] = used[-1]
            last = word
        return counts


def _groups(texts: list[str | None], pre_tokens: re.Pattern) -> Iterator[list[list[str]]]:
    group, size = [], 0
    for text in texts:
        group.append(pre_tokens.findall(f" {text}".replace(BLANK, " ")) if text else [])
        size += len(text or "")
        if size > GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def count_tokens(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, pre_tokens, known = PreTokenCounter(pieces), re.compile(pieces.pre_tokens), {}
        for batch in batches:
            found = []
            for group in _groups(batch["text"].to_pylist(), pre_tokens):
                if len(known) > REMEMBERED:
                    known = {}
                known |= counter.count({x for words in group for x in words} - known.keys())
                found += [sum(map(known.__getitem__, words)) for words in group]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(found, pa.int64())})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id bigint, n_tokens bigint")
