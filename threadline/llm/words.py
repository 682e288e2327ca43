"""Words of a column of texts as 64-bit hashes, computed on whole Arrow batches.

A word is a maximal run of bytes of one alphabet; ASCII capitals are folded to
lower case.  In the alphabet of letters and digits, characters of scripts that put no
blanks between words are words of their own.  The hash is a polynomial over the bytes, taken from running sums, so
that no Python loop runs over words.  Two different words share a hash with a
probability of about one in 2**58.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; small enough for the temporary arrays to stay in cache.
SEGMENT = 1 << 17
#: Bytes of text handled together in a task: temporary arrays take some twenty times as much.
PART_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C55

#: Everything but the six ASCII white-space characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
#: First two UTF-8 bytes, from and to, of Thai and Lao, Burmese, Khmer, kana and Han, and rarer Han characters.
_UNSPACED = ((0xE0B8, 0xE0BB), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0BF))


class Words(NamedTuple):
    """``hashes`` of all words in order; row ``i`` owns ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values; another function for each seed."""
    out = values ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) & (2**64 - 1))
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def text_parts(batches: Iterable[pa.RecordBatch], most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with at most ``most`` bytes in ``text``, or a single row."""
    for batch in batches:
        offsets, at = text_bytes(batch["text"])[1], 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _lone_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of unspaced scripts start and end."""
    lead = np.flatnonzero(data >= 0xE0)
    code = data[lead].astype(np.int64) << 8 | data[lead + 1]
    at = lead[np.any([(code >= low) & (code <= high) for low, high in _UNSPACED], axis=0)]
    return at, at + 3 + (data[at] >= 0xF0)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_byte_values = np.frombuffer(np.random.default_rng(5).bytes(2048), np.uint64).copy()
_byte_values[65:91] = _byte_values[97:123]
_up = _powers(_BASE, 1024)
_down = _powers(pow(_BASE, -1, 2**64), 1024)


def hash_words(column: pa.Array | pa.ChunkedArray, alphabet: np.ndarray = ALPHANUMERIC) -> Words:
    """Hash every word of every row."""
    global _up, _down
    data, offsets = text_bytes(column)
    found = []
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = min(at + SEGMENT, stop)
        while end < stop and alphabet[data[end]]:  # not inside a word, however long
            step = np.flatnonzero(~alphabet[data[end : end + SEGMENT]])
            end = min(end + int(step[0]), stop) if len(step) else min(end + SEGMENT, stop)
        part = data[at:end]
        if len(part) >= len(_up):
            _up, _down = _powers(_BASE, len(part) + 1), _powers(pow(_BASE, -1, 2**64), len(part) + 1)
        inside = alphabet[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        rows = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at  # rows that start inside
        first[rows] = inside[rows]
        last[rows - 1] = inside[rows - 1]
        if alphabet is ALPHANUMERIC:
            lone, after = _lone_characters(part)
            first[lone] = last[after - 1] = True
            last[lone[lone > 0] - 1] = inside[lone[lone > 0] - 1]
            after = after[after < len(part)]
            first[after] = inside[after]
        begin, close = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values[part] * _up[: len(part)], out=total[1:])
        found.append((mix((total[close] - total[begin]) * _down[begin]), begin + at, close + at))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def sequences(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on; the last ``size - 1`` positions have none."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(_BASE)
        out += values[i : i + n]
    return mix(out)
