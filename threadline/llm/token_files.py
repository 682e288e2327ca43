"""Token ids of documents as Arrow files of equal-length sequences with masks.

Documents are sorted by id, encoded, closed with an end id and laid end to end.  Each
file is an Arrow stream with the file format's footer: batches of fixed-size lists, so
that sequence ``i`` lies at a known place and is read from a memory map without a copy.
The last sequence of a file is filled up; ``mask`` marks real ids and ``ends`` the last id
of each document.

Tasks write files under names of their own.  Only the index, which Spark commits, says
which files count, so a repeated or lost task leaves nothing wrong behind.

Null and empty texts are documents of one end id.  Repeated ids stay separate documents.
An empty table gives an empty index and no files.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from threadline.runtime import materialize

LENGTH = 2048
#: Sequences in a batch, and ids after which a task begins another file.
BATCH_ROWS, FILE_IDS = 64, 1 << 26
#: Words, and chunks, whose ids a Python worker remembers from one task to the next.
REMEMBERED = 400_000

INDEX = "part int, file string, doc_ids array<bigint>, n_tokens bigint"
_PLAIN = re.compile(r"[ \n!-~À-ÖØ-öø-ÿ]*")
_SPLIT = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^ \na-zß-öø-ÿ0-9]+")


class _Known(dict):
    """Ids by word; those of a new word are found by ``find`` and kept while the word is in use."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find, self.earlier = find, {}

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word)
        found = self[word] = self.find(word) if found is None else found
        return found

    def forget(self) -> None:
        """Once there are many words, let go of those not met since the last time."""
        if len(self) > REMEMBERED // 2:
            self.earlier = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts with a lower-casing word-end tokenizer, each distinct word once.

    Such a tokenizer drops white space, so a text's ids are those of its chunks between
    blanks.  Texts of ASCII and Latin-1 letters are split into words here and the words
    given to the library's model.  So are the chunks of those letters in other texts; all
    other chunks go through the library whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = [x["content"] for x in json.loads(definition)["added_tokens"]]
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.words, self.chunks = _Known(self._word), _Known(self._chunk)

    def _word(self, word: str) -> bytes:
        shown = word if word.isascii() else self.level.pre_tokenize_str(word)[0][0]
        return array(self.type.char, [x.id for x in self.model.tokenize(shown)]).tobytes()

    def _is_plain(self, text: str) -> bool:
        return bool(_PLAIN.fullmatch(text)) and not any(x in text for x in self.special)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, _SPLIT.findall(text.lower())))

    def _chunk(self, chunk: str) -> bytes:
        if self._is_plain(chunk):
            return self._plain(chunk)
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, self.type).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text."""
        self.words.forget()
        self.chunks.forget()
        text = text or ""
        if self._is_plain(text):
            return np.frombuffer(self._plain(text), self.type)
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" "))), self.type)


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(definition)


class _Writer:
    """One file: ids go in, batches of full sequences come out."""

    def __init__(self, folder: str, kind: np.dtype, length: int):
        self.file, self.length, self.kind = f"{folder}/{uuid.uuid4().hex}.arrow", length, kind
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length), "ends": pa.list_(pa.bool_(), length)})
        system, path = fs.FileSystem.from_uri(self.file)
        system.create_dir(path.rpartition("/")[0])
        self.sink = system.open_output_stream(path)
        self.out = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.closing: list[np.ndarray] = []
        self.doc_ids: list[int] = []
        self.held = self.total = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.closing.append(np.arange(len(ids)) == len(ids) - 1)
        self.doc_ids.append(doc_id)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BATCH_ROWS * self.length:
            self._write(self.held // self.length * self.length)

    def _write(self, n: int) -> None:
        ids, ends = np.concatenate(self.waiting), np.concatenate(self.closing)
        size = -(-n // self.length) * self.length
        columns = [np.pad(x[:n], (0, size - n)) for x in (ids, np.ones(len(ids), bool), ends)]
        for i in range(0, size, BATCH_ROWS * self.length):
            flat = [pa.array(x[i : i + BATCH_ROWS * self.length]) for x in columns]
            self.out.write(pa.record_batch([pa.FixedSizeListArray.from_arrays(x, self.length) for x in flat], schema=self.schema))
        self.waiting, self.closing, self.held = [ids[n:]], [ends[n:]], len(ids) - n

    def close(self, part: int) -> dict:
        if self.held:
            self._write(self.held)
        self.out.close()
        self.sink.close()
        return {"part": part, "file": self.file, "doc_ids": self.doc_ids, "n_tokens": self.total}


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``; returns the stored index of the files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, done = _encoder(definition), None, []
        part = 0
        for batch in batches:
            for doc_id, text, part in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part"))):
                out = out or _Writer(f"{folder}/files", encoder.type, length)
                out.add(doc_id, np.append(encoder.encode(text), encoder.type.type(end_id)))
                if out.total >= FILE_IDS:
                    done.append(out.close(part))
                    out = None
        if out:
            done.append(out.close(part))
        schema = pa.schema({"part": pa.int32(), "file": pa.string(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.int64()})
        yield pa.RecordBatch.from_pylist(done, schema)

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(write, INDEX), f"{folder}/index")


class TokenFile:
    """Random access to the sequences of one file."""

    def __init__(self, file: str):
        system, path = fs.FileSystem.from_uri(file)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path))

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``; the ids are a view of the file."""
        batch = self.reader.get_batch(i // BATCH_ROWS)
        row = batch.slice(i % BATCH_ROWS, 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document in turn, end id included."""
        open_part: list[np.ndarray] = []
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            ids, ends = batch["ids"].flatten().to_numpy(), batch["ends"].flatten().to_numpy(zero_copy_only=False)
            at = 0
            for end in (np.flatnonzero(ends) + 1).tolist():
                yield np.concatenate([*open_part, ids[at:end]]) if open_part else ids[at:end]
                open_part, at = [], end
            open_part.append(ids[at:])


def documents_in_files(index: DataFrame) -> DataFrame:
    """Read the files back: per document its place in the stream of all ids, its length and a checksum.

    ``start`` counts the ids of all earlier documents, ``ids_crc32`` is taken over the ids
    as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, doc_ids in zip(batch["file"].to_pylist(), batch["doc_ids"]):
                doc_ids = np.asarray(doc_ids.values)
                found = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in TokenFile(file).documents()]
                if len(found) != len(doc_ids):
                    raise ValueError(f"{file} holds {len(found)} documents, its index {len(doc_ids)}")
                n, crc = np.array(found, np.int64).T
                yield pa.record_batch({"doc_id": doc_ids, "within": np.cumsum(n) - n, "n_tokens": n, "ids_crc32": crc, "file": pa.array([file] * len(n))})

    earlier = Window.orderBy("part", "first").rowsBetween(Window.unboundedPreceding, -1)
    sizes = index.select("part", F.col("doc_ids")[0].alias("first"), "file", "n_tokens")  # one row per file
    places = sizes.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    files = index.select("file", "doc_ids").repartition(max(1, index.count()), "file")
    rows = files.mapInArrow(read, "doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint, file string")
    return rows.join(places, "file").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
