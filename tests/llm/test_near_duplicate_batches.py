"""Texts reach Python workers in small batches."""

import pyarrow as pa
import pytest

from threadline.llm import decontamination, jobs, lattice
from threadline.llm import near_duplicates as N

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_texts_are_sent_in_small_batches(spark, monkeypatch):
    before, seen, settle = spark.conf.get(ROWS), [], N.settle

    def noted(df):
        seen.append(int(spark.conf.get(ROWS)))
        return settle(df)

    monkeypatch.setattr(N, "settle", noted)
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "another text of other words")], "doc_id bigint, text string")
    groups = N.near_duplicate_groups(docs)
    assert spark.conf.get(ROWS) == before and seen and max(seen) <= 2 * N.BLOCK
    assert sorted(map(tuple, groups.collect())) == [(1, 1), (2, 1), (3, 3)]


def test_words_are_counted_and_encoded_in_small_batches(spark, monkeypatch):
    before, seen, settle = spark.conf.get(ROWS), [], lattice.settle

    def noted(df):
        seen.append(int(spark.conf.get(ROWS)))
        return settle(df)

    monkeypatch.setattr(lattice, "settle", noted)
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id bigint, text string")
    encoded = lattice.encode(docs, jobs.pieces(), with_text=True)
    assert spark.conf.get(ROWS) == before and seen and max(seen) <= lattice.BATCH_ROWS
    assert sorted((r["doc_id"], r["text"]) for r in encoded.collect()) == [(1, "one two three"), (2, "")]


def test_every_stage_of_the_corpus_pipeline_runs_in_small_batches(spark, monkeypatch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    before, seen, settle = spark.conf.get(ROWS), [], corpus_pipeline.settle

    def noted(df):
        seen.append(int(spark.conf.get(ROWS)))
        return settle(df)

    monkeypatch.setattr(corpus_pipeline, "settle", noted)
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id bigint, text string")
    encoded = dict(corpus_pipeline.STAGES)["encoding"](spark, docs, "no tables needed")
    assert spark.conf.get(ROWS) == before and seen and max(seen) <= corpus_pipeline.BATCH_ROWS
    assert sorted((r["doc_id"], r["text"]) for r in encoded.collect()) == [(1, "one two three"), (2, "")]


def test_windows_of_long_items_are_embedded_fewer_at_a_time(monkeypatch):
    sizes, embed = [], decontamination.embed

    def noted(words, starts, stops, steps, walk):
        sizes.append(steps * len(starts))
        return embed(words, starts, stops, steps, walk)

    item = " ".join(f"w{i}" for i in range(200))
    searcher = decontamination.Searcher([item])
    monkeypatch.setattr(decontamination, "embed", noted)
    monkeypatch.setattr(decontamination, "WINDOW_WORDS", 6_000)
    found = list(searcher.find(pa.array([f"before {item} after", "other words"])))
    assert found == [(0, 0, 1.0, 201)]
    assert len(sizes) > decontamination.WALKS and max(sizes) <= 6_000
