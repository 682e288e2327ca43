"""Prepare a corpus for training: filter by language and toxicity, drop near-duplicates and benchmark leaks, encode.

Each stage works on all that the one before kept and stores its result, so
a lost executor costs no more than the stage it was busy with.  Texts go to Python workers in
small batches, since an executor holds a batch twice and keeps the memory from one stage to the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm import decontamination, jobs, language, lattice, near_duplicates, toxicity
from threadline.runtime import broadcast_if_small, rows_per_batch, settle, table_path

#: Ids of documents to drop that may be sent to every task, 8 bytes each.
SENT_IDS = 1_000_000
#: Texts that a task and its Python worker hold at once.
BATCH_ROWS = 1_024

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _stored(stage: Stage) -> Stage:
    """``stage`` computed in small batches, its result read from the stored files."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with rows_per_batch(spark, BATCH_ROWS):
            return settle(stage(spark, docs, sf_dir))

    return run_stage


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows of ``ids``; rows without an id stay."""
    return docs.join(broadcast_if_small(settle(ids.select("doc_id").distinct()), SENT_IDS), "doc_id", "left_anti").select(docs.columns)


@_stored
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    return language.keep_known(docs, language.learn(docs))


@_stored
def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are not toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.keep_harmless(docs, toxicity.train(docs, labels))


@_stored
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return _without(docs, groups.filter("doc_id <> group_id"))


@_stored
def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


@_stored
def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, and the text they decode to."""
    return lattice.encode(docs, jobs.pieces(), with_text=True)


STAGES = [
    ("language", known_languages),
    ("toxicity", harmless),
    ("near_duplicates", one_of_each),
    ("decontamination", free_of_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
    return docs
