"""One job per operator, over the tables of a folder.

Models that are judged on rows they have not seen learn from a part of the documents chosen
by a checksum of the id; ``held_out`` marks the others.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm import (
    class_model,
    decontamination,
    language,
    lattice,
    near_duplicates,
    phrases,
    sharding,
    token_counts,
    token_files,
    top_products,
    toxicity,
    url_reputation,
)
from threadline.llm.pieces import Pieces, load_pieces
from threadline.runtime import new_run_dir, table_path

#: The host and path rules that go before a host's reputation.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> Path:
    """A vocabulary file in the folder that TOKENIZER_DIR names; only the driver reads it."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def pieces() -> Pieces:
    return load_pieces(str(_tokenizer("piece_bpe_32k.model")))


def _fold(of: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as files of token ids, read them back and report each document's place and checksum."""
    definition = _tokenizer("word_bpe_49k.json").read_text()
    index = token_files.write_token_files(_table(spark, tables_dir, "documents"), new_run_dir(spark, "token-files"), definition, end_id=2)
    return token_files.documents_in_files(index)


def run_url_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's url by rules, else by the quality labels that pages of its host have got."""
    outcomes = _table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return url_reputation.judge_urls(_table(spark, tables_dir, "pages"), outcomes, URL_RULES)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), pieces())


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").filter(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_class_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model learnt from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").select(F.col("doc_id").cast("bigint"), (_fold(7) == 2).alias("held_out"), "text")
    model, others = class_model.train(docs.filter(~F.col("held_out")).select("text"))
    return class_model.score(docs, model, others)


def run_lattice_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into piece ids and decode them again."""
    return lattice.encode(_table(spark, tables_dir, "documents"), pieces(), with_text=True)


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark's items in all documents."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = top_products.quantized(_table(spark, tables_dir, "embeddings"), 256)
    return top_products.top_products(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell the language of every document, learning from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify(docs, language.learn(docs.filter(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "phrase_bytes")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def run_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards in a shuffled order."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    none = F.lit(None).cast("int").alias("grown_shard")
    return sharding.deal(docs, ["doc_id"], 16).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", none, "row_number")


def run_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, among phrases that occur 30 times."""
    return phrases.collocations(phrases.frequent_phrases(_table(spark, tables_dir, "documents"), 30), 2000)
