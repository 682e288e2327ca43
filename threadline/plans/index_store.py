"""A search index that is kept current as crawl rounds land.

The index grows by batches.  A batch holds the documents that a round added or improved, their
postings, and what they change in the term and corpus statistics.  Nothing stored is ever
rewritten: a document that replaces an earlier one names the batch that holds it, and readers
leave out the postings of that copy.  So a round costs as much as it changes, however
large the index is.

The folder has ``documents``, ``postings`` and ``terms``, each split by ``batch``, and
``commits``, one row per finished batch with its share of the corpus statistics.  A batch without a commit
does not count and is written again by the next round.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.text import document_text, tokens
from threadline.operators.search import DOC_COLUMNS, SearchIndex, build_index, index_documents
from threadline.runtime import broadcast_if_small, read_if_present, settle

#: Largest number of ids sent to every task to find the stored copies of a round's documents.
BROADCAST_IDS = 1_000_000

_DOCUMENTS = (
    "id string, title string, url string, community string, author string, score bigint, selftext string,"
    " length bigint, round int, change string, old_batch int, old_length bigint, batch int"
)
_POSTINGS = "term string, id string, tf bigint, dl bigint, score bigint, first_term boolean, batch int"
_TERMS = "term string, df bigint, batch int"
_COMMITS = "n_docs bigint, length bigint, batch int"


def _tokens() -> F.Column:
    return tokens(document_text(F.col("title"), F.col("selftext")))


class IndexStore:
    """The stored index in folder ``path``, which a first round creates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame:
        stored = read_if_present(self.spark, f"{self.path}/commits")
        return self.spark.createDataFrame([], _COMMITS) if stored is None else stored

    def batches(self) -> list[int]:
        """Numbers of the finished batches, one per round that changed something."""
        return sorted(r["batch"] for r in self._commits().select("batch").collect())

    def _table(self, name: str, schema: str, batches: list[int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").where(F.col("batch").isin(batches))

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/batch={batch}")

    def apply_round(self, posts: DataFrame, round_no: int) -> int:
        """Add the round's new posts and those that score higher than their stored copy; returns how many.

        Other posts leave the index as it is, so applying a round again changes nothing.
        """
        done = self.batches()
        batch = max(done, default=0) + 1
        stored = self._table("documents", _DOCUMENTS, done)
        landed = settle(index_documents(posts).withColumn("length", F.size(_tokens()).cast("bigint")))
        ids = broadcast_if_small(landed.select("id"), BROADCAST_IDS)
        latest = stored.join(ids, "id", "left_semi").groupBy("id").agg(
            F.max(F.struct("batch", "length", "score")).alias("old")
        )
        better = F.col("old").isNull() | F.coalesce(F.col("score") > F.col("old.score"), F.col("score").isNotNull() & F.col("old.score").isNull())
        changed = landed.join(latest, "id", "left").where(better).select(
            *DOC_COLUMNS, "length", F.lit(round_no).cast("int").alias("round"),
            F.when(F.col("old").isNull(), "added").otherwise("replaced").alias("change"),
            F.col("old.batch").alias("old_batch"), F.col("old.length").alias("old_length"),
        )
        self._write(changed, "documents", batch)
        new = self._table("documents", _DOCUMENTS, [batch])
        sums = new.agg(
            F.count(F.lit(1)).alias("changes"),
            F.sum((F.col("length") > 0).cast("bigint") - F.coalesce((F.col("old_length") > 0).cast("bigint"), F.lit(0))).alias("n_docs"),
            F.sum(F.col("length") - F.coalesce("old_length", F.lit(0))).alias("length"),
            F.collect_set("old_batch").alias("old_batches"),
        ).first()
        if not sums["changes"]:
            return 0
        self._write(build_index(new).postings.sortWithinPartitions("term", "id"), "postings", batch)
        counts = self._table("postings", _POSTINGS, [batch]).select("term", F.lit(1).alias("n"))
        if sums["old_batches"]:
            counts = counts.union(self._replaced_terms(new, sums["old_batches"]))
        self._write(counts.groupBy("term").agg(F.sum("n").alias("df")).where("df <> 0"), "terms", batch)
        self._write(self.spark.createDataFrame([(sums["n_docs"], sums["length"])], "n_docs bigint, length bigint"), "commits", batch)
        return sums["changes"]

    def _replaced_terms(self, new: DataFrame, old_batches: list[int]) -> DataFrame:
        """``term, -1`` for each distinct term of the copies that ``new`` replaces; only their batches are read."""
        gone = new.where("old_batch is not null").select("id", F.col("old_batch").alias("batch"))
        copies = self._table("documents", _DOCUMENTS, old_batches).join(broadcast_if_small(gone, BROADCAST_IDS), ["id", "batch"], "left_semi")
        return copies.select(F.explode(F.array_distinct(_tokens())).alias("term"), F.lit(-1).alias("n"))

    def changes(self) -> DataFrame:
        """``round, id, change, score`` of every document added or replaced."""
        return self._table("documents", _DOCUMENTS, self.batches()).select("round", "id", "change", "score")

    def index(self) -> SearchIndex:
        """The index as searches read it: current copies only."""
        done = self.batches()
        documents = self._table("documents", _DOCUMENTS, done)
        gone = documents.where("old_batch is not null").select("id", F.col("old_batch").alias("batch"))
        gone = broadcast_if_small(gone, BROADCAST_IDS)
        current = lambda df: df.join(gone, ["id", "batch"], "left_anti")
        terms = self._table("terms", _TERMS, done).groupBy("term").agg(F.sum("df").alias("df")).where("df > 0")
        stats = self._commits().agg(
            F.coalesce(F.sum("n_docs"), F.lit(0)).alias("n_docs"), F.sum("length").alias("length")
        ).select("n_docs", F.try_divide(F.col("length").cast("double"), F.col("n_docs")).alias("avgdl"))
        postings = current(self._table("postings", _POSTINGS, done))
        return SearchIndex(
            postings.select("term", "id", "tf", "dl", "score", "first_term"), terms, stats, current(documents).select(*DOC_COLUMNS)
        )

    def compact(self, new_path: str) -> "IndexStore":
        """Write the current copies as a single batch to ``new_path``, which must not exist yet; its log starts with them."""
        index, new = self.index(), IndexStore(self.spark, new_path)
        if read_if_present(self.spark, new.path + "/documents") is not None:
            raise ValueError(f"{new_path} already holds an index")
        rounds = self._table("documents", _DOCUMENTS, self.batches()).groupBy("id").agg(F.max("round").alias("round"))
        documents = index.documents.withColumn("length", F.size(_tokens()).cast("bigint")).join(rounds, "id")
        new._write(documents.withColumn("change", F.lit("added")), "documents", 1)
        new._write(index.postings.repartitionByRange("term", "id").sortWithinPartitions("term", "id"), "postings", 1)
        new._write(index.terms.orderBy("term"), "terms", 1)
        new._write(self._commits().agg(F.sum("n_docs").alias("n_docs"), F.sum("length").alias("length")), "commits", 1)
        return new
