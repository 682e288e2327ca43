"""Streaming jobs: shard ingestion, visited set, author cache, search
requests and seed expansion.

Each ``start_*`` function starts a streaming query over a source stream
and returns it; each ``read_*`` function reads the accumulated result.
The ``run_*`` functions take a folder of input tables, stream a table
from it with an ``availableNow`` trigger, wait for the stream to drain
and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadline.operators import search as S
from threadline.plans import crawl as C
from threadline.plans import jobs as J
from threadline.runtime import new_run_dir, read_if_present, table_path
from threadline.schemas import AUTHOR_LOG, POST_LINES, POSTS_COLUMNS, SEARCH_REQUESTS, SEED_FEED, TABLE_SCHEMAS, VISITED_LINES
from threadline.sources import shards as SH
from threadline.sources import visited_log as VL
from threadline.sources.tables import read_table


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read_batches(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    stored = read_if_present(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*columns)


# -- shard lines -> post corpus ------------------------------------------


def start_post_shards(lines: DataFrame, corpus: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the valid records of newly landed shard lines to the corpus.

    Each micro-batch is parsed once; kept posts go to the corpus and dropped
    lines, with their reason, to the quarantine.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = SH.parse_post_lines(batch)
        staged = _batch_dir(f"{corpus}_parsed", batch_id)
        parsed.write.mode("overwrite").parquet(staged)
        back = batch.sparkSession.read.parquet(staged)
        SH.kept_posts(back).write.mode("overwrite").parquet(_batch_dir(corpus, batch_id))
        SH.rejected_lines(back).write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id))

    return _start(lines, handle, checkpoint, available_now, "post_shards")


def read_post_corpus(spark: SparkSession, corpus: str) -> DataFrame:
    cols = ["shard", "line_no"] + POSTS_COLUMNS
    schema = "shard string, line_no bigint, " + ", ".join(
        f"{c} {'bigint' if c == 'score' else 'array<string>' if c in ('inner_urls', 'author_recent_communities') else 'string'}"
        for c in POSTS_COLUMNS
    )
    return _read_batches(spark, corpus, cols, schema)


# -- visited log -> visited set --------------------------------------------


def start_visited_set(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the visited set with each name's first valid sighting.

    A stateful aggregation without a watermark keeps every name for good;
    each micro-batch emits the names whose entry changed.
    """
    parsed = VL.parse_visited_lines(lines).where(F.col("status") == "ok")
    firsts = parsed.groupBy("community").agg(F.min("written_at").alias("first_seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    writer = (
        firsts.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).queryName("visited_set")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_visited_set(spark: SparkSession, out: str) -> DataFrame:
    updates = _read_batches(spark, out, ["community", "first_seen"], "community string, first_seen timestamp_ntz")
    return updates.groupBy("community").agg(F.min("first_seen").alias("first_seen"))


# -- author log -> author cache ----------------------------------------------


def start_author_cache(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the author cache; the earliest round's record wins.

    Each micro-batch stores, per author, its best record among the batch's
    rows; a record from an earlier round arriving late still wins when the
    batches are folded, and repeated records change nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("author").agg(F.min(F.struct("round_no", "communities")).alias("entry"))
        best.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    return _start(log, handle, checkpoint, available_now, "author_cache")


def read_author_cache(spark: SparkSession, out: str) -> DataFrame:
    updates = _read_batches(
        spark, out, ["author", "entry"], "author string, entry struct<round_no:int, communities:array<string>>"
    )
    best = updates.groupBy("author").agg(F.min("entry").alias("entry"))
    return best.select("author", F.col("entry.communities").alias("communities"))


# -- search requests -> results ----------------------------------------------


def start_search_requests(index: S.SearchIndex, requests: DataFrame, out: str, checkpoint: str, k: int = 10, available_now: bool = True) -> StreamingQuery:
    """Answer search requests as they arrive against a stored index."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        S.search_batch(index, batch, k, with_details=False).write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    return _start(requests, handle, checkpoint, available_now, "search_requests")


def read_search_answers(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(
        spark, out, ["query_id", "position", "id", "final_score"],
        "query_id string, position int, id string, final_score double",
    )


# -- seed feed -> crawl --------------------------------------------------------


def start_seed_expansion(
    seeds: DataFrame,
    submissions: DataFrame,
    run_dir: str,
    checkpoint: str,
    n_posts: int = 3,
    n_submissions: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Expand seed communities as they arrive, one crawl round per batch.

    A batch adds its distinct names to the stored frontier of the next
    round and runs that round on the stored visited set and cache, so a
    visited name is never processed again.  Each batch records which round
    it ran; a replayed batch redoes that same round, overwriting it.
    """
    spark = submissions.sparkSession
    run = C.CrawlRun(spark, run_dir)
    source = C.prepare_crawl_source(submissions, run.dir, n_posts, n_submissions)
    if not run.completed_rounds():
        empty = spark.createDataFrame([], "community string")
        run.initialize(empty, None, None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        marker = f"{run.dir}/batches/batch={batch_id}"
        stored = read_if_present(spark, marker)
        recorded = stored.first() if stored is not None else None
        if recorded:
            round_no = recorded["round"]
        else:
            round_no = max(run.completed_rounds()) + 1
            spark.createDataFrame([(round_no,)], "round int").write.mode("overwrite").parquet(marker)
        run.add_to_frontier(round_no, batch.select("community").distinct())
        C.run_stored_round(run, source, round_no)

    return _start(seeds.select("community"), handle, checkpoint, available_now, "seed_expansion")


def drain_frontier(submissions: DataFrame, run_dir: str, n_posts: int = 3, n_submissions: int = 3) -> DataFrame:
    """Crawl the stored frontier until it is empty; all posts, no round."""
    posts = C.snowball_crawl(submissions, submissions.sparkSession.createDataFrame([], "community string"), run_dir, None, n_posts, n_submissions)
    return posts.select(*POSTS_COLUMNS)


# -- jobs over a folder of tables ----------------------------------------------


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder read as a file stream.

    The file source takes a folder or a glob; ``{name}.parquet`` is a glob
    that matches just the table's file (and any later files of the same
    name pattern that land there).
    """
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{{{name}}}.parquet")


def run_stream_post_shards(spark, tables_dir):
    run = new_run_dir(spark, "stream-shards")
    q = start_post_shards(stream_table(spark, tables_dir, "post_lines"), f"{run}/corpus", f"{run}/quarantine", f"{run}/checkpoint")
    q.awaitTermination()
    return read_post_corpus(spark, f"{run}/corpus")


def run_stream_visited_log(spark, tables_dir):
    run = new_run_dir(spark, "stream-visited")
    q = start_visited_set(stream_table(spark, tables_dir, "visited_lines"), f"{run}/visited", f"{run}/checkpoint")
    q.awaitTermination()
    return read_visited_set(spark, f"{run}/visited")


def run_stream_author_cache(spark, tables_dir):
    run = new_run_dir(spark, "stream-cache")
    q = start_author_cache(stream_table(spark, tables_dir, "author_log"), f"{run}/cache", f"{run}/checkpoint")
    q.awaitTermination()
    return read_author_cache(spark, f"{run}/cache")


def run_stream_search_requests(spark, tables_dir):
    run = new_run_dir(spark, "stream-search")
    index = J.archive_index(spark, tables_dir)
    q = start_search_requests(index, stream_table(spark, tables_dir, "search_requests"), f"{run}/answers", f"{run}/checkpoint")
    q.awaitTermination()
    return read_search_answers(spark, f"{run}/answers")


def run_stream_seed_expansion(spark, tables_dir):
    run = new_run_dir(spark, "stream-seeds")
    subs = read_table(spark, tables_dir, "submissions")
    q = start_seed_expansion(stream_table(spark, tables_dir, "seed_feed"), subs, f"{run}/crawl", f"{run}/checkpoint")
    q.awaitTermination()
    return drain_frontier(subs, f"{run}/crawl")
