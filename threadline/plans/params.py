"""Choosing job parameters from the tables themselves.

Each lookup returns one small value (a list id, a round number, a query
text) to the driver; the data itself never leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.functions.text import tokens
from threadline.sources.frontier_files import seed_list_status


def newest_list_id(seed_lists: DataFrame, statuses=("valid",), skip: int = 0) -> str | None:
    """Id of the most recently written frontier file with one of ``statuses``."""
    rows = (
        seed_list_status(seed_lists)
        .where(F.col("status").isin(*statuses))
        .orderBy(F.desc("written_at"), F.desc("list_id"))
        .select("list_id")
        .limit(skip + 1)
        .collect()
    )
    return rows[skip]["list_id"] if len(rows) > skip else None


def first_list_id(seed_lists: DataFrame) -> str | None:
    """The smallest id of a frontier file that holds names."""
    return seed_list_status(seed_lists).where("status = 'valid'").agg(F.min("list_id")).first()[0]


def newest_any_list_id(seed_lists: DataFrame) -> str | None:
    """Id of the most recently written frontier file, whatever its body."""
    row = seed_lists.orderBy(F.desc("written_at"), F.desc("list_id")).select("list_id").first()
    return row["list_id"] if row else None


def latest_log_round(author_log: DataFrame) -> int:
    """The highest round number in the author-cache log (0 if empty)."""
    row = author_log.agg(F.max("round_no").alias("r")).first()
    return int(row["r"]) if row and row["r"] is not None else 0


def most_asked_query(requests: DataFrame) -> str:
    """The request text asked most often among texts that hold a token."""
    row = (
        requests.where(F.size(tokens(F.col("query_text"))) > 0)
        .groupBy("query_text")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("query_text"))
        .first()
    )
    return row["query_text"] if row else ""


def feed_seeds(seed_feed: DataFrame) -> DataFrame:
    """Distinct seed names of the feed, exactly as typed."""
    return seed_feed.select("community").distinct()
