"""Set operations on community names: what is pending, what was visited,
and what a round discovers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pending_frontier(frontier: DataFrame, visited: DataFrame) -> DataFrame:
    """Frontier names not yet visited (exact match)."""
    return frontier.select("community").distinct().join(
        visited.select("community"), "community", "left_anti"
    )


def mark_visited(visited: DataFrame, processed: DataFrame) -> DataFrame:
    """The visited set plus every processed community, even without posts."""
    return visited.select("community").unionByName(processed.select("community")).distinct()


def discover_communities(fresh_histories: DataFrame, visited: DataFrame) -> DataFrame:
    """Distinct communities named in fresh histories and not yet visited."""
    named = fresh_histories.select(F.explode("communities").alias("community")).distinct()
    return named.join(visited.select("community"), "community", "left_anti")


def fresh_log_entries(author_log: DataFrame, round_no: int) -> DataFrame:
    """Records of round ``round_no`` whose author has no earlier record."""
    earlier = author_log.where(F.col("round_no") < round_no).select("author")
    return author_log.where(F.col("round_no") == round_no).join(earlier, "author", "left_anti")
