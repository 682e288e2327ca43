"""The visited-communities log: one JSON string per line, appended per round.

Folding the log skips blank lines, values that are not strings and text
that is not exactly one JSON value; escapes decode, so ``"\\u0041"`` is
``A``.  Names are exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.functions.json_text import first_value, line_status
from threadline.functions.ordering import with_line_numbers

#: Reasons a visited-log line is skipped.
REJECT_REASONS = ("blank", "not_string", "not_json")


def parse_visited_lines(lines: DataFrame) -> DataFrame:
    """Adds ``status`` (``'ok'`` or a reason) and the decoded ``community``."""
    return lines.select(
        "*",
        line_status(F.col("line"), "STRING", None).alias("status"),
        F.try_variant_get(first_value(F.col("line")), "$", "string").alias("_name"),
    ).withColumn("community", F.when(F.col("status") == "ok", F.col("_name"))).drop("_name")


def load_visited(lines: DataFrame) -> DataFrame:
    """The visited set: one row per distinct decoded name."""
    return (
        parse_visited_lines(lines)
        .where(F.col("status") == "ok")
        .select("community")
        .distinct()
    )


def visited_line_rejects(lines: DataFrame) -> DataFrame:
    """Visited-log lines that the fold skips, with the reason."""
    return (
        parse_visited_lines(lines)
        .where(F.col("status") != "ok")
        .select("file", "line_no", F.col("status").alias("reason"), "line")
    )


def visited_json(name: F.Column) -> F.Column:
    """A community name as one JSON string."""
    return F.to_json(name.cast("variant"))


def write_visited_log(names: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write distinct names as JSON strings, sorted in binary string order.

    The log is a folder whose part files, taken in name order, hold the
    lines in order; ``mode`` is ``append`` for a round's log and
    ``overwrite`` for a compacted one.  Returns ``line_no, community``
    with ``line_no`` counted from 1 in that order.
    """
    ordered = names.select("community").distinct().orderBy("community")
    ordered.select(visited_json(F.col("community")).alias("value")).write.mode(mode).text(path)
    return with_line_numbers(ordered, "community")


def read_visited_log(spark, path: str) -> DataFrame:
    """Visited-log files under ``path`` as ``file, line_no, line`` rows."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
