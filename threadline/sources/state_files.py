"""State that a crawler keeps in single JSON documents, for taking over a stopped crawl.

The author cache is one object from author to recent communities, the visited set
one array of names and the frontier another.  A missing, blank or corrupt author or
visited file counts as empty, so that the others still load; :func:`file_report` tells
which ones were not usable.  A document is parsed whole by one task, which is why a
running crawl keeps its state in tables and logs instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.json_text import first_value, line_status
from threadline.runtime import materialize
from threadline.schemas import AUTHOR_CACHE, COMMUNITIES
from threadline.sources.frontier_files import load_frontier


def _document(spark: SparkSession, path: str) -> DataFrame | None:
    """One row with the ``body`` of a file, or None if there is no such file."""
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return text.agg(F.coalesce(F.first("value"), F.lit("")).alias("body"))


def _usable(kind: str) -> Column:
    return line_status(F.col("body"), kind, None) == "ok"


def read_author_file(spark: SparkSession, path: str) -> DataFrame:
    """``author, communities`` of an author file; a value that is no list counts as ``[]``."""
    found = _document(spark, path)
    if found is None:
        return spark.createDataFrame([], AUTHOR_CACHE)
    entries = F.try_variant_get(first_value(F.col("body")), "$", "map<string,variant>")
    communities = F.coalesce(F.try_variant_get("value", "$", "array<string>"), F.array().cast("array<string>"))
    return found.where(_usable("OBJECT")).select(F.explode(entries)).select(F.col("key").alias("author"), communities.alias("communities"))


def read_visited_file(spark: SparkSession, path: str) -> DataFrame:
    """The distinct names of a visited file; elements that are no strings are skipped."""
    found = _document(spark, path)
    if found is None:
        return spark.createDataFrame([], COMMUNITIES)
    elements = F.try_variant_get(first_value(F.col("body")), "$", "array<variant>")
    names = found.where(_usable("ARRAY")).select(F.explode(elements).alias("name")).where(F.schema_of_variant("name") == "STRING")
    return names.select(F.variant_get("name", "$", "string").alias("community")).distinct()


def read_frontier_files(spark: SparkSession, given: str, shared: str | None = None, default: Sequence[str] = ()) -> DataFrame:
    """The frontier by the precedence rule over files: the given one, else the shared one, else ``default``."""
    files = {"given": _document(spark, given), "shared": _document(spark, shared) if shared else None}
    lists = spark.createDataFrame([], "list_id string, written_at timestamp_ntz, body string")
    for name, found in files.items():
        if found is not None:
            lists = lists.unionByName(found.withColumn("list_id", F.lit(name)), allowMissingColumns=True)
    return load_frontier(lists, "given", "shared", default)


def file_report(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """``path, status`` of files given with the JSON type each must hold: ``ok``, ``missing`` or what is wrong."""
    report = spark.createDataFrame([], "path string, status string")
    for path, kind in files.items():
        found = _document(spark, path)
        row = spark.range(1).select(F.lit("missing").alias("status")) if found is None else found.select(line_status(F.col("body"), kind, None).alias("status"))
        report = report.unionByName(row.withColumn("path", F.lit(path)))
    return report


def import_state(
    spark: SparkSession, run_dir: str, author_file: str, visited_file: str, frontier_file: str, shared_file: str | None = None, default: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Store a crawler's state files as tables ``author``, ``visited``, ``frontier`` and ``report`` below ``run_dir``."""
    kinds = {author_file: "OBJECT", visited_file: "ARRAY", frontier_file: "ARRAY"} | ({shared_file: "ARRAY"} if shared_file else {})
    tables = {
        "author": read_author_file(spark, author_file),
        "visited": read_visited_file(spark, visited_file),
        "frontier": read_frontier_files(spark, frontier_file, shared_file, default),
        "report": file_report(spark, kinds),
    }
    return {name: materialize(table, f"{run_dir}/{name}") for name, table in tables.items()}
