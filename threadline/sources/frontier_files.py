"""Frontier files: each one JSON document meant to be an array of names.

A file is *valid* when its body, allowing surrounding white space, is a
JSON array of one or more strings, *empty* when it is ``[]`` and *corrupt*
otherwise (truncated, not JSON, an object, ``null``, a bare string, blank,
or an array holding anything but strings).

Which names a round processes follows a precedence rule: the given file
when it exists (its names if it is an array of strings, else the default
list), otherwise a shared fallback file when that is an array, otherwise
the default list.  A valid ``[]`` yields nothing, not the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.functions.json_text import first_value, is_single_value, value_kind

#: Leading or trailing white space in a name.
PADDED_PATTERN = r"^\s|\s$"


def seed_list_status(seed_lists: DataFrame) -> DataFrame:
    """``list_id, written_at, status, names`` for every stored frontier file.

    ``names`` holds the decoded names, repeats kept, and is null unless the
    file is valid or empty.
    """
    v = first_value(F.col("body"))
    elements = F.try_variant_get(v, "$", "array<variant>")
    usable = (
        is_single_value(F.col("body"))
        & (value_kind(v) == "ARRAY")
        & F.forall(elements, lambda x: F.schema_of_variant(x) == "STRING")
    )
    names = F.transform(elements, lambda x: F.variant_get(x, "$", "string"))
    checked = seed_lists.select(
        "list_id", "written_at", F.coalesce(usable, F.lit(False)).alias("_ok"), names.alias("_names")
    )
    status = (
        F.when(~F.col("_ok"), F.lit("corrupt"))
        .when(F.size("_names") == 0, F.lit("empty"))
        .otherwise(F.lit("valid"))
    )
    return checked.select(
        "list_id", "written_at", status.alias("status"),
        F.when(F.col("_ok"), F.col("_names")).alias("names"),
    )


def seed_list_validation(seed_lists: DataFrame) -> DataFrame:
    """Status and name counts of every stored frontier file."""
    st = seed_list_status(seed_lists)
    valid = F.col("status") == "valid"
    zero = F.lit(0).cast("bigint")
    padded = F.size(F.filter("names", lambda n: n.rlike(PADDED_PATTERN)))
    return st.select(
        "list_id",
        "status",
        F.when(valid, F.size("names").cast("bigint")).otherwise(zero).alias("n_names"),
        F.when(valid, F.size(F.array_distinct("names")).cast("bigint")).otherwise(zero).alias("n_distinct"),
        F.when(valid, padded.cast("bigint")).otherwise(zero).alias("padded"),
    )


def choose_frontier(
    seed_lists: DataFrame,
    list_id: str,
    fallback_id: str | None = None,
    default: Sequence[str] = (),
) -> DataFrame:
    """One row ``source, names``: which file (or the default) supplies the
    frontier, by the precedence rule, and its names.

    ``source`` is ``'list'``, ``'fallback'`` or ``'default'``.  Only the one
    or two named files are read into the decision row.
    """
    wanted = [list_id] + ([fallback_id] if fallback_id is not None else [])
    st = seed_list_status(seed_lists.where(F.col("list_id").isin(wanted)))
    is_list = F.col("list_id") == F.lit(list_id)
    is_fallback = F.col("list_id") == F.lit(fallback_id) if fallback_id is not None else F.lit(False)
    ok = F.col("status").isin("valid", "empty")
    decision = st.agg(
        F.max(is_list.cast("int")).alias("has_list"),
        F.max(F.when(is_list & ok, 1)).alias("list_ok"),
        F.first(F.when(is_list & ok, F.col("names")), ignorenulls=True).alias("list_names"),
        F.max(F.when(is_fallback & ok, 1)).alias("fallback_ok"),
        F.first(F.when(is_fallback & ok, F.col("names")), ignorenulls=True).alias("fallback_names"),
    )
    default_names = F.array(*[F.lit(n) for n in default]).cast("array<string>")
    has_list = F.coalesce(F.col("has_list"), F.lit(0)) == 1
    source = (
        F.when(has_list & (F.col("list_ok") == 1), F.lit("list"))
        .when(~has_list & (F.col("fallback_ok") == 1), F.lit("fallback"))
        .otherwise(F.lit("default"))
    )
    names = (
        F.when(source == "list", F.col("list_names"))
        .when(source == "fallback", F.col("fallback_names"))
        .otherwise(default_names)
    )
    return decision.select(source.alias("source"), names.alias("names"))


def load_frontier(
    seed_lists: DataFrame,
    list_id: str,
    fallback_id: str | None = None,
    default: Sequence[str] = (),
) -> DataFrame:
    """The frontier by the precedence rule: one row per distinct name."""
    chosen = choose_frontier(seed_lists, list_id, fallback_id, default)
    return chosen.select(F.explode("names").alias("community")).distinct()


def frontier_document(names: DataFrame) -> DataFrame:
    """One row whose ``names`` is the sorted array of distinct names."""
    return names.agg(
        F.coalesce(F.array_sort(F.collect_set("community")), F.array().cast("array<string>")).alias("names")
    )


def write_frontier_file(names: DataFrame, path: str, format: str = "json") -> DataFrame:
    """Replace the stored frontier with a sorted array of distinct names.

    ``json`` writes the single JSON document that other tools read;
    ``parquet`` writes a table of names, the form that scales.
    """
    if format == "json":
        doc = frontier_document(names)
        doc.select(F.to_json("names").alias("value")).coalesce(1).write.mode("overwrite").text(path)
        return doc
    names.select("community").distinct().orderBy("community").write.mode("overwrite").parquet(path)
    return frontier_document(names.sparkSession.read.parquet(path))


def read_frontier_file(spark, path: str) -> DataFrame:
    """A frontier written by :func:`write_frontier_file` in JSON form."""
    body = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))
    docs = body.select(F.lit("stored").alias("list_id"), F.lit(None).cast("timestamp_ntz").alias("written_at"), "body")
    return load_frontier(docs, "stored")
