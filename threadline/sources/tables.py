"""Reading the input tables with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadline.runtime import table_path
from threadline.schemas import SUBMISSIONS, TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named input table from a folder of Parquet tables."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_submissions(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The submissions archive, Parquet or JSON Lines, with its declared schema."""
    return spark.read.schema(SUBMISSIONS).format(format).load(path)
