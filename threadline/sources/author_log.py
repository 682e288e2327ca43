"""The author-history cache log: one ``{author, communities}`` record per
author per round, appended by each round.

Reading it back gives one entry per author: the record of the earliest
round wins, and among records of that round the smallest list (element by
element, a prefix before its extensions).  An empty list is a real entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.schemas import AUTHOR_LOG


def load_author_cache(author_log: DataFrame) -> DataFrame:
    """One ``author, communities`` row per distinct author."""
    best = author_log.groupBy("author").agg(
        F.min(F.struct("round_no", "communities")).alias("_first")
    )
    return best.select("author", F.col("_first.communities").alias("communities"))


def cache_records(histories: DataFrame, round_no: int) -> DataFrame:
    """Log records for a round's fresh histories (``[]`` never null)."""
    return histories.select(
        "author",
        F.lit(round_no).cast("int").alias("round_no"),
        F.coalesce(F.col("communities"), F.array().cast("array<string>")).alias("communities"),
        F.localtimestamp().alias("logged_at"),
    )


def write_author_cache_log(histories: DataFrame, path: str, round_no: int, format: str = "parquet") -> str:
    """Append a round's records under the round's own folder of the log."""
    out = f"{path.rstrip('/')}/round={round_no:03d}"
    records = cache_records(histories, round_no)
    if format == "json":
        records.write.mode("overwrite").json(out, ignoreNullFields=False)
    else:
        records.write.mode("overwrite").parquet(out)
    return out


def read_author_cache_log(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Every record of a cache log written by :func:`write_author_cache_log`."""
    fields = ("author", "round_no", "communities", "logged_at")
    if format == "json":
        df = spark.read.schema(AUTHOR_LOG).json(f"{path.rstrip('/')}/round=*")
    else:
        df = spark.read.schema(AUTHOR_LOG).parquet(f"{path.rstrip('/')}/round=*")
    return df.select(*fields)
