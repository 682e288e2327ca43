"""Line numbers for sorted outputs without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.runtime import settle


def with_line_numbers(df: DataFrame, *order_cols: str) -> DataFrame:
    """``df`` sorted by ``order_cols`` with ``line_no`` counted from 1."""
    return numbered(df, *order_cols).orderBy("line_no")


def numbered(df: DataFrame, *order_cols: str) -> DataFrame:
    """``df`` in any order, with each row's place by ``order_cols`` as ``line_no``.

    A global window would pull every row into one partition.  Instead the
    rows are range-sorted, each row is tagged with its partition and its
    position inside it, and the tagged frame is stored once so both passes
    read the same tags.  Per-partition row counts (one row per
    partition) then give each partition's starting offset.
    """
    tagged = settle(
        df.orderBy(*order_cols).select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + local + 1).alias("line_no"), *df.columns
    )
