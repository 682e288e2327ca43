"""Deal rows into shards in a shuffled order that can be computed from a row's number.

Rows are numbered from 0 in a given order.  A Feistel network permutes the numbers: a number
is a pair of digits, and in turn one digit moves by a keyed hash of the other.  The digits'
ranges multiply to slightly more than the number of rows; a number that lands above the last
row is permuted again until it does not (cycle walking), so rows map to places one to one.
Place ``p`` is slot ``p // shards`` of shard ``p % shards``: shards differ by at most one row,
and a trainer can tell where a row went from its number, the seed and the two counts alone.

Equal rows are interchangeable.  Rows whose order columns are null come first.  No rows give no rows.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.ordering import numbered

#: Turns of the network; four already make a sound permutation of a good keyed hash.
TURNS = 6


def _permute(number: Column, low: int, high: int, seed: int) -> Column:
    """Another number below ``low * high``, a different one for each."""

    def turn(digits: Column, i: Column) -> Column:
        moved = digits["a"] + F.pmod(F.xxhash64(F.lit(seed), i, digits["b"]), F.when(i % 2 == 0, low).otherwise(high))
        return F.struct(digits["b"].alias("a"), F.pmod(moved, F.when(i % 2 == 0, low).otherwise(high)).alias("b"))

    rest = F.pmod(number, F.lit(low))
    digits = F.struct(rest.alias("a"), ((number - rest) / low).cast("bigint").alias("b"))
    turns = F.array(*[F.lit(i) for i in range(TURNS)])
    return F.aggregate(turns, digits, turn, lambda x: x["a"] + x["b"] * low)


def _digits(rows: int) -> tuple[int, int]:
    """The ranges of the two digits, with fewer than ``low`` numbers to spare."""
    low = max(isqrt(rows), 1)
    return low, -(-rows // low)


def _walks(spark: SparkSession, rows: int, seed: int) -> int:
    """How often a number above the last row is permuted, at most, until it is below.

    There are fewer such numbers than the square root of ``rows``; all are tried.
    """
    low, high = _digits(rows)
    above, steps = spark.range(rows, low * high), 0
    while not above.isEmpty():
        above = above.select(_permute(F.col("id"), low, high, seed).alias("id")).filter(F.col("id") >= rows)
        steps += 1
    return steps


def place_of(number: Column, rows: int, seed: int, walks: int) -> Column:
    """The place of row ``number`` among ``rows``; ``walks`` is the longest walk (see :func:`deal`)."""
    low, high = _digits(rows)
    first = _permute(number, low, high, seed)
    if not walks:
        return first
    again = F.array(*[F.lit(i) for i in range(walks)])
    return F.aggregate(again, first, lambda at, _: F.when(at < rows, at).otherwise(_permute(at, low, high, seed)))


def deal(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot``; columns of these names are replaced.

    Rows are numbered by the columns ``order`` and then by a hash of all columns.  What
    repeats is spread over the tasks of the sort, as its order does not matter.
    """
    whole = rows.drop("row_number", "shard", "slot")
    keyed = whole.select(
        F.struct(*[F.col(f"`{c}`") for c in whole.columns]).alias("row"),
        *[F.col(f"`{c}`").alias(f"order_{i}") for i, c in enumerate(order)],
        F.xxhash64(*[F.col(f"`{c}`") for c in whole.columns]).alias("content"),
        F.monotonically_increasing_id().alias("spread"),
    )
    lines = numbered(keyed, *[c for c in keyed.columns if c != "row"])
    count = lines.count()
    number = F.col("line_no") - 1
    place = place_of(number, count, seed, _walks(rows.sparkSession, count, seed)) if count else number
    placed = lines.select("row", number.alias("row_number"), place.alias("place"))
    shard = F.col("place") % shards
    return placed.select(
        *[F.col(f"row.`{c}`") for c in whole.columns], "row_number",
        shard.cast("int").alias("shard"), ((F.col("place") - shard) / shards).cast("bigint").alias("slot"),
    )
