"""Connected components of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.runtime import settle


def components(links: DataFrame) -> DataFrame:
    """The smallest member ``root`` of the component of every ``node`` in ``links`` (a, b).

    Each round joins every node to its smallest neighbour, if that is smaller, and
    replaces the nodes in the links by what they were joined to.  At least about half of
    the nodes go in a round, so few rounds are needed, whatever the shape.
    """
    links = settle(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")))
        new = joined.select(F.col("node").alias("root"), F.col("root").alias("_root"))
        roots = joined if roots is None else settle(roots.join(new, "root", "left").select("node", F.coalesce("_root", "root").alias("root")))
        for end in ("a", "b"):
            links = links.join(joined.select(F.col("node").alias(end), F.col("root").alias(f"_{end}")), end).drop(end).withColumnRenamed(f"_{end}", end)
        links = settle(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
