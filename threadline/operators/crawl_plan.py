"""Choose which communities to crawl next under a budget: those that lead to the most new authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.runtime import settle

#: Communities whose authors are compared at a time.  A community has at most as many authors as
#: posts are listed for it, so the names that come together are bounded.
AHEAD = 200


def crawl_plan(authors: DataFrame, budget: int = 100) -> DataFrame:
    """``position, community, new_authors, authors`` of at most ``budget`` communities.

    ``authors`` has the distinct ``community, author`` pairs to choose from.  Each choice adds the
    most authors that no earlier one has; equal ones go by name.  Choosing ends when nothing is added.

    What a community adds can only fall with each choice.  So Spark counts what all communities
    add, and choices are made among the ``AHEAD`` best until one of the others might be
    better; then all are counted again without the authors found so far.
    """
    spark = authors.sparkSession
    pairs = settle(authors.select("community", "author"))
    plan: list[tuple[str, int]] = []
    while len(plan) < budget:
        chosen = [name for name, _ in plan]
        found = pairs.where(F.col("community").isin(chosen)).select("author").distinct()
        left = pairs.join(F.broadcast(found), "author", "left_anti") if chosen else pairs  # at most budget times the listed posts
        counts = left.groupBy("community").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "community")
        best = [(-r["n"], r["community"]) for r in counts.limit(AHEAD + 1).collect()]
        others = best[AHEAD] if len(best) > AHEAD else (0, "")
        new: dict[str, set[str]] = {name: set() for _, name in best[:AHEAD]}
        for row in left.where(F.col("community").isin(list(new))).toLocalIterator():
            new[row["community"]].add(row["author"])
        while new and len(plan) < budget:
            size, name = min((-len(found), name) for name, found in new.items())
            if size == 0 or (size, name) > others:
                break
            plan.append((name, -size))
            added = new.pop(name)
            for rest in new.values():
                rest -= added
        if others == (0, ""):
            break
    chosen = spark.createDataFrame([(i, *x) for i, x in enumerate(plan, 1)], "position int, community string, new_authors bigint")
    totals = pairs.join(F.broadcast(chosen), "community").groupBy("position", "community", "new_authors")
    return totals.agg(F.count(F.lit(1)).alias("authors"))
