"""Weigh communities by how strongly the community graph leads to them (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.runtime import broadcast_if_small, settle

#: Share of a community's weight that its edges pass on.
DAMPING = 0.85
#: Largest relative error of a value.
TOLERANCE = 0.005
#: Steps between two looks at the error.
STEPS = 4
#: Largest number of communities whose values are sent to the edges instead of shuffling both.
BROADCAST_VALUES = 2_000_000


def community_importance(communities: DataFrame, edges: DataFrame) -> DataFrame:
    """``community, importance`` for all ``communities``, adding up to 1; ``edges`` has source, target and weight.

    A value is (1 - DAMPING) / n, plus DAMPING times what the edges bring: a community deals its
    value to its targets by weight, or evenly to all if it has none.

    Values are first found up to a factor, as a sum x = 1 + L1 + LL1 + ... where L is one step
    along the edges.  What communities without edges would deal evenly only changes the factor.
    After some steps each new term Ld is close to a fixed multiple c of the last one, d, so the
    terms after d are taken to add up to d * c / (1 - c).  Steps go on until this is proven right: the
    error is at most (sum of abs(Ld - c * d)) / (1 - c) / (1 - DAMPING), and no value is below 1.
    """
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = settle(edges.join(totals, "source").select("source", "target", (DAMPING * F.col("weight") / F.col("total")).alias("share")))
    one, none = F.lit(1.0), F.lit(0.0)
    state = settle(communities.select("community", none.alias("sum"), none.alias("last"), one.alias("term")))
    small = state.count() <= BROADCAST_VALUES

    def step(state: DataFrame) -> DataFrame:
        terms = state.select(F.col("community").alias("source"), "term")
        passed = (F.broadcast(terms) if small else terms).join(shares, "source").select(
            F.col("target").alias("community"), none.alias("sum"), none.alias("last"), (F.col("term") * F.col("share")).alias("term")
        )
        kept = state.select("community", (F.col("sum") + F.col("term")).alias("sum"), F.col("term").alias("last"), none.alias("term"))
        return kept.unionByName(passed).groupBy("community").agg(*[F.sum(c).alias(c) for c in ("sum", "last", "term")])

    while True:
        for _ in range(STEPS):
            state = step(state)
        state = settle(state)
        size = state.agg(F.sum("last"), F.sum("term")).first()
        if not size[1]:
            rest = none
            break
        ratio = min(size[1] / size[0], DAMPING)
        off = state.agg(F.sum(F.abs(F.col("term") - ratio * F.col("last")))).first()[0]
        rest = F.col("last") * ratio / (1 - ratio)
        # The factor that makes the values add up to 1 is off by no more than the values are.
        if off / (1 - ratio) / (1 - DAMPING) <= TOLERANCE:
            break
    found = state.select("community", (F.col("sum") + rest).alias("value"))
    total = found.agg(F.sum("value")).first()[0]
    return found.select("community", (F.col("value") / F.lit(total)).alias("importance"))
