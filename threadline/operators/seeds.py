"""Find the fewest seed communities from which a crawl reaches every community.

Communities that lead to each other form a region.  A crawl that starts in a region where no
edge enters never needs to start in those behind it, and no other start reaches that region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.runtime import broadcast_if_small, settle

#: Steps along the edges between two looks at whether anything still changes.
STEPS = 3
#: Largest number of communities whose labels are sent to the edges instead of shuffling both.
BROADCAST_LABELS = 2_000_000


def _spread(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``community, label`` after labels have gone along ``edges`` as far as they can; the lowest wins.

    A null label is none.  Only labels that changed in a step move in the next, and there are
    as many steps as the longest of the shortest paths has edges.
    """
    state = settle(labels.select("community", "label", F.col("label").isNotNull().alias("new")))
    small = state.count() <= BROADCAST_LABELS
    none = F.lit(None).cast("string")
    while not state.where("new").isEmpty():
        for _ in range(STEPS):
            news = state.where("new").select(F.col("community").alias("source"), "label")
            passed = edges.join(F.broadcast(news) if small else news, "source").select(F.col("target").alias("community"), "label", none.alias("had"))
            kept = state.select("community", "label", F.col("label").alias("had"))
            lowest = kept.unionByName(passed).groupBy("community").agg(F.min("label").alias("label"), F.min("had").alias("had"))
            state = lowest.select("community", "label", (~F.col("label").eqNullSafe(F.col("had"))).alias("new"))
        state = settle(state)
    return state.select("community", "label")


def covering_seeds(communities: DataFrame, edges: DataFrame) -> DataFrame:
    """``community, members`` of every region that no edge enters: its first community by name, and its size.

    ``edges`` has source and target; both are among ``communities``.  Each community is
    labelled with the first one, by name, that leads to it.  A region that no edge enters is led to by its
    own members alone, so all of it has the label of its first member.  Going back from there
    along edges between equal labels finds the region, and one look at the edges into it tells
    whether it is such a region.
    """
    edges = settle(edges.where("source <> target").select("source", "target").distinct())
    first = _spread(communities.select("community", F.col("community").alias("label")), edges)
    sources, targets = (first.select(F.col("community").alias(end), "label") for end in ("source", "target"))
    inside = settle(edges.join(sources, "source").join(targets, ["target", "label"]).select(F.col("target").alias("source"), F.col("source").alias("target")))
    starts = first.select("community", F.when(F.col("community") == F.col("label"), F.col("label")).alias("label"))
    regions = settle(_spread(starts, inside).where("label is not null"))
    members = broadcast_if_small(regions, BROADCAST_LABELS)
    into = edges.join(members.withColumnRenamed("community", "target"), "target")
    entered = into.join(members.withColumnRenamed("community", "source"), ["source", "label"], "left_anti").select("label").distinct()
    sizes = regions.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    return sizes.join(entered, "label", "left_anti").select(F.col("label").alias("community"), "members")
