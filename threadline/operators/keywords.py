"""Terms that set a community's posts apart from the rest of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.ranking import SCORE_DECIMALS
from threadline.functions.text import document_text, tokens


def community_keywords(posts: DataFrame, k: int = 10) -> DataFrame:
    """``community, position, term, weight``: the ``k`` heaviest terms of every community.

    With p the share of the community's posts that hold a term and q the share of all posts,
    the weight is p * ln(p / q), so a term must be both common there and rare elsewhere.  Ties go by
    the term; terms no more common than elsewhere are left out.

    Posts are counted per community and term before anything moves, and each task keeps only ``k`` terms
    of a community for the ranking, so a large community costs no task more than a small one.
    """
    held = posts.select("community", F.array_distinct(tokens(document_text(F.col("title"), F.col("selftext")))).alias("terms"))
    counts = held.select("community", F.explode("terms").alias("term")).groupBy("community", "term").agg(F.count(F.lit(1)).alias("n"))
    sizes = posts.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    everywhere = counts.groupBy("term").agg(F.sum("n").alias("total"))
    posts_in_all = sizes.agg(F.sum("size")).first()[0] or 0
    share = F.col("n") / F.col("size")
    weight = share * F.log(share / (F.col("total") / F.lit(posts_in_all)))
    weighed = counts.join(sizes, "community").join(everywhere, "term").select("community", "term", weight.alias("weight"))
    rounded = F.round("weight", SCORE_DECIMALS)
    best = Window.partitionBy("community").orderBy(F.desc("rounded"), "term")
    ranked = weighed.withColumn("rounded", rounded).where("rounded > 0").withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= k).select("community", "position", "term", "weight")
