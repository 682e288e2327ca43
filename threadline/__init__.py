"""threadline: crawl-and-search analytics for discussion-forum archives on Spark.

The library turns an archive of forum submissions into the outputs of a
snowball crawl (top posts per community, their outbound links, and their
authors' recent communities, expanded round by round) and serves ranked
search over the posts (BM25 relevance, votes, or a blend of both).

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes down as
usual.  Stateful flows keep their state as tables in the folder that the
session names in ``spark.checkpoint.dir``.
"""

__all__ = ["schemas", "runtime"]
