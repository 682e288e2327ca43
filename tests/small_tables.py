"""Tiny hand-made tables for hand-worked cases.

All names, texts and hosts here are made up for the tests.
"""

from datetime import datetime

from threadline.schemas import SEED_LISTS, SUBMISSIONS, VISITED_LINES

#: A small community graph: (id, community, author, score, day of January 2024).
#: Starting from ``alpha`` with both limits at 3, a snowball crawl processes
#: alpha; then beta and gamma; then delta.  ``a3`` beats ``a4`` on id, so
#: ``cy`` and ``zeta`` are never reached.
GRAPH = [
    ("a1", "alpha", "ann", 50, 1),
    ("a2", "alpha", "bob", 40, 2),
    ("a3", "alpha", None, 30, 3),
    ("a4", "alpha", "cy", 30, 4),
    ("b1", "beta", "ann", 10, 5),
    ("b2", "beta", "ann", 5, 6),
    ("g1", "gamma", "ann", 7, 7),
    ("g2", "gamma", "dee", -3, 8),
    ("d1", "delta", "dee", 0, 9),
    ("z1", "zeta", "cy", 99, 10),
    ("a5", "alpha", "dee", 1, 11),
]


def submission(community, id, author=None, score=None, day=None, title="t", selftext="", url=None):
    created = datetime(2024, 1, day) if day is not None else None
    return (community, title, author, id, score, url or f"https://forum.test/{id}", selftext, created)


def submissions_frame(spark, rows):
    return spark.createDataFrame(rows, SUBMISSIONS)


def graph_submissions(spark):
    return submissions_frame(
        spark, [submission(c, i, a, s, d, title=f"post {i}") for i, c, a, s, d in GRAPH]
    )


def names_frame(spark, names):
    return spark.createDataFrame([(n,) for n in names], "community string")


def cache_frame(spark, entries):
    return spark.createDataFrame(list(entries.items()), "author string, communities array<string>")


def seed_lists_frame(spark, bodies):
    """``{list_id: body}`` as a seed_lists table, written one minute apart."""
    rows = [(k, datetime(2024, 1, 1, 0, i), b) for i, (k, b) in enumerate(bodies.items())]
    return spark.createDataFrame(rows, SEED_LISTS)


def visited_lines_frame(spark, lines, file="visited-001.jsonl"):
    rows = [(file, i + 1, line, datetime(2024, 1, 1, 0, 0, i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, VISITED_LINES)


def post_lines_frame(spark, lines, shard="round=001/crawl-a-0.jsonl", start=1):
    rows = [(shard, start + i, line, datetime(2024, 1, 1, 0, 0, i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "shard string, line_no bigint, line string, landed_at timestamp_ntz")
