"""Covering seeds against following every path.  The graphs are made up."""

import random

import pytest

from tests.small_tables import names_frame
from threadline.operators.seeds import covering_seeds

GRAPHS = {
    "none": (0, []),
    "no edges": (3, [(1, 1)]),
    "chain": (12, [(i + 1, i) for i in range(11)]),
    "ring behind a ring": (7, [(6, 5), (5, 4), (4, 6), (4, 3), (3, 2), (2, 1), (1, 0), (0, 3)]),
    "ring before a ring": (7, [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (5, 6), (6, 3)]),
    **{f"random {n}": (40, [(r.randrange(40), r.randrange(40)) for _ in range(n)]) for r in [random.Random(3)] for n in (15, 30, 45)},
}


def reached(start, edges):
    found, todo = {start}, [start]
    while todo:
        at = todo.pop()
        new = {b for a, b in edges if a == at} - found
        found |= new
        todo += new
    return found


@pytest.mark.parametrize("name", GRAPHS)
def test_seeds_match_all_paths(spark, name):
    n, edges = GRAPHS[name]
    names = [f"c{i:02d}" for i in range(n)]
    reach = {i: reached(i, edges) for i in range(n)}
    expected = {}
    for i in range(n):
        before = {j for j in range(n) if i in reach[j]}
        if before <= reach[i]:
            expected[names[min(before)]] = len(before)
    graph = spark.createDataFrame([(names[a], names[b]) for a, b in edges * 2], "source string, target string")
    assert dict(map(tuple, covering_seeds(names_frame(spark, names), graph).collect())) == expected
