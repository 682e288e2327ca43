"""Importance of communities against an exact solution.  The graphs are made up."""

import random

import numpy as np
import pytest

from tests.small_tables import names_frame
from threadline.operators.importance import community_importance

#: Edges with their weights, by name.
GRAPHS = {
    "one": (1, []),
    "no edges": (4, []),
    "self": (3, [(0, 0, 2), (1, 0, 1)]),
    "chain": (5, [(0, 1, 1), (1, 2, 1), (2, 3, 5), (2, 0, 1)]),
    "two closed parts": (6, [(0, 1, 1), (1, 0, 1), (2, 3, 1), (3, 4, 1), (4, 2, 3), (4, 4, 1), (5, 0, 1)]),
    "random": (80, [(a, b, w) for r in [random.Random(5)] for a in range(70) for b, w in {(r.randrange(80) ** 2 // 80, r.randint(1, 3)) for _ in range(4)}]),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_importance_is_near_the_exact_solution(spark, name):
    n, edges = GRAPHS[name]
    matrix = np.zeros((n, n))
    for source, target, weight in edges:
        matrix[target, source] += weight
    total = matrix.sum(0)
    matrix = np.where(total > 0, matrix / np.maximum(total, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    names = [f"c{i:02d}" for i in range(n)]
    graph = spark.createDataFrame([(names[a], names[b], w) for a, b, w in edges], "source string, target string, weight bigint")
    found = dict(map(tuple, community_importance(names_frame(spark, names), graph).collect()))
    assert list(map(found.get, names)) == pytest.approx(exact, rel=0.01)
    assert sum(found.values()) == pytest.approx(1)


def test_no_communities(spark):
    edges = spark.createDataFrame([], "source string, target string, weight bigint")
    assert community_importance(names_frame(spark, []), edges).collect() == []
