"""The best path through the lattice of a word."""

import numpy as np

from threadline.llm import lattice


def test_best_paths_of_several_words():
    # Word 0 has two characters: 1 + 1 scores -3, both at once -2.  Word 1: one and both ways to cut three are equal.
    edges = [(0, 1, 1, 10, -1.0), (0, 2, 1, 11, -2.0), (0, 2, 2, 12, -2.0), (1, 3, 2, 22, -1.0), (1, 1, 1, 20, -1.0), (1, 3, 1, 23, -1.0), (1, 2, 2, 21, -1.0)]
    word, end, size, ids, score = map(np.array, zip(*edges))
    assert lattice._best_paths(np.array([2, 3]), word, end, size, ids, score).to_pylist() == [[12], [21, 23]]
    none = np.zeros(0, np.int64)
    assert lattice._best_paths(none, none, none, none, none, np.zeros(0)).to_pylist() == []
