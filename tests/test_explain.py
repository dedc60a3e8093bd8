"""Shapley values against all subsets, and the spread of refitted models against numpy."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from custlens.operators import trees


def by_subsets(leaves, row):
    """Shapley values from the definition: every subset of the features, known or averaged over."""
    n = len(row)

    def output(known):
        total = 0.0
        for leaf in leaves:
            weight = leaf.value
            for f, low, high, passed in zip(leaf.features, leaf.low, leaf.high, leaf.passed):
                weight *= (low < row[f] <= high) if f in known else passed
            total += weight
        return total

    return [sum(factorial(k) * factorial(n - 1 - k) / factorial(n) * (output({*s, i}) - output(set(s)))
                for k in range(n) for s in combinations([j for j in range(n) if j != i], k)) for i in range(n)]


def test_one_leaf_has_no_attributions():
    leaf = trees.Leaf(0, 2.5, np.array([], int), *[np.array([])] * 3)
    x = np.ones((3, 2))
    assert (trees.shapley_values([leaf], [trees.leaf_shares(leaf)], x) == 0).all()
    assert trees.expected_output([leaf]) == 2.5 and (trees.tree_predictions([leaf], x) == 2.5).all()
