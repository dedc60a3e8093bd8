"""Fitted tree ensembles as flat tables: each tree's own prediction, and exact Shapley values.

A fitted Spark ML ensemble is read back from its stored nodes. Every leaf then becomes a
rule: an interval for each feature on its path, and the share of training rows that each
feature's splits let through. Rules are few and are shared with all tasks; rows are scored in batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from custlens.session import shared_dir


class Leaf(NamedTuple):
    """A leaf holds the rows with ``low < x <= high`` for each of its features."""

    tree: int
    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    passed: np.ndarray  # share of the training rows that each feature's splits let through


def read_leaves(spark: SparkSession, model, weights: Sequence[float] | None = None) -> list[Leaf]:
    """Leaves of a fitted ensemble; ``weights`` multiply each tree's values, by default by its weight in the model.

    Splits must be on numbers, not on categories.
    """
    path = shared_dir(spark, "trees")
    model.save(path)
    weights = model.treeWeights if weights is None else weights
    nodes = {(r["treeID"], r["id"]): r for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()}
    leaves = []
    for tree in range(len(model.trees)):
        todo = [(nodes[tree, 0], {})]
        while todo:
            node, path_ = todo.pop()
            if node["leftChild"] < 0:
                kept = sorted(path_)
                low, high, passed = np.array([path_[f] for f in kept], dtype=float).reshape(-1, 3).T
                leaves.append(Leaf(tree, node["prediction"] * weights[tree], np.array(kept, dtype=int), low, high, passed))
                continue
            feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
            low, high, passed = path_.get(feature, (-np.inf, np.inf, 1.0))
            for side, bounds in (("leftChild", (low, min(high, cut))), ("rightChild", (max(low, cut), high))):
                child = nodes[tree, node[side]]
                todo.append((child, path_ | {feature: (*bounds, passed * child["rawCount"] / node["rawCount"])}))
    return leaves


def tree_predictions(leaves: Sequence[Leaf], x: np.ndarray) -> np.ndarray:
    """What each tree says of each row: one column per tree."""
    out = np.zeros((len(x), 1 + max((leaf.tree for leaf in leaves), default=-1)))
    for leaf in leaves:
        own = x[:, leaf.features]
        out[:, leaf.tree] += leaf.value * ((leaf.low < own) & (own <= leaf.high)).all(axis=1)
    return out


def expected_output(leaves: Sequence[Leaf]) -> float:
    """The ensemble's mean output over its training rows, as their shares at the splits give it."""
    return float(sum(leaf.value * leaf.passed.prod() for leaf in leaves))


def leaf_shares(leaf: Leaf) -> np.ndarray:
    """Shapley values of a leaf's features, for each set of features whose interval a row meets.

    Row number = sum of 2^i over the features i that are met. A feature that is known
    lets a row through or not; one that isn't lets its share through. The value of a set is
    the product over all features, so the sum over all orders is one over the sizes of sets.
    """
    n = len(leaf.features)
    met = (np.arange(2 ** n)[:, None] >> np.arange(n)) & 1
    out = np.zeros((2 ** n, n))
    for i in range(n):
        by_size = np.zeros((2 ** n, n))  # products over the other features, by how many of them are known
        by_size[:, 0] = 1
        for j in range(n):
            if j != i:
                by_size[:, 1:] = by_size[:, 1:] * leaf.passed[j] + by_size[:, :-1] * met[:, j:j + 1]
                by_size[:, 0] *= leaf.passed[j]
        orders = np.array([factorial(k) * factorial(n - 1 - k) / factorial(n) for k in range(n)])
        out[:, i] = leaf.value * (met[:, i] - leaf.passed[i]) * (by_size @ orders)
    return out


def shapley_values(leaves: Sequence[Leaf], shares: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Exact path-dependent Shapley values of each row's features; ``shares`` are the leaves' ``leaf_shares``.

    Each row's values and ``expected_output`` add up to the ensemble's output.
    """
    out = np.zeros(x.shape)
    for leaf, own in zip(leaves, shares):
        there = x[:, leaf.features]
        met = ((leaf.low < there) & (there <= leaf.high)) @ (1 << np.arange(len(leaf.features)))
        out[:, leaf.features] += own[met]
    return out


def shapley_column(spark: SparkSession, leaves: Sequence[Leaf], x: Column) -> Column:
    """Shapley values as an array, from an array column of all features."""
    shared = spark.sparkContext.broadcast((leaves, [leaf_shares(leaf) for leaf in leaves]))

    @F.pandas_udf("array<double>")
    def attribute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(shapley_values(*shared.value, np.stack(batch))) if len(batch) else [], dtype="object")

    return attribute(x)


def leaf_values(spark: SparkSession, model) -> np.ndarray:
    """What each tree of a fitted ensemble (down) says in each of its leaves (across), numbered as in the model's ``leafCol``."""
    path = shared_dir(spark, "trees")
    model.save(path)
    leaves = spark.read.parquet(f"{path}/data").where("nodeData.leftChild < 0").select(
        "treeID", "nodeData.id", "nodeData.prediction").toPandas().sort_values(["treeID", "id"])
    number = leaves.groupby("treeID").cumcount()
    out = np.zeros((model.getNumTrees, number.max() + 1))
    out[leaves["treeID"], number] = leaves["prediction"]
    return out


def prediction_column(spark: SparkSession, values: np.ndarray, leaf: Column) -> Column:
    """Each tree's prediction as an array, from ``leaf_values`` and an array column of the row's leaf in every tree."""
    shared = spark.sparkContext.broadcast(values)

    @F.pandas_udf("array<double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value[np.arange(len(own)), own.astype(int)] for own in batch], dtype="object")

    return predict(leaf)
