"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.session import store


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 linked by ``a[i]``-``b[i]``: the smallest node of each node's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of ``links`` (columns ``a``, ``b``): ``node, component``.

    Each round points every node at its smallest neighbour, follows the pointers to their
    ends and joins linked ends, so the number of groups at least halves and long chains
    take few rounds. All tables stay distributed; each round's result is stored. Nodes
    without links to others don't appear.
    """
    links = store(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    names = None
    while not links.isEmpty():
        # the smaller end of a link may itself point lower; pointers only ever fall
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        up = store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_near"))
                   .select("node", F.least("node", "_near").alias("root")), "roots")
        while True:
            higher = up.select(F.col("node").alias("root"), F.col("root").alias("_root"))
            step = store(up.join(higher, "root").select("node", F.col("_root").alias("root"), (F.col("_root") < F.col("root")).alias("_moved")), "roots")
            up = step.select("node", "root")
            if step.where("_moved").isEmpty():
                break
        names = up if names is None else store(
            names.join(up.select(F.col("node").alias("root"), F.col("root").alias("_root")), "root", "left")
            .select("node", F.coalesce("_root", "root").alias("root")), "components")
        end = lambda c: up.select(F.col("node").alias(c), F.col("root").alias(f"_{c}"))
        links = store(links.join(end("a"), "a").join(end("b"), "b").where("_a != _b")
                      .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names.select("node", F.col("root").alias("component"))
