"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample: each node splits its vectors into ``BRANCHES``
clusters, down to leaves of a given size. Every vector is filed under the leaf that it
reaches by the nearest centre at each level. A query walks the tree best bin first: a
priority queue holds the branches passed by, nearest centre first, and gives the next
leaf to visit. How many leaves a query visits is calibrated: enough for a sample of queries
to find the wanted share of its true neighbours, known from brute force over all vectors.

Leaves are dealt into parts of bounded size: neighbouring small leaves share one, and a leaf
with many vectors fills several, so equal vectors in any number spread over many tasks. A
query is sent once to every part that holds one of its leaves and is compared with all
vectors there, so what it costs to send queries grows with the parts, not with the leaves
visited. Distances are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.samples import sample_rows
from custlens.session import store
from custlens.sources.tables import read_table

# Vectors that the tree is fitted on, at most.
SAMPLE_ROWS = 20_000
BRANCHES = 8
# Vectors filed per leaf, on average.
LEAF_ROWS = 200
# Parts that a table is dealt into, while each holds between the least and the most vectors.
PARTS, LEAST_ROWS, MOST_ROWS = 64, 2_000, 100_000
# Queries that meet a part in one task, at most; distances and rows in memory at a time.
TASK_QUERIES, CELLS, SENT_ROWS = 100_000, 2_000_000, 10_000
# Queries that calibrate the number of visits.
TRIAL_QUERIES = 64
RECALL, LEAST_VISITS = 0.97, 8


def fit_tree(sample: np.ndarray, leaves: int, seed: int = 5) -> list[tuple[np.ndarray, list[int]]]:
    """Nodes as (centres, children); a negative child is leaf -child - 1."""
    rng, nodes, n_leaves = np.random.default_rng(seed), [], 0
    size = max(1, len(sample) // max(1, leaves))

    def grow(part: np.ndarray) -> int:
        nonlocal n_leaves
        centres = np.unique(part[rng.choice(len(part), min(len(part), BRANCHES), replace=False)], axis=0) if len(part) else part
        if len(part) <= size or len(centres) < 2:
            n_leaves += 1
            return -n_leaves
        for _ in range(10):
            near = nearest_centre(part, centres)
            centres = np.stack([part[near == k].mean(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
        near = nearest_centre(part, centres)
        if (near == near[0]).all():
            n_leaves += 1
            return -n_leaves
        at = len(nodes)
        nodes.append(None)
        nodes[at] = centres, [grow(part[near == k]) for k in range(len(centres))]
        return at

    grow(sample)
    return nodes


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def own_leaves(nodes: list, vectors: np.ndarray) -> np.ndarray:
    """The leaf where each vector is filed."""
    leaf = np.zeros(len(vectors), dtype=np.int64)
    todo = [(0, np.arange(len(vectors)))] if nodes else []
    while todo:
        at, rows = todo.pop()
        centres, children = nodes[at]
        near = nearest_centre(vectors[rows], centres)
        for k, child in enumerate(children):
            if child < 0:
                leaf[rows[near == k]] = -child - 1
            elif (near == k).any():
                todo.append((child, rows[near == k]))
    return leaf


def best_bins(nodes: list, query: np.ndarray, visits: int, counts: dict[int, int], least: int) -> list[int]:
    """The first ``visits`` leaves of a best-bin-first walk, and more until they hold ``least`` vectors."""
    queue, found, held = [(0.0, 0 if nodes else -1)], [], 0
    while queue and (len(found) < visits or held < least):
        _, at = heapq.heappop(queue)
        while at >= 0:
            centres, children = nodes[at]
            d = np.square(centres - query).sum(axis=1)
            best = int(d.argmin())
            for k, child in enumerate(children):
                if k != best:
                    heapq.heappush(queue, (float(d[k]), child))
            at = children[best]
        found.append(-at - 1)
        held += counts.get(-at - 1, 0)
    return found


def deal_leaves(counts: dict[int, int], rows: int) -> dict[int, tuple[int, int]]:
    """The first part of each leaf and how many parts it fills, with about ``rows`` vectors in a part at most."""
    places, part, held = {}, 0, 0
    for leaf, n in sorted(counts.items()):
        if held and held + n > rows:
            part, held = part + 1, 0
        filled = -(-n // rows)
        places[leaf] = part, filled
        part, held = (part + filled, 0) if filled > 1 else (part, held + n)
    return places


def visits_needed(nodes: list, places: dict[int, tuple[int, int]], trial: dict[int, np.ndarray], true: pd.DataFrame, recall: float) -> int:
    """Leaves that the ``trial`` queries must visit to meet the share ``recall`` of their ``true`` neighbours (query_id, leaf)."""
    steps = []
    for query_id, own in true.groupby("query_id"):
        met = {}  # a part is met with the first of its leaves
        for i, leaf in enumerate(best_bins(nodes, trial[query_id], 2 ** 62, {}, 0)):
            if leaf in places:
                met.setdefault(places[leaf][0], i + 1)
        steps += [met[places[leaf][0]] for leaf in own["leaf"]]
    return sorted(steps)[max(0, ceil(recall * len(steps)) - 1)] if steps else 1


def _top(queries: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query but itself, by distance, then id."""
    asked, query_ids = np.stack(queries["vector"]).astype(np.float64), queries["vec_id"].to_numpy()
    found, step = [], max(1, CELLS // len(vectors))
    with np.errstate(over="ignore", invalid="ignore"):
        squares = np.square(vectors).sum(axis=1)
        # what rounding may add to or take from a squared distance, as a share of both squares
        unsure = 8 * (vectors.shape[1] + 4) * np.finfo(np.float64).eps
        for at in range(0, len(asked), step):
            some, own = asked[at:at + step], ids == query_ids[at:at + step, None]
            both = squares + np.square(some).sum(axis=1)[:, None]
            d = both - 2 * some @ vectors.T
            d[own] = np.inf
            both *= unsure
            far = np.partition(d + both, k - 1, axis=1)[:, k - 1:k] if len(vectors) > k else np.inf
            near = ~(d - both > far) & ~own
            for query_id, query, chosen in zip(query_ids[at:at + step], some, near):
                chosen = np.flatnonzero(chosen)
                exact = np.sqrt(np.square(vectors[chosen] - query).sum(axis=1))
                best = np.lexsort((ids[chosen], exact))[:k]
                best = best[np.isfinite(exact[best])]
                found.append((np.full(len(best), query_id), ids[chosen[best]], exact[best]))
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per query. Each task has already cut its rows to ``k`` a query."""
    rows = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(rows.alias("_r")).select("query_id", F.posexplode("_r").alias("_i", "_r"))
            .select("query_id", (F.col("_i") + 1).cast("int").alias("rank"), "_r.vec_id", "_r.score"))


def brute_force(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """True neighbours of a bounded set of queries among all ``vectors``."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            new = _top(shared.value, batch["vec_id"].to_numpy(), np.stack(batch["vector"]).astype(np.float64), k)
            best = new if best is None else pd.concat([best, new])
            best = best.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k)
        if best is not None:
            yield best

    return _best(vectors.select("vec_id", "vector").mapInPandas(scan, "query_id long, vec_id long, score double"), k)


def search(parts: DataFrame, queries: DataFrame, tree, visits: int, k: int) -> DataFrame:
    """The ``k`` nearest vectors found where the ``visits`` best leaves of each query are.

    ``parts``: part, vec_id, vector; ``tree``: nodes, leaf sizes and leaf places.
    """
    groups = max(1, ceil(queries.count() / TASK_QUERIES))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, counts, places = tree.value
        for batch in batches:
            rows = []
            for vec_id, query in zip(batch["vec_id"], batch["vector"]):
                leaves = counts if visits >= len(counts) else best_bins(nodes, np.asarray(query, dtype=np.float64), visits, counts, k + 1)
                own = {first + i for first, n in (places[leaf] for leaf in leaves if leaf in places) for i in range(n)}
                rows += [(part, vec_id % groups, vec_id, query) for part in own]
                while len(rows) >= SENT_ROWS:
                    yield pd.DataFrame(rows[:SENT_ROWS], columns=["part", "group", "vec_id", "vector"])
                    del rows[:SENT_ROWS]
            yield pd.DataFrame(rows, columns=["part", "group", "vec_id", "vector"])

    def meet(key: tuple, asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _top(asked, there["vec_id"].to_numpy(), np.stack(there["vector"]).astype(np.float64), k)

    asked = queries.select("vec_id", "vector").mapInPandas(walk, "part long, group long, vec_id long, vector array<double>")
    there = parts.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("group", F.col("group").cast("long"))
    found = asked.groupBy("part", "group").cogroup(there.groupBy("part", "group")).applyInPandas(
        meet, "query_id long, vec_id long, score double")
    return _best(found, k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``queries`` has the same columns as ``vectors``; a query never finds its own id. Ties go to
    the smaller id. Vectors that are null, all zero, of another length than most, or hold a null or a value
    that isn't finite take no part, nor do rows without id. Repeated rows count once. With
    fewer than ``k`` vectors all are returned; other columns are ignored.
    """
    spark = vectors.sparkSession
    v = F.col("vector")

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return df.where(F.col("vec_id").isNotNull() & v.isNotNull() & ~F.exists(v, bad) & F.exists(v, lambda x: x != 0))

    rows = usable(vectors)
    usual = rows.groupBy(F.size(v).alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = rows.where(F.size(v) == usual["dim"]), usable(queries).where(F.size(v) == usual["dim"])
    n = usual["count"]
    sample = sample_rows(rows.select("vector"), SAMPLE_ROWS)
    tree = spark.sparkContext.broadcast(fit_tree(np.stack(sample["vector"]), max(1, min(n, 20 * SAMPLE_ROWS) // LEAF_ROWS)))

    @F.pandas_udf("long")
    def leaf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(own_leaves(tree.value, np.stack(batch)) if len(batch) else [], dtype="int64")

    filed = store(rows.distinct().withColumn("leaf", leaf(v)), "leaves")
    # the number of leaves is bounded by the sample
    counts = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    places = deal_leaves(counts, min(MOST_ROWS, max(LEAST_ROWS, sum(counts.values()) // PARTS)))
    walks = spark.sparkContext.broadcast((tree.value, counts, places))
    dealt = spark.createDataFrame([(leaf, *place) for leaf, place in places.items()], "leaf long, first long, n long")
    parts = filed.join(F.broadcast(dealt), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("n"))).alias("part"), "vec_id", "vector")

    trial = sample_rows(asked, TRIAL_QUERIES)
    if not len(trial):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    true = filed.join(F.broadcast(brute_force(filed, trial, k)), "vec_id").select("query_id", "leaf").toPandas()
    vector_of = {i: np.asarray(w, dtype=np.float64) for i, w in zip(trial["vec_id"], trial["vector"])}
    return search(parts, asked, walks, max(LEAST_VISITS, visits_needed(tree.value, places, vector_of, true, recall)), k)


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
