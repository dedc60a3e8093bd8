"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Entries are put on an integer grid first, so that counts and sums are exact and equal
vectors are known as such; each distinct vector counts once in the fit. With X the
distinct vectors less their mean, the method builds orthonormal directions V and U with
X V = U B, where B is small and upper bidiagonal. The singular values of B are those of X, and V
times its right singular vectors gives the principal components.

Each step is one pass over the vectors: every task multiplies its rows by the new
directions, Xv, and the result by its rows again, Xᵀu; Spark adds up the products. All
directions are as long as a vector is wide. U, which is as long as the table, is never
stored: each of its columns is X times a short vector, and its products with other columns follow
from those sums. New directions of both kinds are orthogonalised against all earlier ones.
Several directions advance together, which saves passes and finds repeated
singular values; B then has small blocks where it would have numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.session import store
from custlens.sources.tables import read_table

COMPONENTS = 16
# Directions that advance in one pass.
TOGETHER = 16
# Grid steps per unit, the number of the step at zero, and the farthest step that counts.
STEPS, ZERO, FARTHEST = 64, 1_000_000, 1 << 40
# Vectors stored in one block.
BLOCK_ROWS = 4096
# Components with a smaller share of the variance are rounding noise.
LEAST_SHARE = 1e-12


def on_grid(vector: Column) -> Column:
    """Grid steps of a vector's entries; null where the vector or an entry is null, or an entry isn't finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    step = lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))) + ZERO
    return F.when(finite, F.transform(entries, step))


def pack(vectors: DataFrame) -> DataFrame:
    """The vectors ``x`` as blocks of 64-bit integers, stored."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"block": [np.stack(batch["x"][at:at + BLOCK_ROWS]).astype("<i8").tobytes()
                                          for at in range(0, len(batch), BLOCK_ROWS)]})

    return store(vectors.select("x").mapInPandas(blocks, "block binary"), "vectors")


def total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all blocks' vectors. Tasks add up their own; Spark adds theirs by position."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [part(np.frombuffer(block, dtype="<i8").reshape(-1, width)).ravel() for batch in batches for block in batch["block"]]
        if parts:
            values = np.sum(parts, axis=0)
            yield pd.DataFrame({"at": np.arange(len(values)), "value": values})

    sums = blocks.mapInPandas(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("at")["value"].to_numpy()


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, together: int = TOGETHER,
                  seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, falling, and its right singular vectors as columns.

    ``product(W)`` gives Xᵀ(X W) for a few columns W.
    """
    rng = np.random.default_rng(seed)
    v, p, q = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))  # u = X p and q = Xᵀ u
    following = np.zeros((width, min(together, width)))
    while v.shape[1] < width:
        # where the last step leads nowhere new, a trace of noise gives fresh directions
        following = following[:, :width - v.shape[1]]
        following = following + rng.normal(size=following.shape) * (1e-13 * np.abs(following).max() or 1.0)
        for _ in range(3):
            following = np.linalg.qr(following - v @ (v.T @ following))[0]
        v = np.hstack([v, following])
        w, z = following, product(following)
        for _ in range(2):
            known = q.T @ w
            w, z = w - p @ known, z - q @ known
        # what is left of X w becomes orthonormal through its inner products, which rounding blurs from 1e-15 on
        squares, turn = np.linalg.eigh((w.T @ z + z.T @ w) / 2)
        real = squares > 1e-14 * max(squares.max(), np.square(q).sum(axis=0).max(initial=0))
        scale = turn[:, real] / np.sqrt(squares[real])
        p, q = np.hstack([p, w @ scale]), np.hstack([q, z @ scale])
        following = np.pad(z @ scale, ((0, 0), (0, len(squares) - real.sum())))
    _, values, turn = np.linalg.svd(q.T @ v, full_matrices=False)
    return values, v @ turn.T


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector along the leading principal components, scaled to unit variance.

    Returns per vector and component: the id under its own name, ``component`` from 1, ``n`` distinct vectors in the fit,
    ``deviation`` (the squared distance n*x - S, exact, with S the sum of the fit; null beyond a
    long), ``whitened``, ``explained`` share of the variance, and ``identity_error``, the largest
    difference between the whitened vectors' covariance and the identity.

    Null vectors and those with null or non-finite entries are left out, as are vectors of another
    length than the most common one. Components without variance don't appear, so a single
    distinct vector gives no rows. Null ids and repeated rows stay; other columns are ignored.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col), on_grid(F.col(vector_col)).alias("x")).where(F.size("x") > 0)
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    nothing = vectors.sparkSession.createDataFrame([], (
        f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"))
    if common is None:
        return nothing
    width = common["width"]
    rows = rows.where(F.size("x") == width)
    blocks = pack(rows.select("x").distinct())
    n, *sums = total(blocks, width, lambda x: np.append(len(x), x.sum(axis=0)), "long").tolist()
    # the sums and the mean's whole part are taken off as integers, so nothing is lost to rounding
    near = np.array([s // n for s in sums])
    rest = np.array([s % n / n for s in sums])

    def products(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - near - rest
            return centred.T @ (centred @ directions)

        return total(blocks, width, part).reshape(width, -1)

    values, found = bidiagonalise(products, width)
    variances = np.square(values) / n
    kept = (np.arange(len(variances)) < components) & (variances > LEAST_SHARE * variances.sum())
    if not kept.any():
        return nothing
    explained = variances[kept] / variances.sum()
    scaled = found[:, kept] / np.sqrt(variances[kept])

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - near - rest) @ scaled
        return white.T @ white

    error = float(np.abs(total(blocks, width, spread).reshape(len(explained), -1) / n - np.eye(len(explained))).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch) if len(batch) else np.zeros((0, width), np.int64)
            centred = x - near - rest
            exact = np.square(centred * n).sum(axis=1) < 2.0 ** 62
            away = (x - near) * n - np.array([s % n for s in sums])
            yield pd.DataFrame({"deviation": pd.array(np.square(away).sum(axis=1), dtype="Int64"), "whitened": list(centred @ scaled)}
                               ).assign(deviation=lambda d: d["deviation"].where(exact))

    shares = F.array(*map(F.lit, explained.tolist()))
    placed = rows.select(F.col(id_col), project("x").alias("_made")).select(
        id_col, F.col("_made.deviation").alias("deviation"), F.posexplode("_made.whitened").alias("_at", "whitened"))
    return placed.select(id_col, (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         shares[F.col("_at")].alias("explained"), F.lit(error).alias("identity_error"))


def run_whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings whitened along their first 16 principal components."""
    return whiten(read_table(spark, source_dir, "embeddings"))
