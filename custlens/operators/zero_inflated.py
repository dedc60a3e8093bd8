"""Zero-inflated lognormal regression: many zeros, and amounts whose logarithm is normal.

Three linear functions of the standardised features give each row's chance of an amount and
the mean and spread of its logarithm. They are fitted together, by the loss of the whole
distribution. Loss and slope are Spark sums; only one number per coefficient reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.session import store

# Weight of the squared coefficients, without the constants.
RIDGE = 1e-3
LEAST_SPREAD = 1e-4


class Heads(NamedTuple):
    """``weights`` has a row per feature and one for the constant; its columns are log-odds, mean and raw spread."""

    features: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def columns(self) -> tuple[Column, Column, Column]:
        """Chance of an amount, and mean and spread of its logarithm."""
        z = [(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(self.features, self.mean, self.scale)]
        odds, mu, raw = (reduce(add, [F.lit(float(w)) * x for w, x in zip(column, z)], F.lit(float(column[-1]))) for column in self.weights.T)
        # the spread is ln(1 + e^raw), written so that large values don't overflow
        return 1 / (1 + F.exp(-odds)), mu, F.greatest(raw, F.lit(0.0)) + F.log1p(F.exp(-F.abs(raw))) + LEAST_SPREAD


def row_losses(heads: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's loss, and its slope in the row's three heads.

    Cross-entropy of having an amount, and for those that have one the negative log-likelihood of the lognormal.
    """
    odds, mu, raw = heads.T
    some = (amounts > 0).astype(float)
    log = np.log(np.where(amounts > 0, amounts, 1.0))
    spread = np.logaddexp(0, raw) + LEAST_SPREAD
    away = (log - mu) / spread
    loss = np.logaddexp(0, odds) - odds * some + some * (log + np.log(spread) + np.log(2 * np.pi) / 2 + away ** 2 / 2)
    sigmoid = lambda v: 0.5 * (1 + np.tanh(v / 2))
    return loss, np.stack([sigmoid(odds) - some, -some * away / spread, some * (1 - away ** 2) / spread * sigmoid(raw)], axis=1)


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, rounds: int = 200, memory: int = 10,
             tolerance: float = 1e-5) -> np.ndarray:
    """The lowest point of a smooth function, which returns value and slope, by limited-memory quasi-Newton steps."""
    value, slope = evaluate(at)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        step, used = -slope, []
        for s, y in reversed(past):
            share = s @ step / (s @ y)
            used.append(share)
            step = step - share * y
        step = step * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.abs(slope).sum()))
        for (s, y), share in zip(past, reversed(used)):
            step = step + (share - y @ step / (s @ y)) * s
        length = 1.0
        while True:
            new_value, new_slope = evaluate(at + length * step)
            if new_value <= value + 1e-4 * length * (slope @ step):
                break
            length /= 2
            if length < 1e-9:
                return at
        gained, moved, turned = value - new_value, length * step, new_slope - slope
        at, value, slope = at + moved, new_value, new_slope
        if moved @ turned > 1e-12:
            past = [*past, (moved, turned)][-memory:]
        if gained < tolerance * max(1.0, abs(value)):
            break
    return at


def fit_heads(rows: DataFrame, features: Sequence[str], amount: str, ridge: float = RIDGE) -> Heads:
    """Fit the three heads to ``rows``; null features count as 0. Without rows, all heads are 0."""
    filled = rows.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features], F.col(amount).cast("double").alias("_y"))
    log = F.log(F.when(F.col("_y") > 0, F.col("_y")))
    stats = filled.agg(F.count("_y"), F.avg((F.col("_y") > 0).cast("double")), F.avg(log), F.stddev_pop(log),
                       *[F.avg(c) for c in features], *[F.stddev_pop(c) for c in features]).first()
    n, share, mu, spread = stats[0], *(v or 0.0 for v in stats[1:4])
    mean = np.array([v or 0.0 for v in stats[4:4 + len(features)]])
    scale = np.array([v or 1.0 for v in stats[4 + len(features):]])
    width = len(features) + 1
    data = store(filled.where("_y IS NOT NULL").select(F.array(*features).cast("array<double>").alias("x"), "_y"), "amounts")

    def evaluate(flat: np.ndarray) -> tuple[float, np.ndarray]:
        weights = flat.reshape(width, 3)

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(1 + 3 * width)
            for batch in batches:
                if len(batch):
                    x = np.column_stack([(np.stack(batch["x"]) - mean) / scale, np.ones(len(batch))])
                    loss, slope = row_losses(x @ weights, batch["_y"].to_numpy())
                    sums += np.append(loss.sum(), (x.T @ slope).ravel())
            yield pd.DataFrame({"at": np.arange(len(sums)), "value": sums})

        found = data.mapInPandas(part, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        sums = found.sort_values("at")["value"].to_numpy() / n
        free = weights * (np.arange(width) < width - 1)[:, None]
        return sums[0] + ridge * np.square(free).sum() / 2, sums[1:] + ridge * free.ravel()

    start = np.zeros((width, 3))
    if not n:
        return Heads(tuple(features), mean, scale, start)
    share, spread = min(max(share, 1e-3), 1 - 1e-3), max(spread, 0.1)
    start[-1] = np.log(share / (1 - share)), mu, np.log(np.expm1(spread))
    return Heads(tuple(features), mean, scale, minimise(evaluate, start.ravel()).reshape(width, 3))
