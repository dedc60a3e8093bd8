"""Maximum likelihood with few parameters over many rows.

The log-likelihood is a Spark sum. One job evaluates many candidate parameters at once, so
gradient and curvature come from differences between neighbouring candidates, and only one
number per candidate reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distance between candidates, in the logarithm of a parameter.
STEP = 1e-3
# Shares of a Newton step that are tried together.
SHARES = [2.0 ** -k for k in range(10)]


def total_likelihood(rows: DataFrame, log_likelihood: Callable[[pd.DataFrame, np.ndarray], np.ndarray],
                     candidates: np.ndarray) -> np.ndarray:
    """Sum over all rows of ``log_likelihood(batch, parameters)``, one per row of ``candidates``."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(candidates))
        for batch in batches:
            sums += [log_likelihood(batch, parameters).sum() for parameters in candidates]
        yield pd.DataFrame({"candidate": np.arange(len(candidates)), "total": sums})

    found = rows.mapInPandas(add, "candidate int, total double").groupBy("candidate").agg(F.sum("total").alias("total")).toPandas()
    return found.sort_values("candidate")["total"].to_numpy() if len(found) else np.zeros(len(candidates))


def maximise(objective: Callable[[np.ndarray], np.ndarray], start: np.ndarray, rounds: int = 50, tolerance: float = 1e-9) -> np.ndarray:
    """Positive parameters with the highest ``objective``, which takes one candidate per row.

    Newton steps in the parameters' logarithms, uphill in every direction; a step changes no
    parameter by more than a factor e, and ends where the objective gains less than ``tolerance`` of itself.
    """
    at, n = np.log(np.asarray(start, dtype=float)), len(start)
    unit = np.eye(n) * STEP
    pairs = list(combinations(range(n), 2))
    around = np.vstack([np.zeros(n), unit, -unit, *[[unit[i] + unit[j], -unit[i] - unit[j]] for i, j in pairs]])
    for _ in range(rounds):
        values = objective(np.exp(at + around))
        here, up, down = values[0], values[1:n + 1], values[n + 1:2 * n + 1]
        slope = (up - down) / (2 * STEP)
        curve = np.diag(up + down - 2 * here)
        for (i, j), (both, neither) in zip(pairs, values[2 * n + 1:].reshape(-1, 2)):
            curve[i, j] = curve[j, i] = (both + neither - up[i] - down[i] - up[j] - down[j] + 2 * here) / 2
        bends, axes = np.linalg.eigh(curve / STEP ** 2)
        step = axes @ (axes.T @ slope / np.maximum(np.abs(bends), 1e-9 * (np.abs(bends).max() or 1.0)))
        step /= max(1.0, np.abs(step).max())
        tried = objective(np.exp(at + np.outer(SHARES, step)))
        best = int(np.argmax(tried))
        if not tried[best] > here + tolerance * abs(here):
            break
        at = at + SHARES[best] * step
    return np.exp(at)
