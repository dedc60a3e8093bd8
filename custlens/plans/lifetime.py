"""Probabilistic customer value: how often a customer will buy again, and for how much.

Purchases follow the BG/NBD model: customers buy at gamma-distributed rates and may drop
out after each purchase with a beta-distributed chance. Spend per purchase follows the
Gamma-Gamma model: each customer's mean spend is drawn from a population, and few purchases
say less about it than many. Expected value is purchases times spend.

Both models see a customer only through a few numbers: ``x`` repeat purchases, ``t_x`` days from
the first purchase to the last, ``age`` in days since the first, and the mean spend. The
purchase model is fitted on the counts of equal customers.
"""

from __future__ import annotations

from math import lgamma
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.likelihood import maximise, total_likelihood
from custlens.plans.features import RETAIL_WINDOWS, customer_split, future_value_labels, profile_features, retail_window_frames, vip_labels
from custlens.session import store

# Weight of the squared parameters, which keeps them moderate where the data say little.
PENALTY = 0.01
# Ages are scaled to this range while fitting, so the penalty means the same for any time unit.
AGE_RANGE = 10.0
# With fewer repeat buyers, everyone is expected to spend the overall mean.
LEAST_REPEATS = 10


class PurchaseModel(NamedTuple):
    """Buying rates are gamma(r, alpha) per day, chances to drop out beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float


class SpendModel(NamedTuple):
    """Mean spends: purchases are gamma(p, v) with v gamma(q, gamma)."""

    p: float
    q: float
    gamma: float


def purchase_likelihood(rows: pd.DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Log-likelihood of each row's ``x, t_x, age``, times its count ``n``."""
    r, alpha, a, b = parameters
    x, t_x, age = (rows[c].to_numpy(dtype=float) for c in ("x", "t_x", "age"))
    # ratios of gamma functions a whole number apart are products, summed here once for every x
    k = np.arange(int(x.max(initial=0)))
    by_x = np.append(0.0, np.cumsum(np.log(r + k) + np.log(b + k) - np.log(a + b + k)))
    active = -(r + x) * np.log(alpha + age)
    gone = np.where(x > 0, np.log(a) - np.log(np.where(x > 0, b + x - 1, 1.0)) - (r + x) * np.log(alpha + t_x), -np.inf)
    return rows["n"].to_numpy() * (r * np.log(alpha) + by_x[x.astype(int)] + np.logaddexp(active, gone))


def fit_purchases(customers: DataFrame, penalty: float = PENALTY) -> PurchaseModel:
    """Fit the purchase model to ``x, t_x, age`` of each customer; without customers, to nothing but the penalty."""
    counts = store(customers.groupBy("x", "t_x", "age").agg(F.count(F.lit(1)).alias("n")), "purchase-counts")
    n, oldest = counts.agg(F.sum("n"), F.max("age")).first()
    scale = AGE_RANGE / max(oldest or 0, 1)
    scaled = counts.withColumns({"t_x": F.col("t_x") * scale, "age": F.col("age") * scale})

    def objective(candidates: np.ndarray) -> np.ndarray:
        return total_likelihood(scaled, purchase_likelihood, candidates) / (n or 1) - penalty * np.square(candidates).sum(axis=1)

    r, alpha, a, b = maximise(objective, np.ones(4))
    return PurchaseModel(r, alpha / scale, a, b)


def expected_purchases(model: PurchaseModel, days: float, x: np.ndarray, t_x: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Purchases that each customer is expected to make in the next ``days``."""
    r, alpha, a, b = model
    a = a if abs(a - 1) > 1e-7 else 1 + 1e-7  # the formula's limit
    # the hypergeometric series in its form with small arguments, which converges for any number of purchases
    z = days / (alpha + age + days)
    total, term, k = np.ones_like(z), np.ones_like(z), 0
    while np.abs(term).max(initial=0) > 1e-12 and k < 100_000:
        term = term * (a + b - 1 - r + k) * (a - 1 + k) / ((a + b + x - 1 + k) * (k + 1)) * z
        total, k = total + term, k + 1
    stay = 1 - (1 - z) ** (a - 1) * total
    gone = np.where(x > 0, a / np.where(x > 0, b + x - 1, 1.0) * np.exp((r + x) * (np.log(alpha + age) - np.log(alpha + t_x))), 0.0)
    return (a + b + x - 1) / (a - 1) * stay / (1 + gone)


def spend_likelihood(rows: pd.DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Log-likelihood of each row's mean spend over ``x`` purchases; the second parameter is q - 1."""
    p, q, gamma = parameters + np.array([0, 1, 0])
    counts, at = np.unique(rows["x"].to_numpy(dtype=float), return_inverse=True)
    by_x = np.array([lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * np.log(gamma) + p * x * np.log(x) for x in counts])
    x, spend = counts[at], rows["spend"].to_numpy(dtype=float)
    return by_x[at] + (p * x - 1) * np.log(spend) - (p * x + q) * np.log(gamma + x * spend)


def fit_spend(customers: DataFrame, penalty: float = PENALTY) -> tuple[SpendModel | None, float]:
    """The spend model of repeat buyers and their mean spend; too few of them give no model and the mean of all."""
    repeats = customers.where("x > 0 AND spend > 0")
    n, mean, overall = customers.agg(F.count_if(F.expr("x > 0 AND spend > 0")), F.avg(F.when(F.expr("x > 0 AND spend > 0"), F.col("spend"))),
                                     F.avg("spend")).first()
    if n < LEAST_REPEATS:
        return None, overall or 0.0
    scaled = store(repeats.select("x", (F.col("spend") / mean).alias("spend")), "repeat-spends")

    def objective(candidates: np.ndarray) -> np.ndarray:
        return total_likelihood(scaled, spend_likelihood, candidates) / n - penalty * np.square(candidates).sum(axis=1)

    p, over, gamma = maximise(objective, np.array([2.0, 2.0, 1.0]))
    return SpendModel(p, 1 + over, gamma * mean), mean


def expected_spend(model: SpendModel | None, mean: float) -> Column:
    """Spend per purchase: a repeat buyer's own mean drawn towards the population's, everyone else's the repeat buyers' mean."""
    if model is None:
        return F.lit(mean)
    p, q, gamma = map(F.lit, model)
    return F.when(F.expr("x > 0 AND spend > 0"), p * (gamma + F.col("x") * F.col("spend")) / (p * F.col("x") + q - 1)).otherwise(F.lit(mean))


def lifetime_values(train: DataFrame, test: DataFrame, days: float, penalty: float = PENALTY) -> DataFrame:
    """Add ``expected_purchases`` in the next ``days``, ``expected_spend`` and their product ``score`` to ``test``.

    Both tables hold ``x, t_x, age, spend``.
    """
    purchases, (spending, mean) = fit_purchases(train, penalty), fit_spend(train, penalty)

    @F.pandas_udf("double")
    def bought(x: pd.Series, t_x: pd.Series, age: pd.Series) -> pd.Series:
        return pd.Series(expected_purchases(purchases, days, *(s.to_numpy(dtype=float) for s in (x, t_x, age))))

    return (test.withColumns({"expected_purchases": bought("x", "t_x", "age"), "expected_spend": expected_spend(spending, mean)})
            .withColumn("score", F.col("expected_purchases") * F.col("expected_spend")))


def purchase_histories(spark: SparkSession, source_dir: str, window_id: int) -> DataFrame:
    """Per customer of a window: ``x, t_x, age, spend``, the value that followed and the train or test part."""
    _, _, obs, pred = retail_window_frames(spark, source_dir, [window_id])
    labels = vip_labels(future_value_labels(obs, pred))
    keys = ["window_id", "CustomerID"]
    return (profile_features(obs).join(labels.select(*keys, "ActualCLV"), keys).join(customer_split(labels).select(*keys, "part"), keys)
            .select(*keys, (F.col("Frequency") - 1).alias("x"), F.col("Recency_BGNBD").alias("t_x"), F.col("T_BGNBD").alias("age"),
                    F.col("AvgOrderValue").alias("spend"), F.col("ActualCLV").alias("actual"), "part"))


def run_purchase_spend_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected purchases, spend and value of window 3's test customers, fitted on its training customers."""
    rows = store(purchase_histories(spark, source_dir, 3), "histories")
    cut, end = next((cut, end) for w, _, cut, end in RETAIL_WINDOWS if w == 3)
    days = (pd.Timestamp(end) - pd.Timestamp(cut)).days
    return lifetime_values(rows.where("part = 'train'"), rows.where("part = 'test'"), days).select(
        "window_id", "CustomerID", "actual", "expected_purchases", "expected_spend", "score")
