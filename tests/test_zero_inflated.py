"""Zero-inflated lognormal regression on made-up amounts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlens.operators import zero_inflated as zi
from custlens.plans import models


def test_slope_matches_differences():
    rng = np.random.default_rng(1)
    heads, amounts = rng.normal(size=(40, 3)) * 2, np.where(rng.random(40) < 0.5, rng.exponential(30, 40), 0.0)
    _, slope = zi.row_losses(heads, amounts)
    for k in range(3):
        step = np.eye(3)[k] * 1e-6
        change = (zi.row_losses(heads + step, amounts)[0] - zi.row_losses(heads - step, amounts)[0]) / 2e-6
        assert np.allclose(slope[:, k], change, rtol=1e-4, atol=1e-5)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 2))
    some = rng.random(4000) < 1 / (1 + np.exp(-(0.5 + 1.5 * x[:, 0])))
    spread = np.log1p(np.exp(-0.5 + 0.6 * x[:, 1]))
    y = np.where(some, np.exp(3 + 0.8 * x[:, 0] - 0.4 * x[:, 1] + spread * rng.normal(size=4000)), 0.0)
    return spark.createDataFrame([(1, i, 5 + 2 * float(a), float(b), float(v)) for i, ((a, b), v) in enumerate(zip(x, y))],
                                 "window_id int, CustomerID long, a double, b double, ActualCLV double")


def test_planted_heads_are_recovered(rows):
    heads = zi.fit_heads(rows, ["a", "b"], "ActualCLV", ridge=0.0)
    assert np.allclose(heads.weights, [[1.5, 0.8, 0.0], [0.0, -0.4, 0.6], [0.5, 3.0, -0.5]], atol=0.15)


def test_test_loss_is_below_that_of_constants(rows):
    train, test = rows.where("CustomerID % 4 > 0"), rows.where("CustomerID % 4 = 0")

    def loss(features):
        got = models.ziln_scores(train, test, features).toPandas()
        heads = np.stack([np.log(got.p / (1 - got.p)), got.mu, np.log(np.expm1(got.sigma - zi.LEAST_SPREAD))], axis=1)
        return zi.row_losses(heads, got.actual.to_numpy())[0].mean()

    assert loss(["a", "b"]) < loss([]) - 0.2


def test_without_amounts_nothing_is_expected(spark, rows):
    none = rows.withColumn("ActualCLV", F.lit(0.0)).limit(50)
    assert models.ziln_scores(none, none, ["a"]).where("p > 0.1 OR score IS NULL").count() == 0
    assert models.ziln_scores(rows.limit(0), rows.limit(3), ["a"]).count() == 3
