"""Probabilistic customer value against planted parameters, simulated buyers and direct formulas."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
import pytest

from custlens.plans import lifetime


def simulated(n, r, alpha, a, b, days, ahead, seed=1):
    """Made-up buyers of the purchase process: histories up to their age, and purchases in the time ahead."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        rate, leave, age = rng.gamma(r, 1 / alpha), rng.beta(a, b), int(rng.integers(days // 3, days))
        t, x, last, later = 0.0, 0, 0.0, 0
        while rng.random() >= leave or t == 0.0:
            t += rng.exponential(1 / rate)
            if t > age + ahead:
                break
            x, last, later = (x + 1, t, later) if t <= age else (x, last, later + 1)
        rows.append((x, int(np.ceil(last)), age, later))
    return pd.DataFrame(rows, columns=["x", "t_x", "age", "later"])


def test_planted_purchase_parameters_are_recovered(spark):
    planted = lifetime.PurchaseModel(0.8, 25.0, 0.9, 3.0)
    buyers = simulated(12_000, *planted, days=600, ahead=180)
    found = lifetime.fit_purchases(spark.createDataFrame(buyers), penalty=0.0)
    assert found.r == pytest.approx(planted.r, rel=0.1) and found.alpha == pytest.approx(planted.alpha, rel=0.15)
    assert found.a / (found.a + found.b) == pytest.approx(planted.a / (planted.a + planted.b), rel=0.15)
    expected = lifetime.expected_purchases(found, 180, *(buyers[c].to_numpy(float) for c in ("x", "t_x", "age")))
    assert expected.sum() == pytest.approx(buyers.later.sum(), rel=0.06)
    assert np.corrcoef(expected, buyers.later)[0, 1] > 0.7


def test_purchase_likelihood_and_forecast_match_direct_formulas():
    r, alpha, a, b = model = lifetime.PurchaseModel(0.7, 12.0, 1.3, 2.4)
    rows = pd.DataFrame([(0, 0, 40, 1), (1, 7, 40, 1), (3, 38, 90, 2), (12, 89, 90, 1)], columns=["x", "t_x", "age", "n"])
    beta = lambda p, q: lgamma(p) + lgamma(q) - lgamma(p + q)
    for row, found in zip(rows.itertuples(), lifetime.purchase_likelihood(rows, np.array(model))):
        x, t_x, age = row.x, row.t_x, row.age
        active = np.exp(beta(a, b + x) - beta(a, b)) * (alpha + age) ** -(r + x)
        gone = np.exp(beta(a + 1, b + x - 1) - beta(a, b)) * (alpha + t_x) ** -(r + x) if x else 0
        assert found == pytest.approx(row.n * (lgamma(r + x) - lgamma(r) + r * np.log(alpha) + np.log(active + gone)))
    series = lambda p, q, s, z: sum(np.exp(lgamma(p + k) - lgamma(p) + lgamma(q + k) - lgamma(q) - lgamma(s + k) + lgamma(s) - lgamma(k + 1)) * z ** k
                                    for k in range(2000))
    for row, found in zip(rows.itertuples(), lifetime.expected_purchases(model, 30.0, *(rows[c].to_numpy(float) for c in ("x", "t_x", "age")))):
        x, t_x, age = row.x, row.t_x, row.age
        stay = 1 - ((alpha + age) / (alpha + age + 30)) ** (r + x) * series(r + x, b + x, a + b + x - 1, 30 / (alpha + age + 30))
        gone = a / (b + x - 1) * ((alpha + age) / (alpha + t_x)) ** (r + x) if x else 0
        assert found == pytest.approx((a + b + x - 1) / (a - 1) * stay / (1 + gone))


def test_planted_spend_parameters_are_recovered(spark):
    rng = np.random.default_rng(3)
    p, q, gamma, n = 6.0, 4.0, 15.0, 8000
    x = rng.integers(1, 12, n)
    spend = rng.gamma(p * x, 1 / (x * rng.gamma(q, 1 / gamma, n)))
    frame = spark.createDataFrame(pd.DataFrame({"x": x, "spend": spend}))
    found, mean = lifetime.fit_spend(frame, penalty=0.0)
    assert found.q == pytest.approx(q, rel=0.1) and found.p * found.gamma == pytest.approx(p * gamma, rel=0.1)
    assert found.p == pytest.approx(p, rel=0.2)
    likelihood = lambda *own: lifetime.spend_likelihood(pd.DataFrame({"x": x, "spend": spend}), np.array(own)).sum()
    assert likelihood(found.p, found.q - 1, found.gamma) >= likelihood(p, q - 1, gamma)
    # one-time buyers get the repeat buyers' mean, others a value between their own and the population's
    rows = spark.createDataFrame([(0, 500.0), (2, 500.0), (50, 500.0)], "x long, spend double")
    one, few, many = (r[0] for r in rows.select(lifetime.expected_spend(found, mean)).collect())
    assert one == pytest.approx(spend.mean()) and one < few < many < 500


def test_few_or_no_customers_have_values(spark):
    rows = spark.createDataFrame([(0, 0, 30, 10.0), (2, 20, 40, 30.0), (0, 0, 0, 20.0)], "x long, t_x int, age int, spend double")
    got = lifetime.lifetime_values(rows, rows, 90).toPandas()
    assert (got.expected_spend == 20.0).all() and got.expected_purchases.ge(0).all() and np.isfinite(got.score).all()
    assert lifetime.lifetime_values(rows.limit(0), rows.limit(0), 90).count() == 0


def test_stored_customers_are_valued(spark, sf_dir):
    got = lifetime.run_purchase_spend_value(spark, sf_dir).toPandas()
    assert got.CustomerID.is_unique and (got.score >= 0).all() and np.isfinite(got.score).all()
    assert np.corrcoef(got.score.rank(), got.actual.rank())[0, 1] > 0.2
