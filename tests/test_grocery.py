"""Grocery jobs against their DuckDB statements on sf0.01."""

from __future__ import annotations

import pytest

from custlens.plans import grocery as g
from conftest import compare_with_sql

CASES = [
    (g.run_grocery_normalise, g.GROCERY_NORMALISE_SQL),
    (g.run_grocery_audit, g.GROCERY_AUDIT_SQL),
    (g.run_behavioral_features, g.BEHAVIORAL_FEATURES_SQL),
    (g.run_taste_diversity, g.TASTE_DIVERSITY_SQL),
    (g.run_grocery_week_window_labels, g.GROCERY_WEEK_WINDOW_LABELS_SQL),
    (g.run_dataset_context_summary, g.DATASET_CONTEXT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    compare_with_sql(job(spark, sf_dir), duck, sql, rel=1e-9, abs_=1e-9)


def test_taste_diversity_equal_spend(spark):
    # made-up household spending equally on four known products
    obs = spark.createDataFrame([(1, str(p), 5.0) for p in range(4)],
                                "customer_id long, product_id string, revenue double")
    products = spark.createDataFrame([(p,) for p in range(4)], "PRODUCT_ID long")
    got = g.taste_diversity(obs, products).collect()[0]["taste_diversity"]
    assert abs(got - 4.0) < 1e-9


def test_household_taste_follows_spend(spark):
    # made-up baskets of two kinds: a, b and c, or d, e and f; household 2 moves from the first kind to the second
    rows = [(h, f"{h}-{w}", p, 5.0, w) for h, w, kind in [(1, w, "abc") for w in range(1, 13)] + [(3, w, "def") for w in range(1, 13)] +
            [(2, w, "abc" if w < 7 else "def") for w in range(1, 13)] for p in kind]
    norm = spark.createDataFrame(rows, "customer_id long, basket_id string, product_id string, revenue double, week_no int")
    taste, names = g.household_taste(norm, dimensions=2, specs=[("early", 6, 1), ("late", 19, 1)])
    got = {(r["window_id"], r["CustomerID"]): r for r in taste.collect()}
    assert names == ["taste_0", "taste_1", "taste_drift"] and len(got) == 6
    vector = lambda *key: [got[key][n] for n in names[:2]]
    assert vector("early", 2) == pytest.approx(vector("early", 1)) and vector("late", 2) != pytest.approx(vector("late", 1))
    assert got["late", 1]["taste_drift"] == pytest.approx(0, abs=1e-9) and got["late", 2]["taste_drift"] > 0.05
