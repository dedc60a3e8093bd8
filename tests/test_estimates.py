"""Approximate aggregates, bootstrap intervals and uplift learners against exact values or planted effects."""

from __future__ import annotations

import numpy as np
import pytest
from custlens.plans import  uplift_models


def gini(actual, score):
    area = lambda key: (actual[np.argsort(key, kind="stable")] * np.arange(len(actual), 0, -1)).sum() / actual.sum() - len(actual) / 2
    return area(score) / area(actual)


def test_learners_find_a_planted_effect(spark, monkeypatch):
    monkeypatch.setattr(uplift_models, "TREES", 15)
    rng = np.random.default_rng(7)
    n, features = 3000, uplift_models.UPLIFT_FEATURES
    x, treated = rng.random((n, len(features))), rng.integers(0, 2, n)
    # made-up customers: contact helps those with a high first feature only
    bought = rng.random(n) < 0.2 + 0.6 * treated * (x[:, 0] > 0.5)
    rows = [(f"c{i}", int(t), int(b), "test" if i % 3 == 0 else "train", *map(float, v)) for i, (t, b, v) in enumerate(zip(treated, bought, x))]
    table = spark.createDataFrame(rows, ["client_id", "treatment_flg", "target", "part", *features])
    scores = uplift_models.learner_scores(table).cache()
    assert scores.groupBy("model").count().where("count <> 1000").count() == 0
    qini = {r["model"]: r["qini_auc"] for r in uplift_models.learner_qini(scores).collect()}
    assert all(qini[m] > qini["random"] + 0.05 for m in ("s_learner", "t_learner", "class_transform", "x_learner")), qini
