"""Learned models on planted data: spend driven by one feature among noise."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from custlens.operators import metrics as m
from custlens.operators import ranking
from custlens.plans import models as mo


def _planted(spark, n=400, seed=3):
    # made-up customers: purchase chance and spend rise with `driver`; `noise` is unrelated
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        driver = rng.random()
        noise = rng.random()
        buys = rng.random() < 1 / (1 + math.exp(-(4 * driver - 2)))
        y = math.exp(3 + 3 * driver + rng.gauss(0, 0.3)) if buys else 0.0
        part = "test" if i % 5 == 0 else "train"
        rows.append((1, i, driver, noise, y, part))
    return spark.createDataFrame(rows, "window_id int, CustomerID long, driver double, noise double, "
                                       "ActualCLV double, part string")


def test_hurdle_beats_mean_on_planted_data(spark):
    df = _planted(spark)
    train, test = df.filter(F.col("part") == "train"), df.filter(F.col("part") == "test")
    scores = mo.hurdle_scores(train, test, ["driver", "noise"])
    assert scores.filter(F.col("score") < 0).count() == 0
    g = m.normalized_gini(scores, [], "CustomerID").collect()[0]["normalized_gini"]
    mean_scores = test.select("CustomerID", F.col("ActualCLV").alias("actual"), F.lit(1.0).alias("score"))
    g_mean = m.normalized_gini(mean_scores, [], "CustomerID").collect()[0]["normalized_gini"]
    assert g > g_mean + 0.2


def test_ignored_feature_has_zero_importance(spark):
    df = _planted(spark, n=200).withColumn("constant", F.lit(1.0))
    train, test = df.filter(F.col("part") == "train"), df.filter(F.col("part") == "test")
    imp = {r["feature"]: r for r in mo.permutation_importance(train, test, ["driver", "constant"], repeats=3)
           .collect()}
    # a constant column is never used by a split, so shuffling it changes nothing
    assert imp["constant"]["importance_mean"] == 0.0 and imp["constant"]["importance_std"] == 0.0
    assert imp["driver"]["importance_mean"] > 0.0


def test_intervals_cover_and_use_every_feature(spark):
    df = _planted(spark, n=1500).withColumn("IsVIP", F.lit(0))
    rows = mo.quantile_conformal(df, ["noise", "driver"]).toPandas()
    assert len(rows) == 300 and (rows["lower"] <= rows["upper"]).all()
    covered = ((rows["lower"] <= rows["actual"]) & (rows["actual"] <= rows["upper"])).mean()
    assert abs(covered - 0.95) < 3 * math.sqrt(0.0475 / len(rows))
    # spend depends on the second feature alone, so its leaves must differ
    assert rows["raw_upper"].nunique() > 2


def test_sigma_is_the_customers_own(spark):
    df = _planted(spark)
    rows = mo.ziln_scores(df.filter("part = 'train'"), df.filter("part = 'test'"), ["driver", "noise"]).toPandas()
    assert rows["sigma"].nunique() > 10 and rows["sigma"].between(0.01, 3).all() and rows["p"].between(0, 1).all()
    assert rows["score"].between(0, 200000).all()


def test_saved_models_score_alike(spark, tmp_path):
    from pyspark.ml import PipelineModel

    df = _planted(spark, n=200)
    train, test = df.filter("part = 'train'"), df.filter("part = 'test'")
    scores = mo.learned_scores(train, test, "boosted_log", ["driver", "noise"], save_to=f"{tmp_path}/model")
    again = PipelineModel.load(f"{tmp_path}/model").transform(test).select(
        "CustomerID", F.greatest(F.lit(0.0), F.expm1("_p")).alias("again"))
    assert scores.join(again, "CustomerID").filter("abs(score - again) > 1e-9").count() == 0
    # boosting stops early on the held-out slice
    assert len(PipelineModel.load(f"{tmp_path}/model").stages[-1].trees) < mo.GBT_ROUNDS


def test_features_are_computed_once(spark, small_dir):
    """Whoever reads the table, reads stored features and not the lines again."""
    assert not [path for path in mo.model_table(spark, small_dir, [3]).inputFiles() if "retail_lines" in path]


def test_interval_trees_open_their_own_window(spark, monkeypatch):
    """Rows for the trees are stored by window."""
    seen, leaves = [], mo.quantile_leaves
    monkeypatch.setattr(mo, "quantile_leaves", lambda rows, features: seen.extend(rows.inputFiles()) or leaves(rows, features))
    mo.quantile_conformal(_planted(spark, n=400).withColumn("IsVIP", F.lit(0)), ["driver"])
    assert {path.split("/")[-2] for path in seen} == {"window_id=1"}


def test_only_donated_values_are_ranked(spark, monkeypatch):
    """Rankings of shuffled values carry no whole feature rows."""
    ranked, rank_rows = [], ranking.rank_rows
    monkeypatch.setattr(ranking, "rank_rows", lambda df, order, group=(), **more: ranked.append((df.columns, group)) or rank_rows(df, order, group, **more))
    df = _planted(spark, n=100)
    mo.permutation_importance(df.filter("part = 'train'"), df.filter("part = 'test'"), ["driver", "noise"], repeats=2).collect()
    assert [columns for columns, group in ranked if "rep" in group] and not any("x" in columns for columns, group in ranked if "rep" in group)
