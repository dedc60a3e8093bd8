"""Value-score metrics, targeting and leaderboards against DuckDB statements on sf0.01,
plus the test statistics on hand-worked inputs."""

from __future__ import annotations

import math

import pytest

from custlens.operators import metrics as m
from custlens.plans import evaluation as ev
from conftest import compare_with_sql

CASES = [
    (ev.run_regression_metrics, ev.REGRESSION_METRICS_SQL),
    (ev.run_rank_correlation, ev.RANK_CORRELATION_SQL),
    (ev.run_normalized_gini, ev.NORMALIZED_GINI_SQL),
    (ev.run_capture_lift_at_k, ev.CAPTURE_LIFT_AT_K_SQL),
    (ev.run_decile_table, ev.DECILE_TABLE_SQL),
    (ev.run_metric_suite, ev.METRIC_SUITE_SQL),
    (ev.run_capture_curve, ev.CAPTURE_CURVE_SQL),
    (ev.run_vip_threshold_metrics, ev.VIP_THRESHOLD_METRICS_SQL),
    (ev.run_positive_spend_metrics, ev.POSITIVE_SPEND_METRICS_SQL),
    (ev.run_targeting_strategy_comparison, ev.TARGETING_STRATEGY_COMPARISON_SQL),
    (ev.run_targeting_profit_grid, ev.TARGETING_PROFIT_GRID_SQL),
    (ev.run_campaign_target_list, ev.CAMPAIGN_TARGET_LIST_SQL),
    (ev.run_model_leaderboard, ev.MODEL_LEADERBOARD_SQL),
    (ev.run_delta_vs_past_revenue, ev.DELTA_VS_PAST_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    compare_with_sql(job(spark, sf_dir), duck, sql, rel=1e-7, abs_=1e-7)


def _labels(spark, order):
    # made-up labels 0, 0, 10, 30 scored in a given order
    rows = [(i, float(a), float(s)) for i, (a, s) in enumerate(order)]
    return spark.createDataFrame(rows, "CustomerID long, actual double, score double")


def test_gini_perfect_and_reversed(spark):
    perfect = _labels(spark, [(0, 0), (0, 1), (10, 2), (30, 3)])
    rev = _labels(spark, [(0, 3), (0, 2), (10, 1), (30, 0)])
    a = m.normalized_gini(perfect, [], "CustomerID").collect()[0]
    b = m.normalized_gini(rev, [], "CustomerID").collect()[0]
    assert abs(a["normalized_gini"] - 1) < 1e-12 and abs(b["normalized_gini"] + 7 / 3) < 1e-12
    assert abs(b["normalized_gini_alt"] + 1) < 1e-12


def test_capture_hand_case(spark):
    df = _labels(spark, [(0, 0), (0, 1), (10, 2), (30, 3)])
    row = m.capture_at_k(df, [], "CustomerID", [0.25]).collect()[0]
    assert abs(row["capture"] - 75) < 1e-12 and abs(row["lift"] - 3) < 1e-12


def test_paired_ttest_values(spark):
    # made-up per-window results for two models
    rows = [(w, "a", g) for w, g in [(1, 0.5), (2, 0.6), (3, 0.7)]] + \
           [(w, "b", g) for w, g in [(1, 0.4), (2, 0.4), (3, 0.6)]]
    df = spark.createDataFrame(rows, "window_id int, model string, normalized_gini double")
    r = ev.paired_ttest(df).collect()[0]
    # d = 0.1, 0.2, 0.1: mean 0.1333, sd 0.05774, t = 4.0, df = 2, p = 0.0572
    assert r["best_model"] == "a" and abs(r["t"] - 4.0) < 1e-9
    assert abs(r["p_value"] - 0.05719095841793653) < 1e-9 and r["significant"] is False


def test_wilcoxon_exact(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate([1.0, 2.0, 3.0, 4.0, -5.0])],
                               "window_id int, d double")
    r = ev.wilcoxon_test(df).collect()[0]
    assert r["w_plus"] == 10 and r["w_minus"] == 5 and r["w"] == 5
    assert abs(r["p_value"] - 0.625) < 1e-12


def test_group_tests(spark):
    # made-up groups: a = 1, 2, 3 and b = 4, 5, 6
    rows = [(i, g, float(v)) for i, (g, v) in enumerate([("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5), ("b", 6)])]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    r = ev.group_tests(df, "g", "v", "id").collect()[0]
    assert abs(r["f_stat"] - 13.5) < 1e-9 and abs(r["f_p"] - 0.021311641128756723) < 1e-9
    assert abs(r["h_stat"] - 3.857142857142857) < 1e-9
    assert abs(r["h_p"] - math.erfc(math.sqrt(3.857142857142857 / 2))) < 1e-9


def test_signed_rank_sums_are_zero_without_differences(spark):
    from custlens.plans.evaluation import wilcoxon_test

    row = wilcoxon_test(spark.createDataFrame([(1, 0.0), (2, 0.0)], "window_id int, d double")).first()
    assert (row["n"], row["w_plus"], row["w_minus"], row["w"], row["p_value"]) == (0, 0.0, 0.0, None, None)


def test_window_without_buyers_keeps_its_row(spark):
    # made-up scores: nobody bought in window 2
    rows = [(1, 1, 10.0, 8.0), (1, 2, 20.0, 20.0), (2, 1, 0.0, 5.0)]
    df = spark.createDataFrame(rows, "window_id int, CustomerID long, actual double, score double")
    out = {r["window_id"]: r for r in m.positive_spend_metrics(df, ["window_id"]).collect()}
    assert tuple(out[2])[1:] == (0, None, None, None, None)
    assert out[1]["n_pos"] == 2 and out[1]["mae"] == 1.0 and out[1]["mape"] == 10.0


def test_first_table_wins_among_repeated_results(spark):
    cols = "window_id int, model string, normalized_gini double, capture_10 double, mae double"
    first = spark.createDataFrame([(1, "a", 0.9, 50.0, 1.0)], cols)
    second = spark.createDataFrame([(1, "a", 0.1, 10.0, 9.0), (2, "a", 0.7, 30.0, 3.0)], cols)
    board = ev.model_leaderboard(ev.stack_results(first, second)).first()
    assert board["n_windows"] == 2 and abs(board["gini_mean"] - 0.8) < 1e-12


def test_suite_results_are_stored(spark, small_dir):
    """Later steps read the few result rows from storage; their plans don't hold the whole suite."""
    plan = ev.suite_results(spark, small_dir)._jdf.queryExecution().toString()
    assert "Join" not in plan and "InMemoryRelation" not in plan and len(plan) < 10_000
