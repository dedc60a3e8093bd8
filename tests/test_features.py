"""Window features, labels and splits against their DuckDB statements on sf0.01."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from custlens.plans import features as f
from conftest import compare_with_sql

CASES = [
    (f.run_customer_profile_features, f.CUSTOMER_PROFILE_FEATURES_SQL),
    (f.run_basket_gap_stats, f.BASKET_GAP_STATS_SQL),
    (f.run_purchase_regularity, f.PURCHASE_REGULARITY_SQL),
    (f.run_monthly_sequences, f.MONTHLY_SEQUENCES_SQL),
    (f.run_series_summary_features, f.SERIES_SUMMARY_FEATURES_SQL),
    (f.run_ratio_features, f.RATIO_FEATURES_SQL),
    (f.run_future_value_labels, f.FUTURE_VALUE_LABELS_SQL),
    (f.run_vip_labels, f.VIP_LABELS_SQL),
    (f.run_stratified_customer_split, f.STRATIFIED_CUSTOMER_SPLIT_SQL),
    (f.run_train_median_impute, f.TRAIN_MEDIAN_IMPUTE_SQL),
    (f.run_train_standardize, f.TRAIN_STANDARDIZE_SQL),
    (f.run_column_summary, f.COLUMN_SUMMARY_SQL),
    (f.run_vip_feature_contrast, f.VIP_FEATURE_CONTRAST_SQL),
    (f.run_example_customers, f.EXAMPLE_CUSTOMERS_SQL),
    (f.run_rfm_features_elapsed, f.RFM_FEATURES_ELAPSED_SQL),
    (f.run_trailing_monthly_series, f.TRAILING_MONTHLY_SERIES_SQL),
    (f.run_spend_trend_features, f.SPEND_TREND_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    compare_with_sql(job(spark, sf_dir), duck, sql, rel=1e-7, abs_=1e-7)


def test_profile_of_repeated_lines_and_tied_countries(spark, capsys):
    """Made-up customers: distinct values are counted without a copy of every line for each column."""
    day = lambda month, d: datetime(2021, month, d)
    lines = [(1, "A", "x", day(1, 2), "United Kingdom"), (1, "A", "x", day(1, 2), "United Kingdom"), (1, "B", "y", day(3, 2), "France"),
             (2, "C", "x", day(1, 2), "United Kingdom"), (2, "D", "x", day(1, 3), "France"),
             (3, "E", None, day(1, 2), "United Kingdom"), (3, None, "z", day(2, 2), "Zambia"),
             (4, "F", "x", day(1, 2), None)]
    obs = spark.createDataFrame(lines, "CustomerID long, Invoice string, StockCode string, InvoiceDate timestamp_ntz, Country string").select(
        "*", F.lit(1).alias("window_id"), F.lit(2.5).cast("decimal(18,4)").alias("revenue"),
        F.lit("2021-04-01").cast("timestamp_ntz").alias("cut"))
    found = f.profile_features(obs)
    got = found.orderBy("CustomerID").select("Frequency", "ActiveMonths", "ProductDiversity", "IsUK", "Monetary", "Recency").collect()
    assert [tuple(r) for r in got] == [(2, 2, 2, 1, 7.5, 30), (2, 1, 1, 0, 5.0, 88), (1, 2, 1, 1, 5.0, 58), (1, 1, 1, 0, 2.5, 89)]
    capsys.readouterr()
    found.explain()
    assert "Expand" not in capsys.readouterr().out
