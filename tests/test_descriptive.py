"""Descriptive jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from custlens.plans import descriptive as d
from custlens.sources import retail
from conftest import compare_with_sql

CASES = [
    (d.run_rfm_metrics, d.RFM_METRICS_SQL),
    (d.run_cohort_retention, d.COHORT_RETENTION_SQL),
    (d.run_top_customers, d.TOP_CUSTOMERS_SQL),
    (d.run_revenue_by_country, d.REVENUE_BY_COUNTRY_SQL),
    (d.run_home_abroad_rollup, d.HOME_ABROAD_ROLLUP_SQL),
    (d.run_churn_candidates, d.CHURN_CANDIDATES_SQL),
    (d.run_churn_tier_crosstab, d.CHURN_TIER_CROSSTAB_SQL),
    (d.run_monthly_active, d.MONTHLY_ACTIVE_SQL),
    (d.run_rfm_segments, d.RFM_SEGMENTS_SQL),
    (d.run_retention_matrix, d.RETENTION_MATRIX_SQL),
    (d.run_segment_summary, d.SEGMENT_SUMMARY_SQL),
    (d.run_rfm_grid, d.RFM_GRID_SQL),
    (d.run_rfm_cell_drilldown, d.RFM_CELL_DRILLDOWN_SQL),
    (d.run_dashboard_kpis, d.DASHBOARD_KPIS_SQL),
    (d.run_data_profile, d.DATA_PROFILE_SQL),
    (d.run_top_countries, d.TOP_COUNTRIES_SQL),
    (d.run_spend_histogram, d.SPEND_HISTOGRAM_SQL),
    (d.run_rfm_quartile_counts, d.RFM_QUARTILE_COUNTS_SQL),
    (d.run_systematic_sample, d.SYSTEMATIC_SAMPLE_SQL),
    (retail.run_clean_load, retail.CLEAN_LOAD_SQL),
    (retail.run_cleaning_funnel, retail.CLEANING_FUNNEL_SQL),
    (retail.run_upload_clean, retail.UPLOAD_CLEAN_SQL),
    (d.run_rfm_threshold_segments, d.RFM_THRESHOLD_SEGMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    compare_with_sql(job(spark, sf_dir), duck, sql)


def test_segments_on_odd_rows(spark, duck_odd):
    """Nulls, repeated rows and repeated keys change nothing in the definitions."""
    compare_with_sql(d.run_rfm_segments(spark, duck_odd[0]), duck_odd[1], d.RFM_SEGMENTS_SQL)
