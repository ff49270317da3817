"""Plan properties: no Python UDFs, filters pushed to the scans, and the
fact-to-dimension reports aggregate the fact before any join."""

import os

import pytest

from quaver import jobs

PURE_JOBS = [
    "top_tracks_by_revenue", "top_customers_by_ltv", "monthly_sales_trend", "top_employees_by_sales",
    "revenue_by_country", "revenue_by_genre", "revenue_by_media_type", "revenue_by_album", "revenue_by_artist",
    "top_tracks_per_genre", "customer_lifetime_value", "monthly_active_customers", "monthly_revenue_by_country",
    "employee_monthly_sales", "customer_cohorts", "invoice_total_reconciliation", "redelivered_rows",
    "late_invoices", "customers_without_invoices", "tracks_never_sold", "artists_without_albums",
    "playlist_summary", "playlists_sharing_name", "merge_playlists_by_name", "track_catalog",
    "tracks_bought_together", "audit_primary_key", "audit_foreign_key", "check_max_length",
    "load_rejects", "load_reconciliation", "landing_manifest", "file_pattern_select", "customer_current",
    "track_current", "change_feed_invoice", "approx_distinct_customers_monthly", "approx_invoice_total_quantiles",
]

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_the_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_load_pattern_and_keys_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.monthly_sales_trend(spark, os.path.join(data_dir, "sf0.001")))
    assert "StringEndsWith(file_name,.csv)" in plan
    assert "IsNotNull(invoice_id)" in plan


def test_reports_aggregate_the_fact_before_joining(spark, data_dir):
    df = jobs.top_tracks_by_revenue(spark, os.path.join(data_dir, "sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    lines = optimized.splitlines()
    # the per-track aggregate sits below the join with the track dimension
    join_depth = next(i for i, line in enumerate(lines) if "Join Inner" in line)
    assert any("Aggregate [track_id" in line for line in lines[join_depth:])
