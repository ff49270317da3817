"""Every job that has a SQL statement returns exactly the statement's rows
(as a multiset; floats compared to 6 decimals) on the small and the odd tables."""

import os

import pytest

from quaver import jobs, sql_definitions
from tests.compare import diff, duck_for, rows_of_duck, rows_of_spark

JOBS = sorted(
    n
    for n in dir(jobs)
    if not n.startswith("_")
    and callable(getattr(jobs, n))
    and getattr(jobs, n).__module__ == "quaver.jobs"
    and hasattr(sql_definitions, n.upper())
)

# Jobs whose result depends on the run date; compared without that column.
DATED = {"fact_track_streaming"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return root, duck_for(root)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_statement(spark, scale, name):
    root, con = scale
    got = rows_of_spark(getattr(jobs, name)(spark, root))
    want = rows_of_duck(con, getattr(sql_definitions, name.upper()))
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"


def test_ordered_reports_keep_their_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    con = duck_for(root)
    for name in ("monthly_sales_trend", "revenue_by_country", "top_tracks_by_revenue", "top_customers_by_ltv"):
        got = rows_of_spark(getattr(jobs, name)(spark, root))
        want = rows_of_duck(con, getattr(sql_definitions, name.upper()))
        assert got == want, name
