"""Sums of money: exact, whatever the order, and whole for amounts beyond any decimal.
All amounts are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quaver.functions.text import money_sum
from quaver.plans import quality, reports


@pytest.mark.parametrize(
    "amounts, total",
    [([0.1, 0.2, None], 0.3), ([None], None), ([1e30, 0.5, 1e30], 2e30), ([-1e30, None], -1e30), ([1e15, -0.25], 999999999999999.75)],
)
def test_sums_of_money(spark, amounts, total):
    rows = spark.createDataFrame([(a,) for a in amounts], "a double")
    assert rows.agg(money_sum(F.col("a"))).first()[0] == total


def test_one_huge_amount_does_not_stop_the_reports(spark):
    sales = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1e30), (1, dt.date(2024, 2, 1), 0.1), (1, dt.date(2024, 2, 1), 0.2)],
                                  "track_id bigint, sale_date date, total_revenue double")
    assert [tuple(r) for r in reports.monthly_sales_trend(sales).collect()] == [("2024-01", 1e30), ("2024-02", 0.3)]
    tracks = spark.createDataFrame([(1, "Song")], "track_id bigint, name string")
    assert reports.top_tracks_by_revenue(sales, tracks).first()["total_revenue"] == 1e30


def test_reconciliation_tells_cents_and_huge_totals(spark):
    headers = spark.createDataFrame([(1, 1.98), (2, 1.97), (3, 1e30), (4, 1e30), (5, None)], "invoice_id bigint, total double")
    lines = spark.createDataFrame([(1, 0.99, 2), (2, 0.99, 2), (3, 1e30, 1), (4, 1.0, 1), (5, 1.0, 1)], "invoice_id bigint, unit_price double, quantity bigint")
    found = quality.invoice_total_reconciliation(headers, lines)
    assert sorted(r["invoice_id"] for r in found.collect()) == [2, 4, 5]
