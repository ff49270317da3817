"""Sketch results stay within their stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from quaver import jobs


def test_quantiles_within_rank_band(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    totals = sorted(
        r[0] for r in jobs.dim_invoice(spark, root).where(F.col("total").isNotNull()).select("total").collect()
    )
    n = len(totals)
    for r in jobs.approx_invoice_total_quantiles(spark, root).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, r


def test_distinct_customers_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r["month"]: (r["approx_customers"], r["invoices"])
              for r in jobs.approx_distinct_customers_monthly(spark, root).collect()}
    exact = {r["month"]: (r["customers"], r["invoices"]) for r in jobs.monthly_active_customers(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for month, (est, invoices) in approx.items():
        assert abs(est - exact[month][0]) <= 0.05 * exact[month][0]
        assert invoices == exact[month][1]


def test_heavy_hitters_cover_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = jobs.dim_invoice_line(spark, root)
    n = lines.count()
    counts = {r[0]: r[1] for r in lines.where("track_id is not null").groupBy("track_id").count().collect()}
    got = {r["track_id"]: r["approx_lines"] for r in jobs.heavy_hitter_tracks(spark, root).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[t] >= 0.005 * n and abs(got[t] - counts[t]) <= 0.001 * n for t in got)
