"""Revenue forecasts learn from earlier months only.  All rows are made up."""

from quaver.plans.forecast import revenue_forecast

SCHEMA = "country string, month string, revenue double"


def months(n):
    return [f"{2022 + i // 12}-{i % 12 + 1:02d}" for i in range(n)]


def table(spark, rows):
    return {(r["country"], r["month"]): (r["revenue"], r["forecast"]) for r in revenue_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_forecasts_use_no_month_from_their_own_on(spark):
    # A null country, a month without a row, and revenue that swings around its mean.
    rows = [("A", m, 10.0 + 5 * (-1) ** i) for i, m in enumerate(months(30))] + [(None, m, 4.0) for m in months(30) if m != "2024-03"] + [("A", None, 9.0)]
    found = table(spark, rows)
    assert len(found) == 2 * 15 and {m for _, m in found} == {*months(33)[18:]}
    assert found[None, "2024-03"][0] == 0 and found["A", "2024-07"] == found["A", "2024-09"] == (None, 10.0)
    past = [v for v in found.values() if v[0] is not None]
    assert sum(abs(r - f) for r, f in past) < 12 * 10
    # Other revenue from one month on changes no forecast up to that month.
    changed = table(spark, [(c, m, 1000.0 if m and m >= "2024-02" else r) for c, m, r in rows])
    assert all(changed[k][1] == found[k][1] for k in found if k[1] <= "2024-02")
    assert changed["A", "2024-07"][1] > 500


def test_short_and_empty_histories(spark):
    assert table(spark, []) == {}
    assert table(spark, [("A", "2024-01", -3.0), ("B", "2024-02", None)]) == {
        ("A", "2024-02"): (0.0, 0.0), ("B", "2024-02"): (0.0, 0.0),
        **{(c, f"2024-0{m}"): (None, 0.0) for c in "AB" for m in (3, 4, 5)},
    }
