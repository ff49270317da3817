"""Records that arrive in parts, and churn by hand."""

import calendar
import datetime as dt
import random

from quaver import jobs
from quaver.plans import pipeline, reports
from quaver.session import work_dir
from quaver.sources.tables import TableStore

ARTIST = "artist_id bigint, name string, file_name string, file_row bigint, landed_at timestamp_ntz"


def _artists(spark, rows):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, f"Band {i}", f"artist/{f}.csv", i, at) for f, i in rows], ARTIST)


def test_second_part_of_a_file_is_loaded_and_a_rerun_adds_nothing(spark):
    store = TableStore(spark, work_dir(spark, "test-parts"))
    rows = [("a", i) for i in range(1, 11)]
    pipeline.load_pending(_artists(spark, rows[:5]), "artist", store, "part-1")
    pipeline.load_pending(_artists(spark, rows[4:]), "artist", store, "part-2")
    pipeline.load_pending(_artists(spark, rows), "artist", store, "all-again")
    pipeline.load_pending(_artists(spark, [*rows, ("b", 11)]), "artist", store, "one-more-file")
    assert sorted(r["artist_id"] for r in pipeline.bronze(store, "artist").collect()) == list(range(1, 12))


def _month_end(index):
    year, month = divmod(index, 12)
    return dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def test_churn_equals_a_count_of_every_month_end(spark):
    rng = random.Random(5)
    bought = [(rng.randrange(8), dt.date(2023, 1, 31) + dt.timedelta(rng.choice((0, 28, 59, 181, 200, 400, 580)))) for _ in range(30)]
    places = [(i, "PT" if i % 2 else None) for i in range(7)] + [(1, "IE"), (1, "IE")]
    got = reports.customer_churn_monthly(
        spark.createDataFrame([*bought, (2, None)], "customer_id bigint, transaction_date date"),
        spark.createDataFrame(places, "customer_id bigint, country string"),
    )
    pairs = {(c, p, d) for c, d in bought for i, p in places if i == c}
    months = [d.year * 12 + d.month - 1 for _, _, d in pairs]
    want = set()
    for m in range(min(months), max(months) + 1):
        for place in {p for _, p in places}:
            last = {}
            for c, p, d in pairs:
                if p == place and d <= _month_end(m):
                    last[c] = max(d, last.get(c, d))
            if last:
                want.add((f"{m // 12}-{m % 12 + 1:02d}", place, len(last), sum(d < _month_end(m - 6) for d in last.values())))
    assert {tuple(r) for r in got.collect()} == want


def test_genre_shares_of_a_month_add_up(spark):
    sales = [(1, dt.date(2024, 1, 2), 3.0), (1, dt.date(2024, 1, 9), 1.0), (2, dt.date(2024, 1, 3), 4.0), (9, dt.date(2024, 2, 3), 5.0)]
    tracks = [(1, "Jazz"), (1, "Jazz"), (2, None)]
    got = reports.genre_share_monthly(
        spark.createDataFrame(sales, "track_id bigint, sale_date date, total_revenue double"),
        spark.createDataFrame(tracks, "track_id bigint, genre_name string"),
    )
    assert {tuple(r) for r in got.collect()} == {("2024-01", "Jazz", 4.0, 0.5), ("2024-01", None, 4.0, 0.5), ("2024-02", None, 5.0, 1.0)}


def test_jobs_on_an_empty_landing_give_empty_typed_results(spark, data_dir, tmp_path):
    for entity in ("customer", "invoice"):
        landed = spark.read.parquet(f"{data_dir}/sf0.001/landed_{entity}.parquet")
        landed.limit(0).write.parquet(str(tmp_path / f"landed_{entity}.parquet"))
    for job in (jobs.customer_current, jobs.customer_version_history, jobs.consume_invoice_feed, jobs.stream_monthly_revenue):
        found = job(spark, str(tmp_path))
        assert found.columns and found.count() == 0
