"""Continuous landing loads: files arriving over time load once, a restart
resumes, and a replayed micro-batch adds nothing."""

import datetime as dt

from pyspark.sql import functions as F

from quaver.plans import pipeline
from quaver.session import work_dir
from quaver.sources.tables import TableStore

SCHEMA = (
    "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price string, quantity string, "
    "file_name string, file_row bigint, landed_at timestamp_ntz"
)


def _wave(spark, day, n, bad=0):
    t = dt.datetime(2024, 1, day, 1, 0)
    f = f"invoice_line/2024/01/{day:02d}/invoice_line_202401{day:02d}_s000.csv"
    rows = [(day * 100 + i, day, i, "0.99", "1", f, i + 1, t) for i in range(n)]
    rows += [(day * 100 + n + i, day, 1, "0,99", "1", f, n + i + 1, t) for i in range(bad)]
    return spark.createDataFrame(rows, SCHEMA)


def test_same_file_landing_again_is_not_reloaded(spark):
    store = TableStore(spark, work_dir(spark, "test-store"))
    wave = _wave(spark, 3, 3)
    pipeline.load_pending(wave, "invoice_line", store, "run-1")
    pipeline.load_pending(wave, "invoice_line", store, "run-2")
    assert pipeline.bronze(store, "invoice_line").count() == 3
