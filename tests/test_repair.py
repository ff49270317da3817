"""Rejected records that are only written differently are loaded.  All rows are made up."""

import datetime as dt

from quaver.plans import pipeline
from quaver.plans.repair import repair_rejects
from quaver.session import work_dir
from quaver.sources.tables import TableStore
from quaver.specs import ENTITIES


def land(spark, entity, rows):
    names = ENTITIES[entity].columns
    rows = [tuple(r.get(c) for c in names) + ("a.csv", r["row"], dt.datetime(2024, 1, 1)) for r in rows]
    return spark.createDataFrame(rows, ENTITIES[entity].landed_schema)


def repair(store, landed, entity):
    found = repair_rejects(landed, entity, store).collect()
    return sorted((r["file_row"], r["repaired"], r["column_name"], r["reason"]) for r in found)


def test_lengths_and_prices_of_tracks(spark):
    store = TableStore(spark, work_dir(spark, "test-repair"))
    cases = [("5:07", "0,99"), (" 61:00 ", "1"), ("5:60", "1"), ("3:10", "1,2,3"), ("100", "0.5"), ("1:00", "1")]
    rows = [{"row": n, "track_id": n, "milliseconds": ms, "unit_price": price} for n, (ms, price) in enumerate(cases)]
    landed = land(spark, "track", rows + rows[-1:])
    pipeline.load_pending(landed, "track", store, "one")
    before = store.read("_ledger", "track").groupBy().sum("rejected_rows").first()[0]
    want = [(0, True, None, None), (1, True, None, None), (2, False, "milliseconds", "type"), (3, False, "unit_price", "type"), (5, True, None, None), (5, True, None, None)]
    assert before == 6 and repair(store, landed, "track") == want
    loaded = sorted((r["track_id"], r["milliseconds"], r["unit_price"]) for r in pipeline.bronze(store, "track").collect())
    assert loaded == [(0, 307000, 0.99), (1, 3660000, 1.0), (4, 100, 0.5), (5, 60000, 1.0), (5, 60000, 1.0)]
    # What stays rejected keeps its first reason; a second repair and a second load add nothing.
    assert sorted((r["file_row"], r["column_name"]) for r in pipeline.rejects(store, "track").collect()) == [(2, "milliseconds"), (3, "milliseconds")]
    assert repair(store, landed, "track") == [w for w in want if not w[1]]
    pipeline.load_pending(landed, "track", store, "two")
    assert pipeline.bronze(store, "track").count() == 5
    assert store.read("_ledger", "track").groupBy().sum("rejected_rows").first()[0] == 2


def test_dates_must_exist(spark):
    store = TableStore(spark, work_dir(spark, "test-repair"))
    dates = ["29/02/2024", "30/02/2024", "1/2/2024", None]
    landed = land(spark, "invoice", [{"row": n, "invoice_id": n, "customer_id": 1, "invoice_date": d, "total": "1"} for n, d in enumerate(dates)])
    assert repair(store, landed, "invoice") == []
    pipeline.load_pending(landed, "invoice", store, "one")
    assert repair(store, landed, "invoice") == [(0, True, None, None), (1, False, "invoice_date", "type"), (2, False, "invoice_date", "type")]
    assert {r["invoice_date"] for r in pipeline.bronze(store, "invoice").collect()} == {None, dt.datetime(2024, 2, 29)}
