"""A kept warehouse: runs that add to it, folded loads, tables created once."""

import datetime as dt
import os

import pytest

from quaver import jobs
from quaver.plans import pipeline
from quaver.session import work_dir
from quaver.sources.tables import TableStore
from quaver.streaming import feeds

PLAYLIST = "playlist_id bigint, playlist_name string, file_name string, file_row bigint, landed_at timestamp_ntz"


def load(spark, store, day, names):
    rows = [(i, n, f"p/{day:02d}.csv", i, dt.datetime(2024, 1, day)) for i, n in enumerate(names)]
    pipeline.load_pending(spark.createDataFrame(rows, PLAYLIST), "playlist", store, f"day-{day}")


def stored(store):
    return sorted(map(tuple, pipeline.bronze(store, "playlist").select("load_id", "file_row", "playlist_name", "landed_at").collect()))


def test_folded_loads_keep_rows_loads_and_what_is_known(spark):
    store = TableStore(spark, work_dir(spark, "test-fold"))
    for day in range(1, 9):
        load(spark, store, day, ["a", "b", "x" * 501])
    rows, rejects = stored(store), pipeline.rejects(store, "playlist").count()
    for _ in range(2):
        pipeline.fold_loads(store, "playlist")
        assert stored(store) == rows and pipeline.data_files(store, "playlist") == 1 and pipeline.rejects(store, "playlist").count() == rejects == 8
    load(spark, store, 3, ["a", "b", "x" * 501])
    assert stored(store) == rows
    load(spark, store, 9, ["new"])
    assert len(stored(store)) == len(rows) + 1 and pipeline.data_files(store, "playlist") == 2
    assert feeds.loaded_rows(store, "playlist", ["day-2", "day-9"]).count() == 3


@pytest.fixture
def landed(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_runs_add_to_one_warehouse(spark, landed):
    folder = work_dir(spark, "test-warehouse")
    runs = {(r["run"], r["layer"], r["table_name"]): (r["rows_before"], r["row_count"]) for r in jobs.warehouse_runs(spark, landed, folder).collect()}
    assert len(runs) == 3 * 23
    for (run, *table), (before, _) in runs.items():
        assert before == (runs[run - 1, *table][1] if run > 1 else 0)
    want = {(r["layer"], r["table_name"]): r["row_count"] for r in jobs.refresh_all_layers(spark, landed).collect()}
    assert {k: runs[3, *k][1] for k in want} == want
    store = TableStore(spark, folder)
    pipeline.load_pending_all(spark, landed, store)
    assert {k[1:]: n for k, (_, n) in runs.items() if k[0] == 3} == pipeline.stored_rows(store)


def test_facts_are_created_once(spark, landed):
    found = jobs.create_fact_tables(spark, landed).collect()
    assert [(r["attempt"], r["created"]) for r in found] == [(1, True), (1, True), (2, False), (2, False)]
    assert [r["row_count"] for r in found[:2]] == [r["row_count"] for r in found[2:]] and found[0]["row_count"] > 0


def test_loads_of_a_backlog_stay_apart_until_folded(spark, landed):
    found = {r["entity"]: r for r in jobs.compact_bronze_loads(spark, landed).collect()}
    lines = found["invoice_line"]
    assert lines["loads"] > 50 and lines["files_before"] >= lines["loads"] and lines["files_after"] == 1
    assert {e: r["row_count"] for e, r in found.items()} == {r["entity"]: r["loaded_rows"] for r in jobs.load_pending_all(spark, landed).collect()}
