"""Feed consumers: restarts resume, replays change nothing, late loads are delivered.
All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quaver.plans import pipeline
from quaver.session import work_dir
from quaver.sources.tables import TableStore
from quaver.streaming import feeds

PLAYLIST = "playlist_id bigint, playlist_name string, file_name string, file_row bigint, landed_at timestamp_ntz"
COLUMNS = ["playlist_id", "playlist_name"]


def at(day):
    return dt.datetime(2024, 1, day)


def load(spark, store, load_id, rows):
    """Load rows of (day of landing, playlist id, name)."""
    landed = [(i, name, f"p/{day:02d}.csv", n, at(day)) for n, (day, i, name) in enumerate(rows)]
    pipeline.load_pending(spark.createDataFrame(landed, PLAYLIST), "playlist", store, load_id)


def follow(store, name, merge, since=None):
    feeds.start_consumer(store, "playlist", name, merge, since, available_now=True).awaitTermination()


@pytest.fixture
def store(spark):
    return TableStore(spark, work_dir(spark, "test-feeds"))


def test_current_state_takes_late_and_repeated_loads(spark, store):
    merge = feeds.merge_latest(store, "silver", "current", "playlist_id", COLUMNS)
    load(spark, store, "one", [(1, 1, "Morning"), (1, 2, "Noon"), (5, 1, "Evening")])
    follow(store, "current", merge)
    # Landed before what the consumer has seen, loaded after it.
    load(spark, store, "two", [(3, 1, "Stale"), (3, 3, "Night"), (6, 2, None)])
    follow(store, "current", merge)
    want = [(1, "Evening", at(5)), (2, None, at(6)), (3, "Night", at(3))]
    for _ in range(2):
        rows = store.read("silver", "current").select(*COLUMNS, "landed_at").collect()
        assert sorted(rows, key=lambda r: r[0]) == want
        merge(feeds.loaded_rows(store, "playlist", ["one"]))


def test_a_late_row_takes_its_place_between_versions(spark, store):
    merge = feeds.merge_versions(store, "silver", "versions", "playlist_id", COLUMNS)
    load(spark, store, "one", [(1, 1, "A"), (2, 1, "A"), (4, 1, "A"), (5, 2, None)])
    follow(store, "versions", merge)
    load(spark, store, "two", [(3, 1, "B")])
    follow(store, "versions", merge)
    merge(feeds.loaded_rows(store, "playlist", ["two"]))
    rows = store.read("silver", "versions").select(*COLUMNS, "valid_from", "valid_to", "is_current").collect()
    assert sorted(rows, key=lambda r: (r[0], r[2])) == [
        (1, "A", at(1), at(3), False), (1, "B", at(3), at(4), False), (1, "A", at(4), None, True), (2, None, at(5), None, True)
    ]


def test_copies_keep_repeats_and_their_own_offsets(spark, store):
    load(spark, store, "one", [(1, 1, "A"), (2, 1, "A"), (2, 1, "A")])
    for name, since, want in (("a", None, 3), ("b", at(1), 2)):
        merge = feeds.copy_rows(store, "sinks", name, ["playlist_id"])
        follow(store, name, merge, since)
        follow(store, name, merge, since)
        assert store.read("sinks", name).count() == want


def test_a_failed_merge_is_tried_again(spark, store):
    load(spark, store, "one", [(1, 1, "A")])
    copy = feeds.copy_rows(store, "sinks", "a", ["playlist_id"])

    def fail(rows):
        copy(rows)
        raise RuntimeError("the sink went away")

    with pytest.raises(Exception, match="went away"):
        follow(store, "a", fail)
    follow(store, "a", copy)
    assert store.read("sinks", "a").count() == 1


def test_a_load_without_a_ledger_entry_is_not_delivered(spark, store):
    load(spark, store, "one", [(1, 1, "A")])
    dead = store.read("bronze", "playlist").withColumn("load_id", F.lit("dead")).checkpoint()
    store.write_partition(dead, "bronze", "playlist", "load_id")
    follow(store, "a", feeds.copy_rows(store, "sinks", "a", ["playlist_id"]))
    assert store.read("sinks", "a").count() == 1


def test_distinct_rows_and_totals_of_first_arrivals(spark, store):
    def total(rows, by):
        return rows.groupBy(*by, "playlist_name").agg(F.count("*").alias("n"))

    merges = {
        "rows": feeds.merge_distinct(store, "silver", "rows", "playlist_id", lambda r: r.select(*COLUMNS)),
        "totals": feeds.merge_totals(
            store, "gold", "totals", "playlist_id", COLUMNS, total, lambda t: t.groupBy("playlist_name").agg(F.sum("n").alias("n"))
        ),
    }
    wants = [({(1, "B"), (2, "B")}, {("B", 2)}), ({(1, "B"), (2, "B"), (1, "A")}, {("A", 1), ("B", 1)})]
    for load_id, rows, want in (("one", [(2, 1, "B"), (2, 2, "B"), (3, 2, "B")], wants[0]), ("two", [(1, 1, "A")], wants[1])):
        load(spark, store, load_id, rows)
        for name, merge in merges.items():
            follow(store, name, merge)
        found = store.read("silver", "rows").select(*COLUMNS).collect()
        assert len(found) == len(want[0]) and {tuple(r) for r in found} == want[0]
        assert {tuple(r) for r in store.read("gold", "totals").collect()} == want[1]


def test_keys_keep_their_bucket_when_shuffle_partitions_change(spark, store):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for day, partitions in ((1, "4"), (2, "7")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            load(spark, store, f"day-{day}", [(day, i, f"{day}") for i in range(20)])
            follow(store, f"on-{partitions}", feeds.merge_latest(store, "silver", "current", "playlist_id", COLUMNS))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = store.read("silver", "current").collect()
    assert sorted(r["playlist_id"] for r in rows) == list(range(20)) and {r["playlist_name"] for r in rows} == {"2"}
