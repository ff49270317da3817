"""Contract checks before writes, widening a limit, and key audits."""

import pytest

from quaver.operators import contracts
from quaver.session import work_dir
from quaver.sources.tables import TableStore
from quaver.specs import SILVER_LIMITS, widened


def _tracks(spark, composer_length):
    return spark.createDataFrame(
        [(1, 1, "n", "c" * composer_length, "MP3", "Rock", 1, 1, 0.99)],
        "track_id bigint, album_id bigint, name string, composer string, media_type_name string, "
        "genre_name string, milliseconds bigint, bytes bigint, unit_price double",
    )


def test_breach_writes_nothing_and_widening_unblocks(spark):
    store = TableStore(spark, work_dir(spark, "test-contract"))
    # the composer limit before it was widened
    narrow = {table: dict(cols) for table, cols in SILVER_LIMITS.items()}
    narrow["dim_track"]["composer"] = 100
    with pytest.raises(contracts.ContractViolation):
        store.replace(_tracks(spark, 150), "silver", "dim_track", limits=narrow)
    assert store.read("silver", "dim_track") is None
    wide = widened(narrow, "dim_track", "composer", 500)
    store.replace(_tracks(spark, 150), "silver", "dim_track", limits=wide)
    assert store.read("silver", "dim_track").count() == 1
    with pytest.raises(ValueError):
        widened(wide, "dim_track", "composer", 50)


def test_not_null_breach(spark):
    df = spark.createDataFrame([(None, "x", 1)], "playlist_id bigint, name string, track_id bigint")
    with pytest.raises(contracts.ContractViolation):
        contracts.write_checked(df, work_dir(spark, "test-contract"), "dim_playlist")
    counts = {r["column_name"]: r["null_count"] for r in contracts.null_counts(df, "dim_playlist").collect()}
    assert counts == {"playlist_id": 1, "track_id": 0}


def test_primary_and_foreign_key_audits(spark):
    child = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 99), (4, 99)], "id bigint, parent bigint")
    parent = spark.createDataFrame([(10,), (11,)], "pid bigint")
    orphans = sorted(tuple(r) for r in contracts.audit_foreign_key(child, "parent", parent, "pid", "c.parent").collect())
    assert orphans == [("c.parent", 99, 2)]
    keys = sorted(tuple(r) for r in contracts.audit_primary_key(child, "t", ("id",)).collect())
    assert keys == [("t", "4", 2)]
    pair = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a bigint, b bigint")
    assert sorted(tuple(r) for r in contracts.audit_primary_key(pair, "p", ("a", "b")).collect()) == [("p", "1,null", 2)]


def test_references_are_audited_in_one_grouping(spark):
    lines = spark.createDataFrame([(1, 7), (1, None), (5, 8), (5, 8)], "invoice bigint, track bigint")
    invoices, tracks = spark.createDataFrame([(1,), (None,)], "id bigint"), spark.createDataFrame([(7,), (7,), (5,)], "id bigint")
    found = contracts.audit_foreign_keys([(lines, "invoice", invoices, "id", "line.invoice"), (lines, "track", tracks, "id", "line.track")])
    assert sorted(tuple(r) for r in found.collect()) == [("line.invoice", 5, 2), ("line.track", 8, 2)]
    # One shuffle and no join, however many references there are.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2 and "Join" not in plan
