"""Tables kept up to date by load equal those built anew.  All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quaver.operators.contracts import ContractViolation, audit_foreign_key, union_all
from quaver.plans import gold, orphans, pipeline, silver
from quaver.session import work_dir
from quaver.sources.tables import TableChanged, TableStore
from quaver.specs import ENTITIES


@pytest.fixture
def store(spark):
    return TableStore(spark, work_dir(spark, "test-kept"))


def load(spark, store, entity, load_id, rows):
    """Load rows given as dicts of the entity's fields; the others are null."""
    names = [*ENTITIES[entity].columns, "file_name", "file_row", "landed_at"]
    rows = [{"file_name": f"{load_id}.csv", "file_row": n, "landed_at": dt.datetime(2024, 1, 1), **r} for n, r in enumerate(rows)]
    landed = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ENTITIES[entity].landed_schema)
    pipeline.load_pending(landed, entity, store, load_id)


def invoice(i, day=1):
    return {"invoice_id": i, "customer_id": 1, "invoice_date": f"2024-01-{day:02d} 00:00:00", "total": "1.00"}


def line(n, i):
    return {"invoice_line_id": n, "invoice_id": i, "track_id": n % 7, "unit_price": "0.99", "quantity": "2"}


def rebuilt(store):
    return gold.fact_track_sales(silver.dim_invoice_line(pipeline.bronze(store, "invoice_line")), silver.dim_invoice(pipeline.bronze(store, "invoice")))


def rows(table):
    return sorted(map(tuple, table.collect()))


def test_of_two_refreshes_at_once_one_fails(spark, store):
    store.publish("gold", "t", spark.range(1).write.parquet, after=0)
    with pytest.raises(TableChanged):
        store.publish("gold", "t", spark.range(2).write.parquet, after=0)
    assert store.read("gold", "t").count() == 1


def test_kept_orphans_equal_the_full_audit_after_every_load(spark, store):
    def audit():
        found = []
        for entity, spec in ENTITIES.items():
            for column, parent in spec.references:
                found.append(audit_foreign_key(pipeline.bronze(store, entity), column, pipeline.bronze(store, parent), ENTITIES[parent].key[0], f"{entity}.{column}"))
        return rows(union_all(found))

    album = [{"album_id": i, "title": "T", "artist_id": i % 5} for i in range(12)]
    steps = [
        ("album", album),
        ("artist", [{"artist_id": 1, "name": "A"}, {"artist_id": 3, "name": None}]),
        ("album", [{"album_id": 20, "title": None, "artist_id": 3}, {"album_id": 21, "title": "U", "artist_id": 4}]),
        ("employee", [{"employee_id": 1}, {"employee_id": 2, "reports_to": 9}, {"employee_id": 3, "reports_to": 2}]),
        ("employee", [{"employee_id": 9, "reports_to": 8}]),
    ]
    for n, (entity, new) in enumerate(steps):
        load(spark, store, entity, f"load-{n}", new)
        assert orphans.refresh(store)
        assert rows(orphans.orphans(store)) == audit() != []
    assert not orphans.refresh(store)


def test_a_breach_found_while_writing_keeps_the_old_table(spark, store):
    def table(i):
        return spark.range(3).select(F.col("id").alias("playlist_id"), F.lit("x").alias("name"), F.lit(i).cast("long").alias("track_id"))

    store.replace(table(1).limit(0), "silver", "dim_playlist")
    assert store.read("silver", "dim_playlist").count() == 0
    store.replace(table(1), "silver", "dim_playlist")
    with pytest.raises(ContractViolation, match="null:track_id"):
        store.replace(table(None), "silver", "dim_playlist")
    assert {r["track_id"] for r in store.read("silver", "dim_playlist").collect()} == {1}
