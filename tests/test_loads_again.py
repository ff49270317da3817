"""Files that are looked at again after a load.  All records are made up."""

import pytest
from pyspark.sql import functions as F

from quaver.plans import pipeline
from quaver.session import work_dir
from quaver.sources.tables import BRONZE, TableStore

LANDED = (
    "id AS invoice_line_id", "id AS invoice_id", "id AS track_id", "'1' AS unit_price", "'1' AS quantity",
    "'a.csv' AS file_name", "id AS file_row", "timestamp_ntz'2024-01-01 00:00:00' AS landed_at",
)


@pytest.fixture
def store(spark):
    return TableStore(spark, work_dir(spark, "test-again"))


def lines(spark, *records):
    return spark.createDataFrame([(r,) for r in records], "id bigint").selectExpr(*LANDED)


def loaded(store):
    return sorted(r["file_row"] for r in pipeline.bronze(store, "invoice_line").collect())


def test_a_file_with_repeated_records_is_known_as_a_whole(spark, store, monkeypatch):
    landed = spark.range(20_000).union(spark.range(50)).selectExpr(*LANDED)
    half = F.col("file_row") % 2 == 0
    pipeline.load_pending(landed.where(half), "invoice_line", store, "first")
    pipeline.load_pending(landed.where(~half), "invoice_line", store, "second")

    def compared(*_):
        raise AssertionError("records were compared one by one")

    monkeypatch.setattr(pipeline, "committed", compared)
    assert pipeline.load_pending(landed, "invoice_line", store, "third").count() == 0


def test_other_repeated_records_of_a_known_file_still_load(spark, store):
    pipeline.load_pending(lines(spark, 1, 2, 2), "invoice_line", store, "first")
    pipeline.load_pending(lines(spark, 1, 3, 3), "invoice_line", store, "second")
    assert loaded(store) == [1, 2, 2, 3, 3]


def test_a_load_is_written_without_sorting_its_rows(spark, store, monkeypatch):
    def sorted_first(_, rows, layer, *rest):
        assert layer != BRONZE
        return write(store, rows, layer, *rest)

    write = TableStore.write_partition
    monkeypatch.setattr(TableStore, "write_partition", sorted_first)
    name = "at 10:30 = 50% #1"
    pipeline.load_pending(lines(spark, 1, 2), "invoice_line", store, name)
    pipeline.load_pending(lines(spark, 1, 2), "invoice_line", store, name)
    assert [tuple(r) for r in pipeline.bronze(store, "invoice_line").select("file_row", "load_id").orderBy("file_row").collect()] == [(1, name), (2, name)]


def test_a_load_keeps_no_records_in_memory(spark, store, monkeypatch):
    def kept(*_):
        raise AssertionError("the records of a load were kept")

    landed = lines(spark, 1, 2, 3).withColumn("quantity", F.when(F.col("file_row") == 2, "two").otherwise("1"))
    monkeypatch.setattr(type(landed), "persist", kept)
    monkeypatch.setattr(type(landed), "cache", kept)
    files = pipeline.load_pending(landed, "invoice_line", store, "first").select("landed_rows", "loaded_rows", "rejected_rows")
    assert [tuple(r) for r in files.collect()] == [(3, 2, 1)]
    assert loaded(store) == [1, 3]
