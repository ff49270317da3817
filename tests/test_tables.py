"""Tables are replaced and created as a whole or not at all.  All rows are made up."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from quaver.operators.contracts import ContractViolation
from quaver.session import work_dir
from quaver.sources.tables import TableExists, TableStore


@pytest.fixture
def store(spark):
    return TableStore(spark, work_dir(spark, "test-tables"))


def numbers(store):
    table = store.read("gold", "numbers")
    return None if table is None else sorted(r[0] for r in table.collect())


def test_a_write_that_fails_half_way_leaves_the_old_table(spark, store):
    broken = spark.range(4, numPartitions=2).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.replace(broken, "gold", "numbers", check=False)
    assert numbers(store) is None
    store.replace(spark.range(2), "gold", "numbers", check=False)
    with pytest.raises(Exception, match="lost"):
        store.replace(broken, "gold", "numbers", check=False)
    assert numbers(store) == [0, 1]
    store.replace(store.read("gold", "numbers").union(spark.range(5, 6)), "gold", "numbers", check=False)
    assert numbers(store) == [0, 1, 5]


def test_one_of_many_creations_succeeds(spark, store):
    def create(i):
        try:
            store.create(spark.range(i, i + 1), "gold", "numbers")
            return [i]
        except TableExists:
            return None

    with ThreadPoolExecutor(4) as pool:
        made = [m for m in pool.map(create, range(4)) if m]
    assert len(made) == 1 and numbers(store) == made[0] and create(9) is None and numbers(store) == made[0]


def test_a_breached_contract_creates_nothing(spark, store):
    rows = spark.createDataFrame([(1, None)], "sale_id long, invoice_line_id long").select("*", *(F.lit(None).cast("long").alias(c) for c in ("invoice_id", "track_id", "total_revenue", "sale_date")))
    with pytest.raises(ContractViolation):
        store.create(rows, "gold", "fact_track_sales")
    assert store.read("gold", "fact_track_sales") is None
