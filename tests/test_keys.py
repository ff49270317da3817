"""Gap-free surrogate keys equal a global row_number on any partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quaver.operators.keys import number_rows


def test_numbering_is_gap_free_and_ordered(spark):
    rnd = random.Random(7)
    # A hot key holding a third of the rows, exact copies, and NULL keys.
    rows = [(1, rnd.randint(0, 5)) for _ in range(400)]
    rows += [(rnd.randint(2, 300), rnd.randint(0, 50)) for _ in range(700)]
    rows += [(None, 1)] * 30 + [(42, 7)] * 70
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(7)
    got = number_rows(df, ["k"], "id", partitions=9)
    out = got.orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(1, len(rows) + 1))
    keys = [r["k"] for r in out]
    nulls_first = [(k is not None, k if k is not None else 0) for k in keys]
    assert nulls_first == sorted(nulls_first)


def test_numbering_matches_window_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 40), rnd.randint(0, 3), rnd.random()) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c double")
    ours = number_rows(df, ["a", "b"], "id", partitions=5)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ("a", "b", "c")])
    ref = df.withColumn("id", F.row_number().over(w).cast("bigint"))
    assert sorted(ours.collect()) == sorted(ref.select("id", "a", "b", "c").collect())


def test_only_partition_counts_pass_through_one_partition(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 13)
    plan = number_rows(df, ["k"], "n", partitions=4)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # the single-partition exchange carries one row per range partition
            assert "HashAggregate(keys=[_key_part" in lines[i + 1]
