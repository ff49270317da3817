"""Intermediate tables whose rows take megabytes."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quaver.llm.stored import LARGE_ROWS, store
from quaver.session import ensure_checkpoint_dir


def test_large_rows_are_written_and_read_a_few_at_a_time(spark):
    rows = spark.range(0, 50, 1, 1).withColumn("text", F.repeat(F.lit("x"), 1000))
    stored = store(spark, rows, "test-large-rows", large_rows=True)
    assert sorted(r["id"] for r in stored.collect()) == list(range(50))
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/test-large-rows-*/*.parquet")]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == 50 and max(groups) <= LARGE_ROWS
