"""Intermediate tables in the cluster's shared folder.

A table written there cuts the lineage of what follows: a lost executor costs a
reread, not a recomputation, and later steps see one fixed version of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaver.session import work_dir


#: Rows that a reader or writer holds at a time in a table whose rows take megabytes.
LARGE_ROWS = 8


def store(spark: SparkSession, table: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Write a table once to the shared folder and return it as read from there.

    Parquet files are written and read by groups of rows, whose size is looked at only
    every hundred rows.  With ``large_rows`` a group has few rows, so that a task's memory
    does not grow with the number of rows in it.
    """
    path = work_dir(spark, purpose)
    (table.write.option("parquet.block.row.count.limit", LARGE_ROWS) if large_rows else table.write).parquet(path)
    return spark.read.schema(table.schema).parquet(path)
