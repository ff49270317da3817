"""Change feeds and version histories of bronze tables.

Bronze tables keep the landing lineage (file_name, file_row, landed_at) of
every loaded row, so a change feed is a filter on ``landed_at`` that Parquet
can push down, and versions follow one another in the order of that lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaver.functions.text import ntz_literal
from quaver.operators.keys import number_rows

DEFAULT_FEED_SINCE = dt.datetime(2025, 7, 1)
ARRIVAL_ORDER = ("landed_at", "file_name", "file_row")


def change_feed(bronze_lineage: DataFrame, columns: list[str], since: dt.datetime = DEFAULT_FEED_SINCE) -> DataFrame:
    """Rows loaded from files that landed strictly after ``since``.

    Reading the feed changes nothing; a consumer keeps its own offset.
    """
    return bronze_lineage.where(F.col("landed_at") > ntz_literal(since)).select(
        *columns, "file_name", "landed_at"
    )


def version_history(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per distinct consecutive version of each key, with validity.

    Per key, in arrival order, a row equal to the previous row in every field
    (NULLs equal) is not a new version.  ``valid_to`` is the next version's
    ``valid_from``; the last version is current.

    No step gathers one key's rows in one task: the rows are numbered 1..n in
    (key, arrival) order by the range-partitioned numbering, each row meets its
    predecessor through an equi-join on the unique row number, and the kept
    versions are numbered again to meet their successor the same way.  A key
    holding a third of all rows is spread like any other range of the order.
    """
    order = [key, *ARRIVAL_ORDER]
    base = rows.select(*columns, *[c for c in ARRIVAL_ORDER if c not in columns]).select(
        *columns, *ARRIVAL_ORDER, F.struct(*[F.col(c) for c in columns]).alias("_f")
    )
    numbered = number_rows(base, order, "_g")
    previous = numbered.select((F.col("_g") + 1).alias("_g"), F.col(key).alias("_pk"), F.col("_f").alias("_pf"))
    marked = numbered.join(previous, "_g", "left")
    kept = marked.where(
        F.col("_pk").isNull() | (F.col("_pk") != F.col(key)) | ~F.col("_f").eqNullSafe(F.col("_pf"))
    ).select(*columns, *ARRIVAL_ORDER)
    versions = number_rows(kept, order, "_v")
    following = versions.select(
        (F.col("_v") - 1).alias("_v"), F.col(key).alias("_nk"), F.col("landed_at").alias("_next")
    )
    return (
        versions.join(following, "_v", "left")
        .select(
            *columns,
            F.col("landed_at").alias("valid_from"),
            F.when(F.col("_nk") == F.col(key), F.col("_next")).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*columns, "valid_from", "valid_to", "is_current")
    )
