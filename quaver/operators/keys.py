"""Gap-free surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY k)`` moves every row to one partition.  Instead:

1. range-partition the rows on the order keys (plus a tie-breaker, so even a
   key shared by a third of the rows is split over many partitions) and sort
   inside each partition;
2. tag each row with its partition and its position there, and materialise the
   tagged rows once with ``checkpoint()`` so every later pass sees the same
   assignment even if executors are lost;
3. count rows per partition (one row per partition), turn the counts into
   running offsets, and add each row's offset to its position.

The offsets table has one row per partition, a size bounded by the partition
count, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaver.session import ensure_checkpoint_dir

_PART = "_key_part"
_POS = "_key_pos"
_TIE = "_key_tie"


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def number_rows(df: DataFrame, order_by: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n without gaps, ascending on ``order_by`` (NULLs first).

    Rows equal on ``order_by`` are ordered by their remaining columns, so the
    numbering is a function of the rows; only exact copies are interchangeable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or _partitions(df)
    cols = df.columns
    # The tie-breaker gives every row a distinct sort position, so rows sharing
    # the order keys (even exact copies) spread over several range partitions.
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    rest = [c for c in cols if c not in order_by]
    order = [F.col(c).asc_nulls_first() for c in order_by + rest] + [F.col(_TIE)]
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        *cols, F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS)
    ).checkpoint(eager=True)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first"))
    offsets = counts.select(
        _PART,
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), _PART)
    return numbered.select(
        (F.col("_offset") + F.col(_POS) - F.col("_first") + 1).cast("bigint").alias(name), *cols
    )
