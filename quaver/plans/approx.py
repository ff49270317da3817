"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable aggregates (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so each task keeps a fixed-size sketch and only sketches
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaver.functions.text import month_label

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_monthly(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return purchases.groupBy(month_label(F.col("transaction_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("invoices"),
    )


def approx_quantiles(
    df: DataFrame, column: str, quantiles=DEFAULT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per requested fraction q: a value whose rank is within n/accuracy of q*n."""
    qs = list(quantiles)
    summary = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, qs, accuracy).alias("_values")
    )
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("v")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.v").cast("double").alias("value"))


def heavy_hitters(df: DataFrame, column: str, fraction: float = 0.01) -> DataFrame:
    """Values on at least ``fraction`` of the rows, with their row counts.

    Counting per value is a partial aggregate (a hot value is one row per task
    before the shuffle).  The row total is one scalar fetched first; the counts
    returned are exact.
    """
    total = df.count()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= F.lit(total * fraction)).select(
        F.col(column).cast("bigint").alias(column), F.col("_c").cast("double").alias("approx_lines")
    )
