"""Table contracts: NOT NULL and VARCHAR(n) checks, key audits.

Parquet accepts ``NOT NULL`` and ``VARCHAR(n)`` declarations but enforces
neither, so each write counts the rows that break a rule as they pass (one
``count_if`` per rule), and what was written is used only if there are none.
Audits report problems without dropping any row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quaver.specs import NOT_NULL, SILVER_LIMITS


class ContractViolation(ValueError):
    """A table breaks a declared NOT NULL or length limit and must not be written."""


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per declared NOT NULL column: table_name, column_name, null_count."""
    cols = NOT_NULL.get(table, ()) if columns is None else columns
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "table_name string, column_name string, null_count bigint")
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, null_count)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def length_violations(df: DataFrame, table: str, limits: dict[str, int] | None = None) -> DataFrame:
    """One row per limited column: table_name, column_name, max_length, violations.

    Length is in Unicode characters; NULL never violates.
    """
    lim = SILVER_LIMITS.get(table, {}) if limits is None else limits
    spark = df.sparkSession
    if not lim:
        return spark.createDataFrame(
            [], "table_name string, column_name string, max_length bigint, violations bigint"
        )
    agg = df.agg(*[F.count_if(F.char_length(F.col(c)) > n).alias(c) for c, n in lim.items()])
    stacked = ", ".join(f"'{c}', {n}L, `{c}`" for c, n in lim.items())
    return agg.selectExpr(f"stack({len(lim)}, {stacked}) AS (column_name, max_length, violations)").select(
        F.lit(table).alias("table_name"), "column_name", "max_length", F.col("violations").cast("bigint")
    )


def _breaches(table: str, limits: dict[str, dict[str, int]] | None) -> list[Column]:
    """One count of breaking rows for each NOT NULL and length rule of a table."""
    lim = (SILVER_LIMITS if limits is None else limits).get(table, {})
    exprs = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in NOT_NULL.get(table, ())]
    return exprs + [F.count_if(F.char_length(F.col(c)) > n).alias(f"length:{c}") for c, n in lim.items()]


def write_checked(df: DataFrame, folder: str, table: str, limits: dict[str, dict[str, int]] | None = None, partition: str | None = None) -> None:
    """Write ``df`` to a new folder, counting breaches of the table's rules on the way.

    The rows are computed and read once.  Raises :class:`ContractViolation` if a row breaks
    a NOT NULL or length rule; the folder must not be used then.  ``limits`` replaces the
    declared silver limits (for a widened column).
    """
    exprs, counts = _breaches(table, limits), Observation()
    writer = (df.observe(counts, *exprs) if exprs else df).write
    (writer.partitionBy(partition) if partition else writer).parquet(folder)
    bad = {k: v for k, v in counts.get.items() if v} if exprs else {}
    if bad:
        raise ContractViolation(f"{table}: {bad}")


def audit_primary_key(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Key values held by two or more rows or containing a NULL.

    key_value is the key's decimal ids joined by ',' (NULL written 'null').
    Grouping runs with a partial aggregate, so a hot key leaves each task as
    one row.
    """
    key_text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") >= 2) | any_null)
        .select(F.lit(table).alias("table_name"), key_text.alias("key_value"), F.col("rows").cast("bigint"))
    )


def audit_foreign_keys(references: list[tuple[DataFrame, str, DataFrame, str, str]]) -> DataFrame:
    """Non-NULL child values with no parent row, for many references: edge, key_value, rows.

    Each reference is (child, column, parent, parent_key, edge).  Children and parents of all
    references are grouped together, so a task keeps one table of keys, not several for
    each reference.
    """
    sides = [
        rows.select(F.lit(edge).alias("edge"), F.col(key).cast("bigint").alias("key_value"), F.lit(refers).alias("_refers"))
        for child, column, parent, parent_key, edge in references
        for rows, key, refers in ((child, column, True), (parent, parent_key, False))
    ]
    keys = _union_all(sides).where(F.col("key_value").isNotNull()).groupBy("edge", "key_value")
    keys = keys.agg(F.count_if("_refers").alias("rows"), F.every("_refers").alias("_orphan"))
    return keys.where("_orphan").select("edge", "key_value", "rows")


def audit_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str, edge: str) -> DataFrame:
    """Non-NULL child values with no parent row: edge, key_value, rows."""
    return audit_foreign_keys([(child, column, parent, parent_key, edge)])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return _union_all(frames)
