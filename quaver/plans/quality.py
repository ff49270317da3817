"""Data-quality jobs over the landing area, bronze and silver.

All are declarative aggregations and anti-joins; none drops or caps rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaver.functions.text import money, money_sum
from quaver.operators.contracts import union_all
from quaver.sources.landed import loadable

# Entities whose records can be delivered again in a later file.
REDELIVERY_ENTITIES = ("artist", "album", "track", "playlist_track", "customer", "invoice", "invoice_line")

# Largest gap between a stated invoice total and its lines that still agrees.
TOTAL_TOLERANCE = "0.005"


def invoice_total_reconciliation(dim_invoice: DataFrame, dim_invoice_line: DataFrame) -> DataFrame:
    """Invoices whose total disagrees with their lines, or that have no priced lines.

    Lines are aggregated per invoice first (partial aggregate, so a hot
    invoice is one row per task before the shuffle), then joined to the
    distinct (invoice_id, total) pairs.
    """
    lines = dim_invoice_line.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("unit_price") * F.col("quantity")).alias("_line_total"),
    )
    headers = dim_invoice.select("invoice_id", "total").distinct()
    joined = headers.join(lines, "invoice_id", "left")
    exact = F.abs(money(F.col("total")) - money(F.col("_line_total"))) > F.lit(TOTAL_TOLERANCE).cast("decimal(38,10)")
    differs = F.coalesce(exact, F.abs(F.col("total") - F.col("_line_total")) > TOTAL_TOLERANCE)
    return joined.where(
        F.col("total").isNull() | F.col("_line_total").isNull() | differs
    ).select(
        "invoice_id",
        "total",
        F.col("_line_total").alias("line_total"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def redelivered_records(landed: DataFrame, entity: str) -> DataFrame:
    """Record contents found in two or more distinct files of one entity.

    Content is every field except the lineage, compared exactly (untrimmed,
    NULLs equal).  Grouping on the content with a distinct file count is
    planned as two partial aggregates, so a frequent content stays spread.
    """
    fields = [c for c in landed.columns if c not in ("file_name", "file_row", "landed_at")]
    return (
        loadable(landed)
        .groupBy(*fields)
        .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("records"))
        .where(F.col("files") >= 2)
        .select(F.lit(entity).alias("entity"), F.col(fields[0]).cast("bigint").alias("id"), "files", "records")
    )


def redelivered_rows(landed_by_entity: dict[str, DataFrame]) -> DataFrame:
    return union_all([redelivered_records(landed_by_entity[e], e) for e in REDELIVERY_ENTITIES])


def late_invoices(invoice_lineage: DataFrame, days: int = 7) -> DataFrame:
    """Loaded invoices that landed more than ``days`` x 24 hours after their time."""
    delay = F.expr("timestampdiff(SECOND, invoice_date, landed_at)")
    return (
        invoice_lineage.where(F.col("landed_at") > F.col("invoice_date") + F.make_dt_interval(F.lit(days)))
        .select("invoice_id", "invoice_date", "landed_at", F.floor(delay / 86400).cast("bigint").alias("delay_days"))
        .distinct()
    )


def ids_without_reference(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str) -> DataFrame:
    """Distinct parent ids that no child row refers to."""
    refs = child.where(F.col(child_key).isNotNull()).select(F.col(child_key).alias(parent_key)).distinct()
    return parent.select(parent_key).distinct().join(refs, parent_key, "left_anti")


def lines_landed_after_invoice(invoice_lineage: DataFrame, line_lineage: DataFrame) -> DataFrame:
    """Invoice lines that landed later than the first landing of their invoice.

    Per line: invoice_line_id, invoice_id, the line's landed_at, the earliest
    landed_at of its invoice and the lag in whole days (rounded down).  Lines
    whose invoice never loaded are not listed (they are foreign-key orphans).
    The invoice side is aggregated to one row per id before the join.
    """
    first = invoice_lineage.groupBy("invoice_id").agg(F.min("landed_at").alias("invoice_landed_at"))
    seconds = F.expr("timestampdiff(SECOND, invoice_landed_at, landed_at)")
    return (
        line_lineage.select("invoice_line_id", "invoice_id", "landed_at")
        .join(first, "invoice_id")
        .where(F.col("landed_at") > F.col("invoice_landed_at"))
        .select(
            "invoice_line_id",
            "invoice_id",
            F.col("landed_at").alias("line_landed_at"),
            "invoice_landed_at",
            F.floor(seconds / 86400).cast("bigint").alias("lag_days"),
        )
    )
