"""Gold facts built from the silver dimensions, each with a gap-free key.

Surrogate keys come from :func:`quaver.operators.keys.number_rows`, which never
funnels the fact through one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaver.operators.keys import number_rows


def track_sales_rows(dim_invoice_line: DataFrame, dim_invoice: DataFrame) -> DataFrame:
    """Fact rows before numbering: each line paired with every invoice row of its id."""
    invoices = dim_invoice.select("invoice_id", F.col("invoice_date").alias("sale_date"))
    return dim_invoice_line.join(invoices, "invoice_id").select(
        "invoice_line_id",
        "invoice_id",
        "track_id",
        (F.col("unit_price") * F.col("quantity")).alias("total_revenue"),
        "sale_date",
    )


def fact_track_sales(dim_invoice_line: DataFrame, dim_invoice: DataFrame) -> DataFrame:
    rows = track_sales_rows(dim_invoice_line, dim_invoice)
    return number_rows(rows, ["invoice_id", "invoice_line_id"], "sale_id")


def fact_customer_purchase_behavior(dim_invoice: DataFrame) -> DataFrame:
    rows = dim_invoice.select(
        "customer_id",
        "invoice_id",
        F.col("total").alias("total_spent"),
        F.col("invoice_date").alias("transaction_date"),
    )
    return number_rows(rows, ["invoice_id"], "purchase_id")


def fact_geographic_sales(dim_invoice: DataFrame) -> DataFrame:
    rows = dim_invoice.select(
        "invoice_id",
        "customer_id",
        F.col("total").alias("invoice_amount"),
        F.col("invoice_date").alias("sale_date"),
    )
    return number_rows(rows, ["invoice_id"], "sale_id")


def track_streaming_rows(dim_playlist: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Playlist memberships per (playlist, track), stamped with the run date.

    Grouping on the pair spreads a hot playlist over its many tracks, and the
    partial aggregate collapses repeats before the shuffle.
    """
    stamp = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    counts = dim_playlist.groupBy("playlist_id", "track_id").agg(
        F.count("track_id").alias("total_playlist_adds")
    )
    return counts.select("playlist_id", "track_id", "total_playlist_adds", stamp.alias("stream_date"))


def fact_track_streaming(dim_playlist: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    rows = track_streaming_rows(dim_playlist, as_of)
    return number_rows(rows, ["playlist_id", "track_id"], "stream_id")


def employee_sales_rows(dim_customer: DataFrame, dim_invoice: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Each invoice credited to the support rep of every matching customer row.

    Customers are first paired with their rep (the employee table is a bounded
    lookup), then invoices join that result on the customer id.
    """
    reps = dim_employees.select("employee_id")
    customer_reps = dim_customer.select("customer_id", "support_rep_id").join(
        reps, F.col("support_rep_id") == F.col("employee_id")
    ).select("customer_id", "employee_id")
    return dim_invoice.select("invoice_id", "customer_id", "total", "invoice_date").join(
        customer_reps, "customer_id"
    ).select(
        "employee_id",
        "invoice_id",
        F.col("total").alias("total_sales"),
        F.col("invoice_date").alias("sale_date"),
    )


def fact_employee_sales(dim_customer: DataFrame, dim_invoice: DataFrame, dim_employees: DataFrame) -> DataFrame:
    rows = employee_sales_rows(dim_customer, dim_invoice, dim_employees)
    return number_rows(rows, ["invoice_id"], "sale_id")
