"""Sales as they were known at a time: customer scores, restated months, and each sale beside the versions in force."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaver.functions.text import money_sum, month_label
from quaver.operators.keys import number_rows

ARRIVAL = ("landed_at", "file_name", "file_row")
_ALWAYS = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def _fifth(customers: DataFrame, measure: str, score: str, n: int) -> DataFrame:
    """Each value of the measure with its score: the fifth in which its first place falls."""
    places = number_rows(customers.select(measure), [measure], "_place")
    below = places.groupBy(measure).agg((F.min("_place") - 1).alias("_below"))
    return below.select(measure, (1 + F.floor(5 * F.col("_below") / n)).cast("bigint").alias(score))


def customer_rfm_scores(lifetime_value: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer from 1 to 5; equal values score alike."""
    customers = lifetime_value.where("last_purchase IS NOT NULL AND total_spent IS NOT NULL").select(
        "customer_id", "last_purchase", "invoices", F.round("total_spent", 2).alias("_spent")
    ).checkpoint()
    measures = {"last_purchase": "recency", "invoices": "frequency", "_spent": "monetary"}
    n = max(1, customers.count())
    scored = reduce(lambda rows, m: rows.join(_fifth(customers, m, measures[m], n), m), measures, customers)
    return scored.select("customer_id", *measures.values())


def revenue_restatements(invoices: DataFrame) -> DataFrame:
    """Revenue of each invoice month by the month in which the invoices first landed, with the total so far."""
    first = invoices.groupBy("invoice_id").agg(F.min_by(F.struct("invoice_date", "total", "landed_at"), F.struct(*ARRIVAL)).alias("i"))
    months = first.groupBy(month_label(F.col("i.invoice_date")).alias("month"), month_label(F.col("i.landed_at")).alias("landed_month")).agg(
        F.count(F.lit(1)).alias("new_invoices"), money_sum(F.col("i.total")).alias("_new")
    )
    so_far = Window.partitionBy("month").orderBy("landed_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "month", "landed_month", "new_invoices", F.col("_new").alias("new_revenue"),
        money_sum(F.col("_new"), so_far).alias("revenue_to_date"),
    )


def _last(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """The last arrived row of each key.

    Rows are sorted to find it, so those of a key are brought together first: a task then
    sorts its share of the keys, not all rows of the files it reads.
    """
    last = rows.where(F.col(key).isNotNull()).repartition(key).groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(*ARRIVAL)).alias("_last"))
    return last.select(key, "_last.*")


def _versions(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Each version's value with the time span in which it is the one in force; the first holds from ever."""
    order = Window.partitionBy(key).orderBy(*ARRIVAL)
    since = F.when(F.row_number().over(order) == 1, F.expr(_ALWAYS)).otherwise(F.coalesce("landed_at", F.expr(_ALWAYS)))
    return rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias(f"_{key}"), F.col(value).alias(name), since.alias("_since"), F.lead("landed_at").over(order).alias("_until")
    )


def _in_force(sales: DataFrame, versions: DataFrame, key: str, at: Column) -> DataFrame:
    """Sales with the one version in force at their time; sales of unknown keys stay."""
    match = (F.col(key) == F.col(f"_{key}")) & (at >= F.col("_since")) & (F.col("_until").isNull() | (at < F.col("_until")))
    return sales.join(versions, match, "left").drop(f"_{key}", "_since", "_until")


def track_sales_point_in_time(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, customers: DataFrame) -> DataFrame:
    """Each sold line once, with the list price and the customer's country when it was sold.

    Redelivered rows never add a sale.  Undated sales take the first known version.
    """
    sold = _last(lines, "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")
    sales = sold.join(_last(invoices, "invoice_id", "customer_id", "invoice_date"), "invoice_id")
    at = F.coalesce("invoice_date", F.expr(_ALWAYS))
    sales = _in_force(sales, _versions(tracks, "track_id", "unit_price", "list_price"), "track_id", at)
    sales = _in_force(sales, _versions(customers, "customer_id", "country", "country"), "customer_id", at)
    return sales.select(
        "invoice_line_id", "invoice_id", "track_id", "customer_id", "invoice_date", "unit_price", "quantity",
        (F.col("unit_price") * F.col("quantity")).alias("revenue"), "list_price", "country",
    )


def latest_genres(tracks: DataFrame) -> DataFrame:
    """``track_id`` and ``genre_id`` of the last arrived row of each track."""
    return _last(tracks, "track_id", "genre_id")


def sales_cube(sales: DataFrame, genres: DataFrame) -> DataFrame:
    """Revenue, units and distinct buyers by year, country and genre, with every subtotal.

    ``sales`` has the rows of :func:`track_sales_point_in_time`.  Each buyer's sales are
    added up first, so that the rows repeated for the subtotals are few.
    """
    by = ["year", "country", "genre_id"]
    sales = sales.join(genres, "track_id", "left").withColumn("year", F.year("invoice_date").cast("bigint"))
    buyers = sales.groupBy(*by, "customer_id").agg(money_sum(F.col("revenue")).alias("revenue"), F.sum("quantity").alias("units"))
    chosen = F.concat_ws("+", *(F.when(F.grouping(c) == 0, c) for c in by))
    totals = buyers.cube(*by).agg(
        chosen.alias("_chosen"), money_sum(F.col("revenue")).alias("revenue"), F.sum("units").alias("units"), F.count_distinct("customer_id").alias("customers")
    )
    return totals.select(F.when(F.col("_chosen") == "", "all").otherwise(F.col("_chosen")).alias("grouped_by"), *by, "revenue", "units", "customers")
