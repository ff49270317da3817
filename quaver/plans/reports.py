"""Reports over the gold facts and silver dimensions.

Facts are large and keyed by hot values (track 1 is on a tenth of all lines),
so every report that joins a fact to a dimension first aggregates the fact on
the join key.  The partial aggregate runs map-side, so a hot key leaves each
task as one row, and the join then pairs one row per key with the dimension;
every pairing still counts, because per-key sums and counts are multiplied out
by the join exactly as the row-level pairing would.

Money is summed as an exact decimal (:func:`money_sum`) so results do not
depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaver.functions.text import full_name, money_sum, month_label


def _ranked_top(df: DataFrame, label: str, measure: str, k: int) -> DataFrame:
    """The k groups with the largest measure, NULL measure first, ties by label
    ascending with a NULL label last.  Spark plans this as TakeOrderedAndProject."""
    return df.orderBy(F.col(measure).desc_nulls_first(), F.col(label).asc_nulls_last()).limit(k)


def revenue_per_track(track_sales: DataFrame) -> DataFrame:
    """Per track id: exact revenue sum (NULL if all NULL) and line count."""
    return track_sales.groupBy("track_id").agg(
        money_sum(F.col("total_revenue")).alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )


def _sales_by_track_attribute(track_sales: DataFrame, dim_track: DataFrame, attribute: str) -> DataFrame:
    per_track = revenue_per_track(track_sales)
    return per_track.join(dim_track.select("track_id", attribute), "track_id").groupBy(attribute).agg(
        money_sum(F.col("_rev")).alias("total_revenue"), F.sum("_lines").cast("bigint").alias("lines")
    )


def top_tracks_by_revenue(track_sales: DataFrame, dim_track: DataFrame, k: int = 5) -> DataFrame:
    grouped = _sales_by_track_attribute(track_sales, dim_track, "name").select(
        F.col("name").alias("track_name"), "total_revenue"
    )
    return _ranked_top(grouped, "track_name", "total_revenue", k)


def top_customers_by_ltv(purchases: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    per_customer = purchases.groupBy("customer_id").agg(money_sum(F.col("total_spent")).alias("_spent"))
    names = dim_customer.select("customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"))
    grouped = per_customer.join(names, "customer_id").groupBy("customer_name").agg(
        money_sum(F.col("_spent")).alias("total_ltv")
    )
    return _ranked_top(grouped, "customer_name", "total_ltv", k)


def monthly_sales_trend(track_sales: DataFrame) -> DataFrame:
    return (
        track_sales.groupBy(month_label(F.col("sale_date")).alias("month"))
        .agg(money_sum(F.col("total_revenue")).alias("monthly_revenue"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def top_employees_by_sales(employee_sales: DataFrame, dim_employees: DataFrame, k: int = 3) -> DataFrame:
    per_employee = employee_sales.groupBy("employee_id").agg(money_sum(F.col("total_sales")).alias("_sales"))
    names = dim_employees.select(
        "employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("employee_name")
    )
    grouped = per_employee.join(names, "employee_id").groupBy("employee_name").agg(
        money_sum(F.col("_sales")).alias("total_revenue_generated")
    )
    return _ranked_top(grouped, "employee_name", "total_revenue_generated", k)


def revenue_by_country(geographic_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue by the customer's country (not the billing country), largest first."""
    per_customer = geographic_sales.groupBy("customer_id").agg(
        money_sum(F.col("invoice_amount")).alias("_amount")
    )
    return (
        per_customer.join(dim_customer.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(money_sum(F.col("_amount")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("country").asc_nulls_last())
    )


def revenue_by_genre(track_sales: DataFrame, dim_track: DataFrame) -> DataFrame:
    return _sales_by_track_attribute(track_sales, dim_track, "genre_name")


def revenue_by_media_type(track_sales: DataFrame, dim_track: DataFrame) -> DataFrame:
    return _sales_by_track_attribute(track_sales, dim_track, "media_type_name")


def revenue_by_album(track_sales: DataFrame, dim_track: DataFrame) -> DataFrame:
    per_track = revenue_per_track(track_sales)
    return (
        per_track.join(dim_track.select("track_id", "album_id"), "track_id")
        .groupBy("album_id")
        .agg(
            money_sum(F.col("_rev")).alias("total_revenue"),
            F.count_distinct("track_id").alias("tracks"),
            F.sum("_lines").cast("bigint").alias("lines"),
        )
    )


def revenue_by_artist(track_sales: DataFrame, dim_track: DataFrame, dim_album_artist: DataFrame) -> DataFrame:
    """Revenue per artist name through track and album; every pairing counts."""
    per_album = (
        revenue_per_track(track_sales)
        .join(dim_track.select("track_id", "album_id"), "track_id")
        .groupBy("album_id")
        .agg(F.sum("_rev").alias("_rev"), F.sum("_lines").alias("_lines"))
    )
    return (
        per_album.join(dim_album_artist.select("album_id", "artist_name"), "album_id")
        .groupBy("artist_name")
        .agg(money_sum(F.col("_rev")).alias("total_revenue"), F.sum("_lines").cast("bigint").alias("lines"))
    )


def top_tracks_per_genre(track_sales: DataFrame, dim_track: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling track ids per genre.  The row_number filter lets Spark
    cut each genre to k rows per task before the window's shuffle."""
    per_track = revenue_per_track(track_sales)
    sums = (
        per_track.join(dim_track.select("track_id", "genre_name"), "track_id")
        .groupBy("genre_name", "track_id")
        .agg(money_sum(F.col("_rev")).alias("total_revenue"))
    )
    w = Window.partitionBy("genre_name").orderBy(F.col("total_revenue").desc_nulls_last(), F.col("track_id").asc())
    return (
        sums.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("genre_name", "rank", "track_id", "total_revenue")
    )


def customer_lifetime_value(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        money_sum(F.col("total_spent")).alias("total_spent"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )


def monthly_active_customers(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(month_label(F.col("transaction_date")).alias("month")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("invoices"),
        money_sum(F.col("total_spent")).alias("revenue"),
    )


def monthly_revenue_by_country(geographic_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_customer_month = geographic_sales.groupBy(
        "customer_id", month_label(F.col("sale_date")).alias("month")
    ).agg(money_sum(F.col("invoice_amount")).alias("_amount"), F.count(F.lit(1)).alias("_n"))
    return (
        per_customer_month.join(dim_customer.select("customer_id", "country"), "customer_id")
        .groupBy("month", "country")
        .agg(money_sum(F.col("_amount")).alias("revenue"), F.sum("_n").cast("bigint").alias("invoices"))
    )


def employee_monthly_sales(employee_sales: DataFrame) -> DataFrame:
    return employee_sales.groupBy("employee_id", month_label(F.col("sale_date")).alias("month")).agg(
        F.count_distinct("invoice_id").alias("invoices"),
        money_sum(F.col("total_sales")).alias("total_sales"),
    )


def customer_cohorts(purchases: DataFrame) -> DataFrame:
    """Active customers and revenue by first-purchase month and months since.

    The cohort of each customer is one aggregate (customer id -> first date),
    joined back on the customer id; a pre-aggregation to (customer, month)
    bounds the rows a hot customer contributes to the join.
    """
    dated = purchases.where(F.col("transaction_date").isNotNull())
    monthly = dated.groupBy(
        "customer_id", F.trunc("transaction_date", "month").alias("_m")
    ).agg(money_sum(F.col("total_spent")).alias("_spent"))
    first = monthly.groupBy("customer_id").agg(F.min("_m").alias("_cohort"))
    return (
        monthly.join(first, "customer_id")
        .select(
            month_label(F.col("_cohort")).alias("cohort_month"),
            F.months_between(F.col("_m"), F.col("_cohort")).cast("bigint").alias("months_since"),
            "customer_id",
            "_spent",
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            money_sum(F.col("_spent")).alias("revenue"),
        )
    )


def revenue_by_billing_country(dim_invoice: DataFrame) -> DataFrame:
    """Invoice revenue and invoice count per billing country (exact text, NULL a
    group), largest first: where the money was billed, next to the customer
    country view of :func:`revenue_by_country`."""
    return (
        dim_invoice.groupBy("billing_country")
        .agg(money_sum(F.col("total")).alias("total_revenue"), F.count(F.lit(1)).alias("invoices"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("billing_country").asc_nulls_last())
    )


def genre_share_monthly(track_sales: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Revenue and share of the month's revenue per month and genre.

    A sale counts once for each genre name its track has; sales of tracks that
    the dimension lacks form the null genre.
    """
    month = month_label(F.col("sale_date")).alias("month")
    per_track = track_sales.groupBy(month, "track_id").agg(money_sum(F.col("total_revenue")).alias("_rev"))
    genres = dim_track.select("track_id", "genre_name").distinct()
    rows = per_track.join(genres, "track_id", "left").groupBy("month", "genre_name").agg(money_sum(F.col("_rev")).alias("revenue"))
    totals = per_track.groupBy(F.col("month").alias("_month")).agg(money_sum(F.col("_rev")).alias("_all"))
    share = F.when(F.col("_all") != 0, F.col("revenue") / F.col("_all"))
    return rows.join(totals, F.col("month").eqNullSafe(F.col("_month"))).select("month", "genre_name", "revenue", share.alias("share"))


def customer_churn_monthly(purchases: DataFrame, dim_customer: DataFrame, months: int = 6) -> DataFrame:
    """Customers so far and churned ones per month end and country.

    A purchase keeps its customer active until the month end that lies more than
    ``months`` months after it, so each purchase marks a fixed number of months.
    Countries then add up new and active customers month by month.
    """
    places = dim_customer.select("customer_id", "country").distinct()
    day = F.col("transaction_date")
    index = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    held = (day == F.last_day(day)).alias("held")
    bought = purchases.where(day.isNotNull()).select("customer_id", index, held).distinct().join(places, "customer_id")
    bought = bought.checkpoint(eager=True)
    last = bought.agg(F.max("month")).first()[0]
    if last is None:
        return bought.select(F.lit("").alias("month"), "country", F.lit(0).cast("bigint").alias("customers"), F.lit(0).cast("bigint").alias("churned"))
    until = F.least(F.lit(last), F.col("month") + months - 1 + F.col("held").cast("int"))
    active = bought.withColumn("month", F.explode(F.sequence("month", until))).select("customer_id", "country", "month").distinct()
    first = bought.groupBy("customer_id", "country").agg(F.min("month").alias("month"))
    none, one = F.lit(0).alias("new"), F.lit(1).alias("active")
    spine = first.groupBy("country").agg(F.min("month").alias("month")).select("country", F.explode(F.sequence("month", F.lit(last))).alias("month"), none, F.lit(0).alias("active"))
    events = spine.union(first.select("country", "month", F.lit(1), F.lit(0))).union(active.select("country", "month", none, one))
    sums = events.groupBy("country", "month").agg(F.sum("new").alias("new"), F.sum("active").alias("active"))
    customers = F.sum("new").over(Window.partitionBy("country").orderBy("month")).cast("bigint")
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return sums.select(label.alias("month"), "country", customers.alias("customers"), (customers - F.col("active")).alias("churned"))
