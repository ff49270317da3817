"""Monthly revenue forecasts by moving averages, with the span chosen on earlier months.

A country's next month is expected to bring the mean of its last months.  How many
months count is learned: for each month the span is taken that had the smallest total
error, over all countries, in the months before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = (1, 2, 3, 6, 12, 24)
BACKTEST, AHEAD = 12, 3


def revenue_forecast(monthly: DataFrame) -> DataFrame:
    """Forecasts for rows of ``country``, ``month`` ('yyyy-MM') and ``revenue``.

    Rows without a month are left out; a null country is a country of its own.  Months in
    which a country has no revenue count as 0.  Returns ``country``, ``month``,
    ``revenue`` and ``forecast`` for the last 12 months, but never the first month of
    all, and for the 3 months after, whose revenue is null.  No forecast uses its own
    month or a later one.
    """
    known = monthly.where("month IS NOT NULL").select("country", F.to_date(F.concat("month", F.lit("-01"))).alias("at"), "revenue").checkpoint()
    first, last = (F.lit(d).cast("date") for d in known.agg(F.min("at"), F.max("at")).first())
    # The month after the last one stands for all months to come.
    months = F.explode(F.sequence(first, F.add_months(last, 1), F.expr("INTERVAL 1 MONTH")))
    grid = known.select("country").distinct().select(F.col("country").alias("c"), months.alias("m"))
    history = grid.join(known, F.col("c").eqNullSafe(F.col("country")) & (F.col("m") == F.col("at")), "left").select(
        F.col("c").alias("country"), F.col("m").alias("at"), F.when(F.col("m") <= last, F.coalesce("revenue", F.lit(0.0))).alias("revenue")
    )
    past = Window.partitionBy("country").orderBy("at")
    means = F.array(*(F.struct(F.lit(n).alias("span"), F.avg("revenue").over(past.rowsBetween(-n, -1)).alias("mean")) for n in SPANS))
    guesses = history.withColumn("means", means).withColumn("guess", F.explode("means")).select("country", "at", "revenue", "guess.*").where("mean IS NOT NULL").checkpoint()

    # One row for each month and span, whatever the number of invoices or countries.
    errors = guesses.groupBy("at", "span").agg(F.coalesce(F.sum(F.abs(F.col("mean") - F.col("revenue"))), F.lit(0.0)).alias("error"))
    before = Window.partitionBy("span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    errors = errors.withColumn("so_far", F.coalesce(F.sum("error").over(before), F.lit(0.0)))
    # Among equals the longest span is the steadiest.
    best = errors.groupBy("at").agg(F.min_by("span", F.struct("so_far", -F.col("span"))).alias("span"))
    chosen = guesses.join(best, ["at", "span"]).where(F.col("at") > F.add_months(last, -BACKTEST))
    ahead = F.when(F.col("at") > last, F.sequence(F.lit(0), F.lit(AHEAD - 1))).otherwise(F.array(F.lit(0)))
    return chosen.withColumn("ahead", F.explode(ahead)).select(
        "country", F.date_format(F.add_months("at", F.col("ahead")), "yyyy-MM").alias("month"), "revenue", F.greatest("mean", F.lit(0.0)).alias("forecast")
    )
