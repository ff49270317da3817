"""Recommendations from the genres that a customer returns to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def genre_affinity(invoices: DataFrame, lines: DataFrame, tracks: DataFrame, genres: int = 3, k: int = 10) -> DataFrame:
    """For each customer the ``k`` best tracks that they lack, of the ``genres`` in which they own most.

    ``tracks`` holds one row per track.  A track scores the number of tracks that the
    customer owns in its genre times the number of its buyers; ties go to lower ids.

    No customer meets all tracks of a genre: of a genre in which they own n tracks, the
    k + n with the most buyers hold their k best.  They are found by their place in the genre.
    """
    pairs = invoices.where("customer_id is not null").select("invoice_id", "customer_id").distinct().join(lines.select("invoice_id", "track_id").distinct(), "invoice_id")
    owned = pairs.select("customer_id", "track_id").distinct().join(tracks.where("genre_id is not null").select("track_id", "genre_id"), "track_id").checkpoint()

    by_most = Window.partitionBy("customer_id").orderBy(F.desc("n"), "genre_id")
    favourites = owned.groupBy("customer_id", "genre_id").agg(F.count(F.lit(1)).alias("n"))
    favourites = favourites.withColumn("_place", F.row_number().over(by_most)).where(F.col("_place") <= genres).drop("_place").checkpoint()
    deepest = (favourites.agg(F.max("n")).first()[0] or 0) + k

    by_buyers = Window.partitionBy("genre_id").orderBy(F.desc("buyers"), "track_id")
    charts = owned.groupBy("genre_id", "track_id").agg(F.count(F.lit(1)).alias("buyers"))
    charts = charts.withColumn("place", F.row_number().over(by_buyers)).where(F.col("place") <= deepest)

    wanted = favourites.withColumn("place", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))))
    found = wanted.join(charts, ["genre_id", "place"]).join(owned.select("customer_id", "track_id"), ["customer_id", "track_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "track_id")
    found = found.withColumn("score", F.col("n") * F.col("buyers")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("customer_id", F.col("rank").cast("bigint").alias("rank"), "track_id", "genre_id", "score")
