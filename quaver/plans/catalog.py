"""Catalogue and playlist jobs: playlist merges, the published track catalogue,
co-purchased track pairs and composer-limit checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Tracks of one basket that are paired within one join key.
BASKET_BLOCK = 256


def playlist_summary(dim_playlist: DataFrame) -> DataFrame:
    return dim_playlist.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("memberships"), F.count_distinct("track_id").alias("tracks")
    )


def playlists_sharing_name(playlist: DataFrame) -> DataFrame:
    """Names held by two or more distinct playlist ids (exact, case-sensitive).

    The id list per name is bounded by the playlist table, a small catalogue.
    """
    return (
        playlist.where(F.col("playlist_name").isNotNull())
        .groupBy("playlist_name")
        .agg(
            F.array_sort(F.collect_set("playlist_id")).alias("playlist_ids"),
            F.count_distinct("playlist_id").alias("n"),
        )
        .where(F.col("n") >= 2)
    )


def merge_playlists_by_name(playlist: DataFrame, playlist_track: DataFrame) -> DataFrame:
    """Memberships with every playlist merged into the lowest id sharing its name."""
    named = playlist.select("playlist_id", "playlist_name")
    lowest = (
        named.where(F.col("playlist_name").isNotNull())
        .groupBy("playlist_name")
        .agg(F.min("playlist_id").alias("_merged_id"))
    )
    mapping = named.join(lowest, "playlist_name", "left").select(
        F.col("playlist_id").alias("_orig_id"),
        F.coalesce(F.col("_merged_id"), F.col("playlist_id")).alias("_merged_id"),
        F.col("playlist_name").alias("name"),
    )
    return (
        playlist_track.select(F.col("playlist_id").alias("_orig_id"), "track_id")
        .join(mapping, "_orig_id")
        .select(F.col("_merged_id").cast("bigint").alias("playlist_id"), "name", "track_id")
        .distinct()
    )


def track_catalog(dim_track: DataFrame, dim_album_artist: DataFrame) -> DataFrame:
    return (
        dim_track.join(dim_album_artist, "album_id")
        .select(
            "track_id",
            F.col("name").alias("track_name"),
            F.col("title").alias("album_title"),
            "artist_name",
            "genre_name",
            "media_type_name",
            "milliseconds",
            "unit_price",
        )
        .distinct()
    )


def composer_limit_widen(dim_track_rows: DataFrame, n: int = 100) -> DataFrame:
    """Tracks whose composer exceeds a limit of ``n`` characters."""
    return (
        dim_track_rows.select("track_id", "composer")
        .distinct()
        .where(F.char_length("composer") > n)
        .select("track_id", F.char_length("composer").cast("bigint").alias("composer_length"))
    )


def tracks_bought_together(dim_invoice_line: DataFrame, min_invoices: int = 5, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of tracks found together in at least ``min_invoices`` baskets.

    A pair can only qualify if both tracks are in ``min_invoices`` baskets, so
    baskets are first cut to those tracks.  Each basket's tracks are dealt into
    blocks of about ``block``, and every two blocks meet under a join key of their
    own: a basket of any size spreads over the cluster, and a common basket is one block.
    """
    baskets = (
        dim_invoice_line.where(F.col("invoice_id").isNotNull() & F.col("track_id").isNotNull())
        .select("invoice_id", "track_id")
        .distinct()
    )
    frequent = baskets.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_invoices)
    kept = baskets.join(frequent.select("track_id"), "track_id", "left_semi")
    blocks = kept.groupBy("invoice_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = (
        kept.join(blocks, "invoice_id")
        .withColumn("_own", F.pmod(F.xxhash64("track_id"), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select("invoice_id", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"), "_own", "track_id")
    )
    keys = ["invoice_id", "_low", "_high"]
    a = dealt.withColumnsRenamed({"track_id": "track_a", "_own": "_own_a"})
    b = dealt.withColumnsRenamed({"track_id": "track_b", "_own": "_own_b"})
    # Tracks of the same block meet under that block's own key only.
    return (
        a.join(b, keys)
        .where("track_a < track_b AND (_low = _high OR _own_a != _own_b)")
        .groupBy("track_a", "track_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .where(F.col("invoices") >= min_invoices)
        .select(F.col("track_a").cast("bigint"), F.col("track_b").cast("bigint"), F.col("invoices").cast("bigint"))
    )
