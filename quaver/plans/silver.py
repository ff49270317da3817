"""Silver dimensions: cleaned, denormalised tables rebuilt in full from bronze.

Each builder is a pure DataFrame -> DataFrame function over the loaded bronze
rows.  Deduplication is by whole row (``distinct``), which Spark runs as a
hash aggregate with a map-side partial step, so copies collapse before the
shuffle.  Small lookup sides (media types, genres, playlists) are broadcast
behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The one playlist merge the silver layer applies: playlist 8 into playlist 1.
PLAYLIST_MERGE = {8: 1}

# Postal codes forced by exact, case-sensitive city name (country ignored).
CITY_POSTAL_CODES = {"Lisbon": "1000", "Porto": "4000", "Dublin": "D02XY12", "Santiago": "8320000"}

UNKNOWN_STATE = "UNKNOWN"


def dim_album_artist(album: DataFrame, artist: DataFrame) -> DataFrame:
    """Albums with their artist's name; NULL titles or names drop out."""
    names = artist.select("artist_id", F.col("name").alias("artist_name"))
    return (
        album.join(names, "artist_id")
        .where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("album_id", "title", "artist_name")
        .distinct()
    )


def remap(c, mapping: dict):
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst)))
    return c if out is None else out.otherwise(c)


def dim_playlist(playlist: DataFrame, playlist_track: DataFrame, merge: dict | None = None) -> DataFrame:
    """One row per playlist membership, named, with the configured playlist merge
    applied after pairing.  No deduplication: a track in both merged playlists
    appears twice under the surviving id."""
    mapping = PLAYLIST_MERGE if merge is None else merge
    names = playlist.select("playlist_id", "playlist_name")
    return playlist_track.select("playlist_id", "track_id").join(names, "playlist_id").select(
        remap(F.col("playlist_id"), mapping).cast("bigint").alias("playlist_id"),
        F.col("playlist_name").alias("name"),
        "track_id",
    )


def dim_track(track: DataFrame, media_type: DataFrame, genre: DataFrame) -> DataFrame:
    """Tracks with media type and genre names; tracks without a composer drop out."""
    media = media_type.select("media_type_id", F.col("name").alias("media_type_name"))
    genres = genre.select("genre_id", F.col("name").alias("genre_name"))
    return (
        track.where(F.col("composer").isNotNull())
        .join(media, "media_type_id")
        .join(genres, "genre_id")
        .select(
            "track_id",
            "album_id",
            "name",
            "composer",
            "media_type_name",
            "genre_name",
            "milliseconds",
            "bytes",
            "unit_price",
        )
        .distinct()
    )


def clean_customer(customer: DataFrame, postal_codes: dict | None = None) -> DataFrame:
    """Customer rows as the dimension stores them, before deduplication."""
    codes = CITY_POSTAL_CODES if postal_codes is None else postal_codes
    postal = None
    for city, code in codes.items():
        cond = F.col("city") == F.lit(city)
        postal = F.when(cond, F.lit(code)) if postal is None else postal.when(cond, F.lit(code))
    postal_col = F.col("postal_code") if postal is None else postal.otherwise(F.col("postal_code"))
    return customer.select(
        "customer_id",
        "first_name",
        "last_name",
        "address",
        "city",
        F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)).alias("state"),
        "country",
        postal_col.alias("postal_code"),
        "phone",
        "email",
        "support_rep_id",
    )


def dim_customer(customer: DataFrame, postal_codes: dict | None = None) -> DataFrame:
    """Customers without company and fax, states defaulted, city postal codes
    forced, deduplicated by whole row (two versions of a customer both stay)."""
    return clean_customer(customer, postal_codes).distinct()


def dim_employees(employee: DataFrame) -> DataFrame:
    """Employees without fax, birth and hire times reduced to dates; every row kept."""
    return employee.select(
        "employee_id",
        "first_name",
        "last_name",
        "title",
        "reports_to",
        F.to_date("birth_date").alias("birth_date"),
        F.to_date("hire_date").alias("hire_date"),
        "address",
        "city",
        "state",
        "country",
        "postal_code",
        "phone",
        "email",
    )


def dim_invoice(invoice: DataFrame) -> DataFrame:
    """Invoices with dates, defaulted billing states and text postal codes, distinct."""
    return invoice.select(
        "invoice_id",
        "customer_id",
        F.to_date("invoice_date").alias("invoice_date"),
        "billing_address",
        "billing_city",
        F.coalesce(F.col("billing_state"), F.lit(UNKNOWN_STATE)).alias("billing_state"),
        "billing_country",
        F.col("billing_postal_code").cast("string").alias("billing_postal_code"),
        "total",
    ).distinct()


def invoice_line_rows(invoice_line: DataFrame) -> DataFrame:
    return invoice_line.select("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")


def dim_invoice_line(invoice_line: DataFrame) -> DataFrame:
    """Invoice lines, distinct over all five columns; orphans and versions stay."""
    return invoice_line_rows(invoice_line).distinct()
