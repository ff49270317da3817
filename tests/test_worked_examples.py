"""Dimensions, facts and reports on a few rows each, with results worked out by hand (all values made up)."""

import datetime as dt

import pytest

from quaver.plans import gold, reports, sales_history, silver

D = dt.date
T = dt.datetime


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expect(df, wanted):
    assert rows(df) == sorted(wanted, key=repr)


def test_albums_pair_with_every_name_of_their_artist(spark):
    album = spark.createDataFrame([(1, "One", 7), (1, "One", 7), (2, "Two", 8), (3, None, 7), (4, "Four", None), (5, "Five", 99), (6, "Six", 9)], "album_id long, title string, artist_id long")
    artist = spark.createDataFrame([(7, "Ana"), (8, "Bo"), (8, "Bø"), (9, None)], "artist_id long, name string")
    expect(silver.dim_album_artist(album, artist), [(1, "One", "Ana"), (2, "Two", "Bo"), (2, "Two", "Bø")])


def test_playlist_eight_joins_playlist_one_and_counts_twice(spark):
    playlist = spark.createDataFrame([(1, "Music"), (8, "Music"), (2, "Films")], "playlist_id long, playlist_name string")
    members = spark.createDataFrame([(1, 10), (8, 10), (2, 10), (2, 10), (99, 10)], "playlist_id long, track_id long")
    dim = silver.dim_playlist(playlist, members)
    expect(dim, [(1, "Music", 10), (1, "Music", 10), (2, "Films", 10), (2, "Films", 10)])
    expect(gold.fact_track_streaming(dim, D(2024, 5, 1)), [(1, 1, 10, 2, D(2024, 5, 1)), (2, 2, 10, 2, D(2024, 5, 1))])


def test_tracks_need_a_composer_and_keep_their_versions(spark):
    fields = "track_id long, name string, album_id long, media_type_id long, genre_id long, composer string, milliseconds long, bytes long, unit_price double"
    track = spark.createDataFrame(
        [(1, "A", 5, 1, 1, "Bo", 10, 20, 0.99), (1, "A", 5, 1, 1, "Bo", 10, 20, 1.99), (1, "A", 5, 1, 1, "Bo", 10, 20, 1.99), (2, "B", 5, 1, 1, None, 1, 1, 1.0), (3, "C", 5, 1, 9, "Bo", 1, 1, 1.0)],
        fields,
    )
    media = spark.createDataFrame([(1, "MP3")], "media_type_id long, name string")
    genre = spark.createDataFrame([(1, "Rock")], "genre_id long, name string")
    expect(silver.dim_track(track, media, genre), [(1, 5, "A", "Bo", "MP3", "Rock", 10, 20, p) for p in (0.99, 1.99)])


def test_four_cities_have_fixed_postal_codes(spark):
    names = "customer_id first_name last_name company address city state country postal_code phone fax email".split()
    made = [(1, "Lisbon", None, "Brazil", "9"), (1, "Lisbon", None, "Brazil", "9"), (2, "LISBON", "X", "Portugal", "9"), (3, "Dublin", None, "Ireland", None)]
    data = [(i, "F", "L", "C", "Str", city, state, country, code, None, "fax", None, 4) for i, city, state, country, code in made]
    customer = spark.createDataFrame(data, "customer_id long, " + ", ".join(f"{n} string" for n in names[1:]) + ", support_rep_id long")
    expect(silver.dim_customer(customer), [
        (1, "F", "L", "Str", "Lisbon", "UNKNOWN", "Brazil", "1000", None, None, 4),
        (2, "F", "L", "Str", "LISBON", "X", "Portugal", "9", None, None, 4),
        (3, "F", "L", "Str", "Dublin", "UNKNOWN", "Ireland", "D02XY12", None, None, 4),
    ])


@pytest.fixture(scope="module")
def sales(spark):
    lines = spark.createDataFrame([(3, 20, 1, 2.0, 2), (1, 10, 1, 1.5, 1), (2, 10, 2, None, 1), (4, 99, 1, 1.0, 1), (5, 30, 3, 9.0, 1)], "invoice_line_id long, invoice_id long, track_id long, unit_price double, quantity long")
    invoices = spark.createDataFrame([(10, 1, D(2024, 1, 5), 1.5), (20, 1, D(2024, 2, 1), 4.0), (30, 2, None, None)], "invoice_id long, customer_id long, invoice_date date, total double")
    return gold.fact_track_sales(lines, invoices), gold.fact_customer_purchase_behavior(invoices)


def test_sales_are_numbered_by_invoice_and_line(sales):
    expect(sales[0], [(1, 1, 10, 1, 1.5, D(2024, 1, 5)), (2, 2, 10, 2, None, D(2024, 1, 5)), (3, 3, 20, 1, 4.0, D(2024, 2, 1)), (4, 5, 30, 3, 9.0, None)])
    expect(sales[1], [(1, 1, 10, 1.5, D(2024, 1, 5)), (2, 1, 20, 4.0, D(2024, 2, 1)), (3, 2, 30, None, None)])


def test_reports_order_months_and_rank_missing_sums_first(spark, sales):
    assert [tuple(r) for r in reports.monthly_sales_trend(sales[0]).collect()] == [("2024-01", 1.5), ("2024-02", 4.0), (None, 9.0)]
    tracks = spark.createDataFrame([(1, "Same"), (3, "Same"), (2, "Free")], "track_id long, name string")
    assert [tuple(r) for r in reports.top_tracks_by_revenue(sales[0], tracks).collect()] == [("Free", None), ("Same", 14.5)]


def test_scores_are_fifths_and_equal_values_score_alike(spark):
    value = spark.createDataFrame([(i, i, float(min(i, 3)), D(2024, 1, i)) for i in range(1, 6)] + [(9, 1, None, D(2024, 1, 1))], "customer_id long, invoices long, total_spent double, last_purchase date")
    expect(sales_history.customer_rfm_scores(value), [(1, 1, 1, 1), (2, 2, 2, 2), (3, 3, 3, 3), (4, 4, 4, 3), (5, 5, 5, 3)])


def test_months_grow_as_invoices_land_and_redeliveries_do_not_count(spark):
    arrived = [(1, T(2024, 1, 5), 2.0, "a", 1, T(2024, 1, 6)), (1, T(2024, 1, 5), 7.0, "c", 1, T(2024, 3, 6)), (2, T(2024, 1, 9), 3.0, "b", 1, T(2024, 2, 1)), (3, T(2024, 2, 1), None, "b", 2, T(2024, 2, 1))]
    invoices = spark.createDataFrame(arrived, "invoice_id long, invoice_date timestamp_ntz, total double, file_name string, file_row long, landed_at timestamp_ntz")
    expect(sales_history.revenue_restatements(invoices), [("2024-01", "2024-01", 1, 2.0, 2.0), ("2024-01", "2024-02", 1, 3.0, 5.0), ("2024-02", "2024-02", 1, None, None)])
