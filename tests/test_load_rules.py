"""Load rules on hand-built landed records, including deliberately dirty ones
(the values below are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from quaver.operators import load as loader

LINE_SCHEMA = (
    "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price string, quantity string, "
    "file_name string, file_row bigint, landed_at timestamp_ntz"
)
T0 = dt.datetime(2024, 1, 1, 1, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_trimming_null_tokens_and_conversions(spark):
    f = "invoice_line/2024/01/01/invoice_line_20240101_s000.csv"
    rows = [
        (1, 10, 100, " 0.99 ", "\t2\r\n", f, 1, T0),
        (2, 10, 100, "NULL", "null", f, 2, T0),
        (3, 10, 100, "", "  ", f, 3, T0),
        (4, 10, 100, "0,99", "1", f, 4, T0),
        (5, 10, 100, "1.5", "1.5", f, 5, T0),
        (6, 10, 100, "n/a", "two", f, 6, T0),
        (7, 10, 100, "-3", "-0007", f, 7, T0),
        (8, 10, 100, ".5", "1", f, 8, T0),
        (9, 10, 100, "5.", "1", f, 9, T0),
        (10, 10, 100, "1", "99999999999999999999", f, 10, T0),
        (11, 10, 100, None, None, f, 11, T0),
    ]
    got = {r["invoice_line_id"]: (r["unit_price"], r["quantity"])
           for r in loader.load_entity(_lines(spark, rows), "invoice_line").collect()}
    assert got == {1: (0.99, 2), 2: (None, None), 3: (None, None), 7: (-3.0, -7), 11: (None, None)}
    rej = {r["file_row"]: (r["column_name"], r["reason"])
           for r in loader.rejects(_lines(spark, rows), "invoice_line").collect()}
    assert rej == {
        4: ("unit_price", "type"), 5: ("quantity", "type"), 6: ("unit_price", "type"),
        8: ("unit_price", "type"), 9: ("unit_price", "type"), 10: ("quantity", "type"),
    }


def test_only_csv_files_load(spark):
    rows = [
        (1, 1, 1, "1", "1", "x/a.csv", 1, T0),
        (2, 1, 1, "1", "1", "x/a.csv.tmp", 1, T0),
        (3, 1, 1, "1", "1", "x/a.CSV", 1, T0),
        (4, 1, 1, "1", "1", "x/a.csv.gz", 1, T0),
    ]
    got = [r[0] for r in loader.load_entity(_lines(spark, rows), "invoice_line").collect()]
    assert got == [1]


def test_times_must_exist_and_match_the_format(spark):
    schema = (
        "invoice_id bigint, customer_id bigint, invoice_date string, billing_address string, billing_city string, "
        "billing_state string, billing_country string, billing_postal_code string, total string, "
        "file_name string, file_row bigint, landed_at timestamp_ntz"
    )
    dates = ["2024-02-29 23:59:59", "2023-02-29 10:00:00", "2023-02-30 10:00:00", "2023-01-01 24:00:00",
             "05/06/2022", "2009", "2023-1-01 10:00:00", " 2023-01-01 10:00:00 "]
    rows = [(i, 1, d, "a", "c", None, "x", "0171", "1.00", "f.csv", i, T0) for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, schema)
    got = {r["invoice_id"]: r["invoice_date"] for r in loader.load_entity(df, "invoice").collect()}
    assert got == {0: dt.datetime(2024, 2, 29, 23, 59, 59), 7: dt.datetime(2023, 1, 1, 10, 0)}
    literal = loader.load_entity(df, "invoice", loader.LITERAL).select("billing_postal_code").distinct().collect()
    assert [r[0] for r in literal] == [171]


def test_length_limits_count_characters_not_bytes(spark):
    schema = "artist_id bigint, name string, file_name string, file_row bigint, landed_at timestamp_ntz"
    decomposed = "e\u0301" * 50  # 100 code points: e plus a combining accent
    rows = [
        (1, "a" * 100, "f.csv", 1, T0),
        (2, "a" * 101, "f.csv", 2, T0),
        (3, "日" * 100, "f.csv", 3, T0),
        (4, decomposed, "f.csv", 4, T0),
        (5, decomposed + "x", "f.csv", 5, T0),
        (6, "  " + "a" * 100 + "\t", "f.csv", 6, T0),
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted(r[0] for r in loader.load_entity(df, "artist").collect())
    assert got == [1, 3, 4, 6]
    rej = sorted((r["file_row"], r["reason"]) for r in loader.rejects(df, "artist").collect())
    assert rej == [(2, "length"), (5, "length")]


def test_literal_employee_binds_names_in_declared_order(spark):
    landed = spark.createDataFrame(
        [(1, "Last", "First", "t", None, "1980-01-01 00:00:00", None, None, None, None, None, None, None, None,
          None, "e.csv", 1, T0)],
        "employee_id bigint, last_name string, first_name string, title string, reports_to bigint, "
        "birth_date string, hire_date string, address string, city string, state string, country string, "
        "postal_code string, phone string, fax string, email string, file_name string, file_row bigint, "
        "landed_at timestamp_ntz",
    )
    clean = loader.load_entity(landed, "employee").first()
    literal = loader.load_entity(landed, "employee", loader.LITERAL).first()
    assert (clean["first_name"], clean["last_name"]) == ("First", "Last")
    assert (literal["first_name"], literal["last_name"]) == ("Last", "First")


def test_loaded_plus_rejected_equals_csv_records(spark, data_dir):
    import os

    from quaver.sources.landed import read_landed
    from quaver.specs import ENTITIES

    root = os.path.join(data_dir, "odd")
    for entity in ENTITIES:
        landed = read_landed(spark, root, entity)
        csv = landed.where(F.col("file_name").endswith(".csv")).count()
        assert loader.load_entity(landed, entity).count() + loader.rejects(landed, entity).count() == csv
