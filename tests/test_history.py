"""Version histories."""

import datetime as dt

from quaver.plans import history

SCHEMA = "id bigint, city string, file_name string, file_row bigint, landed_at timestamp_ntz"


def _t(day):
    return dt.datetime(2024, 1, day)


ROWS = [
    (1, "Lisbon", "c/a.csv", 1, _t(1)),
    (1, "Lisbon", "c/a_resend.csv", 1, _t(2)),
    (1, "Porto", "c/b.csv", 3, _t(3)),
    (1, "Lisbon", "c/c.csv", 1, _t(4)),
    (2, None, "c/a.csv", 2, _t(1)),
    (2, None, "c/b.csv", 1, _t(3)),
    (3, "Dublin", "c/b.csv", 2, _t(3)),
    (3, "Cork", "c/b_update.csv", 2, _t(3)),
]


def test_version_history_keeps_returning_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(history.version_history(df, "id", ["id", "city"]).collect())
    assert got == [
        (1, "Lisbon", _t(1), _t(3), False),
        (1, "Lisbon", _t(4), None, True),
        (1, "Porto", _t(3), _t(4), False),
        (2, None, _t(1), None, True),
        (3, "Cork", _t(3), None, True),
        (3, "Dublin", _t(3), _t(3), False),
    ]
