"""The fast load filter and the full reject check agree on random field text
(generated, deliberately dirty), and both follow the stated rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quaver.operators import load as loader

T0 = dt.datetime(2024, 1, 1)
PIECES = ["", " ", "\t", "\n", "\r", "-", ".", "0", "7", "12", "99999999999999999999", "1.5", "0,99", "NULL",
          "null", "n/a", "2023-02-28 10:00:00", "2023-02-30 10:00:00", "2024-02-29 23:59:59", ":", "x", "é"]
field_text = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), min_size=0, max_size=4).map("".join))


def _clean(v):
    if v is None:
        return None
    t = v.strip(" \t\r\n")
    return None if t in ("", "NULL", "null") else t


def _int_ok(v):
    c = _clean(v)
    return c is None or (re.fullmatch(r"-?[0-9]+", c) is not None and -(2**63) <= int(c) < 2**63)


def _dec_ok(v):
    c = _clean(v)
    return c is None or re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", c) is not None


def _time_ok(v):
    c = _clean(v)
    if c is None:
        return True
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", c) is None:
        return False
    try:
        dt.datetime.strptime(c, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(field_text, field_text, field_text), min_size=50, max_size=120))
def test_filter_and_check_agree(spark, values):
    rows = [(i, 1, d, "a", "c", None, "x", None, t, "invoice/f.csv", i, T0) for i, (d, t, _) in enumerate(values)]
    invoices = spark.createDataFrame(
        rows,
        "invoice_id bigint, customer_id bigint, invoice_date string, billing_address string, billing_city string, "
        "billing_state string, billing_country string, billing_postal_code string, total string, "
        "file_name string, file_row bigint, landed_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(i, 1, 1, p, q, "invoice_line/f.csv", i, T0) for i, (_, p, q) in enumerate(values)],
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price string, quantity string, "
        "file_name string, file_row bigint, landed_at timestamp_ntz",
    )
    for df, entity, expected in (
        (invoices, "invoice", {i for i, (d, t, _) in enumerate(values) if _time_ok(d) and _dec_ok(t)}),
        (lines, "invoice_line", {i for i, (_, p, q) in enumerate(values) if _dec_ok(p) and _int_ok(q)}),
    ):
        key = "invoice_id" if entity == "invoice" else "invoice_line_id"
        loaded = {r[0] for r in loader.load_entity(df, entity).select(key).collect()}
        rejected = {r["file_row"] for r in loader.rejects(df, entity).collect()}
        checked = {r[key] for r in loader.check_records(df, loader.profile_spec(entity)).where(
            f"{loader.REJECT_REASON} IS NULL").select(key).collect()}
        assert loaded == expected == checked
        assert not (loaded & rejected) and loaded | rejected == set(range(len(values)))
