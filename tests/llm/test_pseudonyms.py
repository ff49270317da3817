"""Pseudonyms of personal data; all numbers, addresses and names are made up for these tests."""

import re

import pytest
from pyspark.sql import functions as F

from quaver.llm.pseudonyms import Permutation, pseudonymous, replace_values, with_pseudonyms

VALUES = {
    "card": ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "phone": ["+1 (743) 555-3824", "743-555-3824", "+49 30 1234567", "+351 21 123 4567"],
    "social": ["123-45-6789"],
    "address": ["192.0.2.17"],
    "email": ["Jo.Doe+7@mail.example.com"],
    "date": ["1985-03-14", "14.03.1985", "03/14/1985"],
}
CASES = [(kind, value) for kind, values in VALUES.items() for value in values]
KEPT = ["4111 1111 1111 1112", "2023-02-30", "123-00-6789", "666-45-6789", "300.1.2.3", "1.2.3.4.5", "3.4111111111111111", "DE88 3704 0044 0532 0130 00", "1234", "143-555-3824", "user@", ""]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_every_size_is_permuted_and_turned_back(size):
    there, back = Permutation(b"k"), Permutation(b"k", inverse=True)
    found = [there("x", i, size) for i in range(size)]
    assert sorted(found) == list(range(size))
    assert [back("x", v, size) for v in found] == list(range(size))


@pytest.mark.parametrize("kind, value", CASES)
def test_values_keep_their_format_and_come_back(kind, value):
    text = f"né: {value}, und"
    new, spans = replace_values(text, Permutation(b"k"))
    assert spans == [{"kind": kind, "first": 4, "end": 4 + len(value)}]
    assert value not in new and new.startswith("né: ") and new.endswith(", und")
    if kind != "address":
        assert re.sub("[0-9]", "0", re.sub("[A-Za-z]", "a", new)) == re.sub("[0-9]", "0", re.sub("[A-Za-z]", "a", text))
    assert replace_values(new, Permutation(b"k", inverse=True))[0] == text
    assert replace_values(text, Permutation(b"other"))[0] != new


@pytest.mark.parametrize("value", KEPT)
def test_what_is_not_valid_stays(value):
    assert replace_values(f"a {value} b", Permutation(b"k")) == (f"a {value} b", [])


def test_equal_values_stay_linked_whatever_their_punctuation():
    def plain(text):
        return re.sub("[^0-9]", "", replace_values(text, Permutation(b"k"))[0])

    assert plain("4111 1111 1111 1111") == plain("4111111111111111")
    assert plain("+1 (743) 555-3824") == "1" + plain("743-555-3824")
    year = plain("1985-03-14")
    assert plain("14.03.1985") == year[6:] + year[4:6] + year[:4] and plain("03/14/1985") == year[4:] + year[:4]


def test_tables_keep_their_rows_and_columns(spark):
    long = "plain words " * 200_000 + "123-45-6789"
    texts = [None, "", "x", long, "a 123-45-6789", "a 123-45-6789"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    new = {r["doc_id"]: r for r in with_pseudonyms(docs, "k").collect()}
    assert len(new) == 6 and [new[i]["text"] for i in range(3)] == texts[:3] and new[0]["spans"] == "s"
    assert new[4]["text"] == new[5]["text"] != texts[4] and new[3]["text"][-11:] == new[4]["text"][-11:]
    back = with_pseudonyms(docs, "k").select("doc_id", pseudonymous(F.col("text"), "k", inverse=True)["text"].alias("text"))
    assert [r["text"] for r in back.orderBy("doc_id").collect()] == texts
    assert with_pseudonyms(docs.limit(0), "k").count() == 0
