"""Nearest neighbours against comparing all pairs, on vectors drawn at random for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaver.llm import nearest_vectors
from quaver.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>, id long, score string"


def brute_force(ids, vectors, k):
    vectors = np.array(vectors, np.float32).astype(float)
    out = {}
    for q in sorted({i for i in ids if i % 20 == 0}):
        score = vectors @ vectors[ids.index(q)]
        ranked = sorted((-round(float(s), 9), i) for i, s in zip(ids, score, strict=True) if i != q)
        out[q] = [i for _, i in ranked[:k]]
    return out


def found(table, k):
    out = {}
    for r in sorted(nearest(table, F.col("id") % 20 == 0, k).collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append(r["id"])
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_against_all_pairs(spark, monkeypatch, clustered):
    monkeypatch.setattr(nearest_vectors, "SAMPLE_ROWS", 1500)
    monkeypatch.setattr(nearest_vectors, "BLOCK", 150)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 24)) + (4 * rng.normal(size=(60, 24))[rng.integers(0, 60, 6000)] if clustered else 0)
    vectors[3000:3600] = 5 * vectors[3000]  # many equal vectors, each other's nearest
    ids = list(range(6000))
    table = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in zip(ids, vectors, strict=True)], SCHEMA).repartition(4)
    want, got = brute_force(ids, vectors, 20), found(table, 20)
    assert got.keys() == want.keys() and {len(g) for g in got.values()} == {20}
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) > 0.93
    assert got[3000] == list(range(3001, 3021))


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [2.0, 1.0]), (20, [-1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (9, []), (None, [1.0, 1.0]), (0, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 1, None) for r in rows], SCHEMA)
    assert found(table, 20) == {0: [1, 2, 20], 20: [0, 1, 2]}
    assert found(table.limit(0), 20) == {} and found(table.where("vec_id = 0"), 20) == {}
