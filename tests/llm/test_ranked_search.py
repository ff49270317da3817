"""Ranked search against scoring every text.  All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from quaver.llm import ranked_search
from quaver.llm.ranked_search import search

STEMS = "river stone cloud garden winter morning letter bridge window silver quiet market forest candle Größe é 12".split()


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    held = [c for _, c in counts if c]
    n_docs, n_terms, df = len(held), sum(c.total() for c in held), Counter(t for c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms if n_terms else 0
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scores += [(-s, i)] if s > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = [f"{s}{i}" for s in STEMS for i in range(9)] + STEMS * 4

    def text(n):
        return " ".join(rng.choice(words) + rng.choice(("", ",", "!")) for _ in range(n))

    docs = [text(rng.choice((1, 4, 30, 200))) for _ in range(300)]
    docs += [docs[7]] * 40 + [None, "", " .,", "river " * 400, text(9000), "RIVER stone"]
    items = [text(12) for _ in range(30)] + [docs[7], None, "", "unseen words only", "river", "river", text(2000)]
    return [(i - i % 2 * (i > 320), t) for i, t in enumerate(docs)], [(i, t) for i, t in enumerate(items)]


@pytest.mark.parametrize("part_bytes", [1 << 16, 900])
def test_ranks_equal_scoring_every_text(spark, rows, monkeypatch, part_bytes):
    monkeypatch.setattr(ranked_search, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows[0]], "doc_id long, text string, n long, score string").repartition(3)
    found = search(docs, spark.createDataFrame(rows[1], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(*rows)


def test_empty_tables_match_nothing(spark, rows):
    docs, items = (spark.createDataFrame(r[:5], f"{c} long, text string") for r, c in zip(rows, ("doc_id", "item_id"), strict=True))
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0
