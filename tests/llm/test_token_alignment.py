"""Token alignment against a plain version that encodes every text as a whole.  All texts are made up."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaver.llm.token_alignment import Fragment, NONE, Tokens, TokenizerPair, align, align_texts, close, fragment, join

TEXTS = [
    "A plain sentence, isn't it?", "twice  spaced   words    here ", " led by a blank", "\ttabs\n\nand\r\nlines \n x", "Größe für Straße é à ü", "漢字かな交じり文 and 한국어",
    "code_like(foo.bar)[3] == 'x'", "<|endoftext|> is text, <s> too", "odd blank 　 wide", "🙂🙃 🙂", "", None, "a mark ▁ between", "x" * 300, " ", "\n", "\x00 zero", "A plain sentence, isn't it?",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(pair, text):
    """Ids per group, and the links, of one text."""
    if not text:
        return [], []
    found = []
    for ids, table in zip((pair.first.encode(" " + text, add_special_tokens=False).ids, pair.second.encode(text)), pair.bytes_of, strict=True):
        spelled = [table[i].as_py() for i in ids]
        if b"".join(spelled) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(s) for s in spelled]).tolist()
        found.append(list(zip(ids, [0, *ends], ends, strict=False)))
    a, b = found
    cuts = sorted({t[2] for t in a} & {t[2] for t in b})
    groups = [[[t[0] for t in side if low < t[2] <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
    return groups, [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]


@pytest.mark.parametrize("range_bytes", [1 << 16, 40])
def test_alignment_equals_encoding_whole_texts(spark, files, range_bytes):
    rng = random.Random(5)
    letters = "abcdefgh äñ  \n.,'7▁"
    texts = [*TEXTS, *("".join(rng.choice(letters[:-1] if i % 5 else letters) for _ in range(rng.choice((5, 60, 900)))) for i in range(40))]
    pair = TokenizerPair(*files)
    expected = [plain(pair, t) for t in texts]
    counts = Counter(link for _, links in expected for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    aligned, pairs = align_texts(docs, *files, range_bytes=range_bytes)
    want = []
    for i, (groups, links) in enumerate(expected):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        want.append((i // 2, *sizes, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest))
    assert sorted(map(tuple, aligned.collect())) == sorted(want)
    assert {(r["a_id"], r["b_id"]): r["links"] for r in pairs.collect()} == counts


def test_no_texts_give_no_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned, pairs = align_texts(docs, *files)
    assert aligned.count() == 0 and pairs.count() == 0


@settings(max_examples=60, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.sets(st.integers(1, 59), max_size=6))
def test_fragments_join_in_any_order(a, b, borders):
    a, b = (Tokens(np.arange(len(x) + 1), np.array([*sorted(x), 61])) for x in (a, b))
    edges = [0, *sorted(borders), 61]
    parts = [fragment(a.between(low, high), b.between(low, high)) for low, high in zip(edges, edges[1:], strict=False)]
    left = reduce(join, parts)
    right = reduce(lambda done, x: join(x, done), reversed(parts))
    whole = align(a, b)
    for found in map(close, (left, right, join(Fragment((NONE, NONE)), left))):
        assert found.text == whole.text.tobytes() and found.sizes.tolist() == whole.sizes.tolist()
        assert dict(zip(found.links.tolist(), found.counts.tolist(), strict=True)) == Counter(whole.links.tolist())
