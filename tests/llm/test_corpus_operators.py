"""Corpus operators against plain versions of the same rules, on rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quaver.llm import contamination, host_trust, language, mixing, near_duplicates, secret_scan, sharding, spot_signatures, toxicity
from quaver.llm.components import components
from quaver.llm.rows import split_by_keys
from quaver.llm.superminhash import signatures
from quaver.llm.words import Words, hash_words
from quaver.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, id long, class string, size string"
WORDS = "the of river stone cloud garden winter morning letter bridge window silver quiet market forest candle".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Prose, copies, near copies, a chain of edits, and odd rows: null, blank, one word, very long."""
    rng = random.Random(3)
    out = [prose(rng, rng.choice((2, 40, 90))) for _ in range(60)]
    base = prose(rng, 120).split()
    for _ in range(90):  # near copies, some too far from the original
        copy = list(base)
        for _ in range(rng.choice((1, 2, 6, 9))):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(99)}"
        out.append(" ".join(copy))
    return [*out, out[0], out[0].upper(), None, None, "", " \t\n", "Word", "word", "é ü", prose(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i * 3, t, "en", None if i % 7 == 0 else f"s{i % 4}", 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_components_equal_comparing_all_pairs(docs, texts, words, percent):
    sets, root = [shingles(t, words) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r["id"]: r for r in near_duplicates.near_duplicates(docs, words=words, percent=percent).collect()}
    assert len(found) == len(texts)
    assert [found[3 * i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[3 * i]["component_id"] for i in range(len(texts))] == [3 * r for r in root]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None), (159, 160)]
    found = {r["node"]: r["root"] for r in components(spark, spark.createDataFrame(links, "a long, b long").repartition(6)).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 161)}}


def test_signature_agreement_estimates_the_jaccard_index():
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(300, 1200, dtype=np.uint64)
    found = signatures(Words(np.concatenate([a, b]), np.array([0, 900, 1800])), 2000)
    assert abs((found[0] == found[1]).mean() - 0.5) < 0.05


def test_words_are_split_and_lowered_like_the_pattern(texts):
    found = hash_words(pa.array([*texts, "a b\x0bc", "x" * 600_000], pa.string()))
    assert found.counts.tolist()[: len(texts)] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert found.counts.tolist()[len(texts) :] == [3, 1]


@pytest.mark.parametrize("part_bytes", [1 << 24, 500])
def test_passages_equal_a_scan_of_all_windows(spark, docs, texts, monkeypatch, part_bytes):
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
    items = [(1, " ".join(texts[3].split()[5:30])), (2, texts[70]), (2, texts[70]), (10, "word"), (11, None), (12, " - "), (None, texts[5])]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    found = {r["id"]: r for r in contamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names |= {str(x) for x in windows[tuple(words[k : k + n])] if x is not None}
        got = found[3 * i]
        assert (got["n_words"], got["items"]) == (len(words), sorted(names))
        assert {w for s in got["spans"] for w in range(s["first"], s["last"] + 1)} == hit


def test_mix_meets_its_targets_and_reruns_agree(docs, texts):
    assert mixing.targets({"a": 100, "b": 100, None: 10}, (5, 2, 1), 3) == {"a": 131.25, "b": 52.5, None: 26.25}
    assert mixing.targets({"a": 1, "b": 99}, (5, 2), 3) == {"a": 3.0, "b": 97.0}
    first, again = (sorted(map(repr, mixing.mix_documents(docs).collect())) for _ in range(2))
    assert first == again and len(first) > 0


def test_shards_hold_equal_bytes_without_gaps(docs, texts):
    placed, slots = sharding.shard_records(docs.where("length(text) < 5000 or text is null"), shards=4)
    rows = placed.collect()
    assert len(rows) == len(texts) - 1
    load = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(load) - min(load) < 1000
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_slot_map_moves_little_and_is_stored_by_version(spark):
    sizes = {s: 100 + s % 7 for s in range(sharding.SLOTS)}
    first = sharding.SlotMap(0, 4, (4,) * sharding.SLOTS).rebalanced(sizes, 4)
    grown = first.rebalanced(sizes, 5)
    moved = sum(a != b for a, b in zip(first.shard_of, grown.shard_of, strict=True))
    assert moved < sharding.SLOTS / 5 * 1.1 and set(grown.shard_of) == set(range(5))
    path = work_dir(spark, "test-maps")
    first.save(spark, path)
    grown.save(spark, path)
    assert sharding.SlotMap.load(spark, path) == grown and sharding.SlotMap.load(spark, path, 1) == first


def test_languages_of_mixed_text(spark):
    english, german = "the house and the garden with that old window", "der garten und das alte haus mit dem fenster"
    russian = "дом и сад у старого окна"
    rows = [(english, "en"), (german, "de"), (russian, "ru"), (None, "en"), (english, None)]
    model = language.learn_languages(spark.createDataFrame(rows * 4, "text string, lang string"))
    made = [(1, f"{english} {english} {german} {german}"), (2, german.upper()), (3, "старый дом"), (4, None), (5, "123 !"), (6, "")]
    found = {r["id"]: r for r in language.label_languages(spark.createDataFrame(made, "doc_id long, text string"), model).collect()}
    assert [s["lang"] for s in found[1]["spans"]] == ["en", "de"]
    assert [found[i]["lang_pred"] for i in range(2, 7)] == ["de", "ru", "und", "und", "und"]


def test_documents_in_unlearned_languages_go(spark):
    known = [
        ("the old house stands behind the garden and the children play there in the morning", "en"),
        ("we walked along the river until the evening and then took the last train home", "en"),
        ("das alte haus steht hinter dem garten und die kinder spielen dort am morgen", "de"),
        ("wir gingen am fluss entlang bis zum abend und nahmen dann den letzten zug nach hause", "de"),
        ("the children took the train along the river", None), ("“Home” — the last house ☺ ☺ ☺ ☺ ☺", None), ("train", None),
    ]
    unknown = [
        "vanha talo on puutarhan takana ja lapset leikkivät siellä aamulla", "старый дом стоит за садом и дети играют там утром", "дом", "«дом»",
        "老房子在花园后面孩子们早上在那里玩", "the house: старый дом стоит за садом и дети играют там утром",
    ]
    rows = [(i, *row) for i, row in enumerate([*known, *((text, None) for text in unknown)])]
    found = language.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(known)))


def test_best_path_equals_trying_every_labelling():
    rng = np.random.default_rng(1)
    scores, first = rng.normal(size=(12, 3)).astype(np.float32) * 3, np.array([0, 5, 5, 12])
    path = language.best_path(scores, first, switch=2.0)
    for a, b in ((0, 5), (5, 12)):
        part = scores[a:b]
        tried = [np.array(np.unravel_index(k, (3,) * (b - a))) for k in range(3 ** (b - a))]
        values = [part[np.arange(b - a), p].sum() - 2.0 * np.count_nonzero(np.diff(p)) for p in [path[a:b].astype(int), *tried]]
        assert abs(values[0] - max(values)) < 1e-4


def test_secrets_are_found_once_and_joined_to_all_copies(spark):
    # Credentials made up for this test.
    made = ["é password: abcdef1 x", "Token = 'abc' secret: token: abcdefgh", "AKIA" + "B" * 16 + " " + "0f" * 15, "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*made, made[0]])], "doc_id long, text string")
    ledger = work_dir(spark, "test-ledger")
    rule = secret_scan.RULES[:1]
    first = {r["id"]: [tuple(f) for f in r["findings"]] for r in secret_scan.scan_documents(docs, ledger, rule).collect()}
    assert first == {0: [("assign", 2, 19)], 1: [], 2: [], 3: [], 4: [], 5: [("assign", 2, 19)]}
    full = {r["id"]: [tuple(f) for f in r["findings"]] for r in secret_scan.scan_documents(docs, ledger).collect()}
    assert full == {**first, 2: [("access", 0, 20), ("hex", 21, 51)]}
    scanned = spark.read.parquet(f"{ledger}/scanned").selectExpr("blob", "explode(rules) rule")
    secret_scan.scan_documents(docs, ledger).count()
    assert scanned.count() == scanned.distinct().count() == 4 * len(secret_scan.RULES)


def test_fingerprints_of_texts_and_their_edits(docs, texts):
    found = {r["id"]: r for r in spot_signatures.fingerprints_with_next(docs).collect()}
    whole = [t or "" for t in texts]
    for i, text in enumerate(whole):
        after, half = whole[(i + 1) % len(whole)], len(text) // 2
        assert found[3 * i]["edited"] == text[: len(text) - half] + after[:half]
        a, b = set(found[3 * i]["spots"]), set(found[3 * ((i + 1) % len(whole))]["spots"])
        assert found[3 * i]["near_next"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_search_of_fingerprints_equals_comparing_with_all(docs, texts, least):
    spots = {r["id"]: frozenset(r["spots"]) for r in spot_signatures.fingerprints_with_next(docs).collect()}
    copies = {}
    for i, found in sorted(spots.items()):
        copies.setdefault(found, []).append(i)
    want = {
        (i, ids[0], len(ids), round(len(own & other) / len(own | other), 9))
        for i, own in spots.items() if i % 2 == 0
        for other, ids in copies.items() if own and other and len(own & other) >= least * len(own | other)
    }
    found = spot_signatures.find_alike(docs, spot_signatures.F.expr("doc_id % 2 = 0"), least=least).collect()
    assert len(found) == len(want) > 50
    assert {(r["id"], r["alike_id"], r["copies"], round(r["likeness"], 9)) for r in found} == want


def test_urls_rules_and_trust(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://m.example.com/en/", "http://a.net/fr/x#y", "http://b.net/de/", "nothing", None, "http://example.com", "http://c.org/"]
    html = [None, "", "<a href='http://b.net/de/'>", '<a href="https://a.net/fr/x">', "", "", "", "<p>"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id long, url string, html string")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in host_trust.judge_pages(pages).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("m.example.com", "/en/", "example.com/en/", "block"),
        2: ("a.net", "/fr/x", "net/fr/", "block"), 3: ("b.net", "/de/", None, "block"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("example.com", "", None, found[6][3]), 7: ("c.org", "/", None, "allow"),
    }


def test_toxicity_on_held_out_texts(spark):
    # Insults stand for toxic text; all rows are made up for this test.
    rng = random.Random(8)
    rows = []
    for i in range(400):
        toxic = int(i % 5 == 0)
        words = prose(rng, 30).split()
        if toxic:
            words[rng.randrange(30)] = rng.choice(("idiot", "trash", "moron"))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, x) for i, _, x in rows), (901, None)], "doc_id long, toxic int")
    learn = toxicity.F.expr("id % 4 != 2")
    found = {r["id"]: r["score"] for r in toxicity.score_toxicity(docs, labels, learn).collect()}
    held = [(found[i] >= 0.3, x == 1) for i, _, x in rows if i % 4 == 2]
    assert sum(a == b for a, b in held) / len(held) > 0.95 and len(found) == 402


def kneser_ney(labelled):
    """Evidence of a gram as text, by the formula, from pairs of a text and its class."""
    grams = [Counter(), Counter()]
    for text, toxic in labelled:
        for word in re.findall("[a-z]+", text):
            grams[toxic].update((word[max(0, i - 6) : i] + c).rjust(7, "\0") for i, c in enumerate(word + "\0"))
    kinds = set(grams[0]) | set(grams[1])
    before, total = Counter(g[1:] for g in kinds), Counter(g[1:-1] for g in kinds)

    def evidence(gram):
        shared, odds = before[gram[1:]] / max(1, total[gram[1:-1]]), []
        for counts in grams:
            context = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
            all_ = sum(context.values())
            own, freed = (max(0, counts[gram] - 0.75) / all_, 0.75 * len(context) / all_) if all_ else (0, 1)
            # Unseen in both classes, a byte has only the freed share of each, and the shared part cancels out.
            odds.append(own + freed * shared if gram in kinds else freed)
        return math.log(odds[1] / odds[0])

    return evidence


@pytest.mark.parametrize("sent_rows", [1 << 22, 0])
def test_evidence_equals_the_kneser_ney_formula(spark, monkeypatch, sent_rows):
    monkeypatch.setattr(toxicity, "SENT_ROWS", sent_rows)
    # Insults stand for toxic text; all rows are made up for this test.
    labelled = [("idiot trash moron idiot", 1), ("river stone idiom", 0), ("trash river", 0), ("", 1)]
    evidence, of = toxicity.gram_evidence(spark, spark.createDataFrame(labelled, "text string, toxic int")), kneser_ney(labelled)
    made = ["idiot", "Trash river, new moron", "trasher idiocy", "xsihvasvvz", "", None, "river idiot river"]
    found = {r["id"]: r for r in toxicity.text_evidence(spark, spark.createDataFrame(list(enumerate(made)), "id long, text string"), evidence).collect()}
    for i, text in enumerate(made):
        words = re.findall("[a-z]+", (text or "").lower())
        sums = [sum(of((w[max(0, k - 6) : k] + c).rjust(7, "\0")) for k, c in enumerate(w + "\0")) for w in words] or [0.0]
        assert (found[i]["n_words"], found[i]["mean"], found[i]["peak"]) == (len(words), pytest.approx(sum(sums) / len(sums), abs=1e-5), pytest.approx(max(sums), abs=1e-5))


def test_empty_tables_give_empty_results(spark, none):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates.near_duplicates(none), near_duplicates.keep_one_of_each(none), contamination.find_passages(none, bench),
        contamination.without_passages(none, bench), mixing.mix_documents(none), sharding.shard_records(none)[0], sharding.with_shards(none),
        language.in_known_language(none), secret_scan.scan_documents(none, work_dir(spark, "test-ledger")),
        spot_signatures.fingerprints_with_next(none), spot_signatures.find_alike(none, spot_signatures.F.lit(True)), host_trust.judge_pages(pages), toxicity.score_toxicity(none, labels, toxicity.F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_digest_of_no_items_is_that_of_an_empty_text(spark):
    found = spark.range(1).select(contamination.F.sha2(contamination.F.array_join(contamination.F.array().cast("array<string>"), ","), 256)).first()[0]
    assert found == hashlib.sha256(b"").hexdigest()


def test_rows_are_split_by_keys_without_losing_any(spark):
    rows = spark.createDataFrame([(i, "t") for i in range(3000)] + [(None, "t"), (3, "t")], "id long, text string")
    possible, others = split_by_keys(rows, "id", spark.range(0, 3000, 3))
    possible, others = [[r["id"] for r in part.collect()] for part in (possible, others)]
    assert Counter(possible + others) == Counter([*range(3000), None, 3])
    assert set(range(0, 3000, 3)) <= set(possible) and len(possible) < 1100
    assert len(split_by_keys(rows, "id", spark.range(0))[1].collect()) == 3002
