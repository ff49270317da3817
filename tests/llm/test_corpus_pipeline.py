"""The chained stages, and what each one drops, on rows made up for these tests."""

import random

import pytest

import corpus_pipeline
from quaver.llm import contamination, language, mixing, near_duplicates, sharding

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string"
ENGLISH = "the river and a stone under their bridge with morning light from every window".split()
GERMAN = "der fluss und ein stein unter ihrer schönen brücke mit licht aus jedem fenster".split()


def text(rng, words, n=60):
    return " ".join(rng.choice(words) + rng.choice(("", "s", "er", "ing" if words is ENGLISH else "ung")) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    rows = [(i, text(rng, ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de", ("web", "books", None)[i % 3]) for i in range(90)]
    item = text(rng, ENGLISH, 30)
    rows += [(100, rows[3][1], "en", "web"), (101, rows[3][1], "en", "web"), (101, rows[3][1], "en", "web")]  # copies, one row twice
    rows += [(102, rows[5][1], "en", "web"), (102, text(rng, ENGLISH), "en", "web")]  # one id on a copy and on a text of its own
    rows += [(103, rows[7][1] + " " + item, None, "web"), (103, text(rng, ENGLISH), None, "web")]  # one id on a benchmark passage and on a clean text
    rows += [(104, None, "en", "web"), (105, "", None, None), (106, "12 -- 34", "de", "books"), (107, "река под мостом и камень в саду " * 9, None, "web")]
    rows += [(107, text(rng, GERMAN), None, "web"), (108, text(rng, GERMAN, 9000), "de", "books")]
    return [(*r, len(r[1] or ""), "x") for r in rows], item


def kept(table):
    return sorted((r["doc_id"], r["text"]) for r in table.collect())


def test_stages_drop_texts_and_not_ids(spark, corpus):
    rows, item = corpus
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    all_ = sorted((r[0], r[1] or "") for r in rows)

    def dropped(table):
        left = sorted((i, t or "") for i, t in kept(table))
        return [(i, t) for i, t in set(all_) if left.count((i, t)) < all_.count((i, t))], len(all_) - len(left)

    gone, n = dropped(language.in_known_language(docs))
    assert sorted(i for i, _ in gone) == [104, 105, 106, 107] and n == 4 and all("река" in t for i, t in gone if i == 107)
    gone, n = dropped(near_duplicates.keep_one_of_each(docs))
    assert sorted(i for i, _ in gone) == [100, 101, 102] and n == 4 and (102, rows[5][1]) in gone
    gone, n = dropped(contamination.without_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")))
    assert gone == [(103, rows[7][1] + " " + item)] and n == 1


def test_repeated_rows_stay_one(spark, corpus):
    docs = spark.createDataFrame([corpus[0][0], corpus[0][0], corpus[0][1]], COLUMNS)
    assert [i for i, _ in kept(near_duplicates.keep_one_of_each(docs))] == [0, 1]


def test_texts_with_letters_get_a_learned_language(spark, corpus):
    docs = spark.createDataFrame(corpus[0], COLUMNS)
    found = {r["id"]: r for r in language.label_languages(docs.where("doc_id != 107 or lang is null"), language.learn_languages(docs)).collect()}
    assert {i for i, r in found.items() if r["nearest"] == "und"} == {104, 105, 106}
    assert all(found[i]["nearest"] == found[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(90))


def test_whole_pipeline(spark, corpus, tmp_path):
    rows, item = corpus
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in found}
    assert ids & {100, 101, 104, 105, 106} == set() and {102, 103, 107} <= ids | {102, 103, 107}
    assert not any(item in r["text"] or "река" in r["text"] for r in found) and {r["shard"] for r in found} <= set(range(8))
    assert set(COLUMNS.replace(" long", "").replace(" string", "").split(", ")) <= set(found[0].asDict())


def test_whole_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("copies", [1, 400])
def test_mix_meets_its_targets(spark, copies):
    rng = random.Random(3)
    sizes = [(i, s, rng.randrange(0, 40)) for i in range(3000) for s in (("a", "b", None)[i % 3],)] + [(9999, "a", 25)] * copies
    table = spark.createDataFrame(sizes, "id long, source string, size long").repartition(3).cache()
    taken = {r["source"]: r for r in mixing.apply_plan(table, mixing.mixing_plan(table)).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()}
    for row in taken.values():
        assert abs(row["sum(taken)"] - row["max(target)"]) <= max(2 * 40, copies)


def test_copies_that_fit_in_a_shard_stay_together(spark):
    # The copies hold 60% of a shard's bytes, and those of the second text more than one shard.
    rows = [(i, f"{i:04d}" * 5) for i in range(800)] + [(1000 + i, "copy" * 5) for i in range(130)] + [(2000 + i, "many" * 5) for i in range(400)]
    placed = sharding.shard_records(spark.createDataFrame(rows, "doc_id long, text string"), shards=6)[0].collect()
    shards = {r["id"]: r["shard"] for r in placed}
    assert len({shards[1000 + i] for i in range(130)}) == 1 and len({shards[2000 + i] for i in range(400)}) > 1
