"""Ranked lexical search: the texts that match each query best, exact although few are read again.

A text's score sums, over the query's terms, the term's weight (rare terms count
more) times its impact, which grows with its occurrences and falls with the text's
length.  The index keeps one small sketch for each text: its terms are hashed to
coordinates by a few hash functions, and each coordinate holds the highest occurrence
count that fell on it.  For a given text the impact rises with that count, so the lowest
of a term's coordinates bounds its impact from above, and a batch of queries gets bounds
for all texts from a few table lookups.

Texts are then scored exactly in the order of their bounds.  The first ones set each
query's threshold, the k-th best score so far; after them only texts whose bound
reaches a threshold are read.  All others score less, so the result is that of
scoring every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaver.llm.stored import store
from quaver.llm.words import ALPHANUMERIC, Words, hash_words, mix, owners, slices

#: Hash functions, and each one's coordinates per distinct term of the text (rounded up to a power of two).
HASHES, WIDTH = 3, 4
#: Occurrences in a sketch; the highest number stands for itself and all above.
MOST = 255
#: Bytes of query texts that are searched for in one pass.
PART_BYTES = 1 << 16
#: Numbers that a task's table of texts and terms holds at once.
TABLE = 1 << 20


class Corpus(NamedTuple):
    """Number of texts that have terms, and of all their terms."""

    texts: int
    terms: int


class Queries(NamedTuple):
    """Query numbers, the hashes of their distinct terms in order, and the weight of each term in each query."""

    numbers: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


# -------------------------------------------------------------------- index
def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"]):
            words = hash_words(batch["text"].slice(start, end - start), ALPHANUMERIC)
            columns = [batch["id"].slice(start, end - start), pa.array(words.counts.astype(np.int64)), pa.array(_sketches(words), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "sketch"])


def _places(terms: np.ndarray, width: np.ndarray | int) -> Iterator[np.ndarray]:
    """The coordinate of each term by each hash function; every function has ``width`` coordinates of its own."""
    scrambled = terms
    for i in range(HASHES):
        scrambled = mix(scrambled + np.uint64(1))
        yield (scrambled & (np.asarray(width, np.uint64) - np.uint64(1))).astype(np.int64) + i * width


def _sketches(words: Words) -> list[bytes]:
    """Highest number of occurrences on each coordinate, for every text."""
    order = np.lexsort((words.hashes, owners(words)))
    term, owner = words.hashes[order], owners(words)[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    count = np.minimum(np.diff(np.append(at, len(term))), MOST).astype(np.uint8)
    term, owner = term[at], owner[at]
    distinct = np.bincount(owner, minlength=len(words.counts))
    width = np.where(distinct > 0, 1 << np.ceil(np.log2(np.maximum(distinct * WIDTH, 2))).astype(np.int64), 0)
    ends = np.cumsum(HASHES * width)
    table = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    # Where terms share a coordinate the last one written, the most frequent one, stays.
    rising = np.argsort(count, kind="stable")
    term, owner, count = term[rising], owner[rising], count[rising]
    for place in _places(term, width[owner]):
        table[(ends - HASHES * width)[owner] + place] = count
    return [table[a:b].tobytes() for a, b in zip(ends - HASHES * width, ends, strict=True)]


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n`` (number of terms) and ``sketch`` of every row, stored in the shared folder."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return store(docs.sparkSession, texts.mapInArrow(_sketch, f"id {kind}, n long, sketch binary"), "sketches")


# ------------------------------------------------------------------ queries
def _count_texts(batches: Iterator[pa.RecordBatch], terms: Broadcast) -> Iterator[pa.RecordBatch]:
    """How many texts hold each of the terms."""
    total = np.zeros(len(terms.value), np.int64)
    for batch in batches:
        for start, end in slices(batch["text"]):
            for _, _, counts in _occurrences(batch["text"].slice(start, end - start), terms.value):
                total += (counts > 0).sum(0)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["place", "texts"])


def _occurrences(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, numbers of terms, and occurrences of each of the given terms, for a few texts at a time."""
    words = hash_words(texts, ALPHANUMERIC)
    rows = max(1, TABLE // len(terms))
    for row in range(0, len(texts), rows):
        last = min(row + rows, len(texts))
        own = words.hashes[words.first[row] : words.first[last]]
        place = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
        found = terms[place] == own
        cell = np.repeat(np.arange(last - row), words.counts[row:last])[found] * len(terms) + place[found]
        yield row, words.counts[row:last], np.bincount(cell, minlength=(last - row) * len(terms)).reshape(last - row, -1)


def _queries(texts: DataFrame, queries: DataFrame, corpus: Corpus) -> Iterator[Queries]:
    """The queries, as many at a time as fit PART_BYTES, with the weights that the texts give their terms."""
    spark = texts.sparkSession
    parts = 1 + (queries.agg(F.sum(F.octet_length("query"))).first()[0] or 0) // PART_BYTES
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("query", "number"), F.lit(parts)) == part).toArrow()
        words = hash_words(rows["query"].combine_chunks().cast(pa.large_string()), ALPHANUMERIC)
        terms, place = np.unique(words.hashes, return_inverse=True)
        if not len(terms):
            continue
        found = texts.select("text").mapInArrow(partial(_count_texts, terms=spark.sparkContext.broadcast(terms)), "place long, texts long")
        found = found.groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
        held, n = found["place"].to_numpy(), found["texts"].to_numpy()
        weight = np.zeros(len(terms))
        weight[held] = np.floor(1000 * np.log((2 * corpus.texts + 2) / (2 * n + 1)))
        weights = np.zeros((len(terms), len(rows)))
        weights[place, owners(words)] = weight[place]
        some = weight > 0
        if some.any():
            yield Queries(rows["number"].to_numpy(), terms[some], weights[some])


# ------------------------------------------------------------------- search
def _scores(counts: np.ndarray, n: np.ndarray, queries: Queries, corpus: Corpus) -> np.ndarray:
    """Score of each text for each query; whole numbers small enough for doubles to hold and add exactly."""
    length = 10 + 90 * n * corpus.texts // corpus.terms
    impact = 10**9 * counts // (1000 * counts + 8 * length[:, None])
    return impact.astype(float) @ queries.weights


def _best(found: Iterator[tuple[pa.Array, np.ndarray]], queries: Queries, k: int, least: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Of ids and their scores the positive ones that can be among the k highest of a query.

    ``least`` holds, and is raised to, the k-th highest score of each query that the task has met.
    """
    ids, asked, reached = [], [], []
    for some, scores in found:
        if len(scores) >= k:
            np.maximum(least, np.partition(scores, len(scores) - k, axis=0)[len(scores) - k], out=least)
        text, query = np.nonzero((scores > 0) & (scores >= least))
        ids.append(some.take(pa.array(text)))
        asked.append(query)
        reached.append(scores[text, query])
    query, score = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (asked, reached))
    order = np.lexsort((-score, query))
    first, last = np.searchsorted(query[order], [np.arange(len(least)), np.arange(1, len(least) + 1)])
    full = np.flatnonzero(last - first >= k)
    least[full] = np.maximum(least[full], score[order[first[full] + k - 1]])
    kept = np.flatnonzero(score >= least[query])
    if len(kept):
        texts = pa.chunked_array(ids).take(pa.array(kept)).combine_chunks()
        yield pa.RecordBatch.from_arrays([pa.array(queries.numbers[query[kept]]), texts, pa.array(score[kept].astype(np.int64))], names=["number", "id", "score"])


def _bounds(batch: pa.RecordBatch, queries: Queries, corpus: Corpus) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the batch and the bounds of their scores, for a few texts with sketches of one width at a time."""
    size, n = pc.binary_length(batch["sketch"]).to_numpy(), batch["n"].to_numpy()
    data = batch["sketch"].buffers()
    at = np.frombuffer(data[1], np.int32)[batch["sketch"].offset :]
    table = np.frombuffer(data[2], np.uint8) if data[2] is not None else np.empty(0, np.uint8)
    for width in np.unique(size[size > 0]).tolist():
        places = list(_places(queries.terms, width // HASHES))
        same, step = np.flatnonzero(size == width), max(1, TABLE // max(width, len(queries.terms)))
        for i in range(0, len(same), step):
            rows = same[i : i + step]
            sketch = table[at[rows][:, None] + np.arange(width)]
            counts = reduce(np.minimum, (sketch[:, p] for p in places)).astype(np.int64)
            # The highest impact is that of endless occurrences.
            counts[counts == MOST] = 1 << 32
            yield rows, _scores(counts, n[rows], queries, corpus)


def _highest_bounds(batches: Iterator[pa.RecordBatch], queries: Broadcast, corpus: Corpus, k: int) -> Iterator[pa.RecordBatch]:
    """The texts with the k highest bounds of each query."""
    least = np.zeros(len(queries.value.numbers))
    for batch in batches:
        found = ((batch["id"].take(pa.array(rows)), bounds) for rows, bounds in _bounds(batch, queries.value, corpus))
        yield from _best(found, queries.value, k, least)


def _reaching(batches: Iterator[pa.RecordBatch], queries: Broadcast, corpus: Corpus, thresholds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts whose bound reaches the threshold of any query."""
    for batch in batches:
        for rows, bounds in _bounds(batch, queries.value, corpus):
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows[(bounds >= thresholds).any(1)]))], names=["id"])


def _score_texts(batches: Iterator[pa.RecordBatch], queries: Broadcast, corpus: Corpus, k: int) -> Iterator[pa.RecordBatch]:
    """The k best texts of each query by their exact scores."""
    least = np.zeros(len(queries.value.numbers))
    for batch in batches:
        for start, end in slices(batch["text"]):
            ids = batch["id"].slice(start, end - start)
            counted = _occurrences(batch["text"].slice(start, end - start), queries.value.terms)
            found = ((ids.slice(row, len(n)), _scores(counts, n, queries.value, corpus)) for row, n, counts in counted)
            yield from _best(found, queries.value, k, least)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_column: str = "text",
    index: DataFrame | None = None,
) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the k best rows of ``docs`` for each row of ``queries``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z read as a-z.  Only
    scores above 0 count; equal scores rank by ascending id.  ``index`` is what
    :func:`build_index` returned for the same ``docs``.  Null and empty texts match
    nothing.  Repeated rows, of either table, count each.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    asked = queries.select(F.monotonically_increasing_id().alias("number"), F.col(query_id_column).alias("query_id"), F.col(query_column).cast("string").alias("query"))
    asked = store(spark, asked, "queries")
    index = build_index(docs, id_column, text_column) if index is None else index
    corpus = Corpus(*index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first())
    schema = f"number long, id {texts.schema['id'].dataType.simpleString()}, score long"
    results = spark.createDataFrame([], schema).withColumn("rank", F.lit(0))
    for part in _queries(texts, asked, corpus):
        shared = spark.sparkContext.broadcast(part)
        score = partial(_score_texts, queries=shared, corpus=corpus, k=k)

        def exact(ids: DataFrame) -> DataFrame:
            """Exact scores of the rows with these ids."""
            ids = store(spark, ids.select(F.col("id").alias("chosen")).distinct(), "chosen")
            return _ranked(texts.join(ids, F.col("id").eqNullSafe(F.col("chosen")), "left_semi").mapInArrow(score, schema), k)

        first = _ranked(index.mapInArrow(partial(_highest_bounds, queries=shared, corpus=corpus, k=k), schema), k)
        reached = exact(first).where(F.col("rank") == k).select("number", "score").toArrow()
        # A query with fewer results so far takes every text that may hold one of its terms.
        thresholds = np.ones(len(part.numbers))
        thresholds[np.argsort(part.numbers)[np.searchsorted(np.sort(part.numbers), reached["number"].to_numpy())]] = reached["score"].to_numpy()
        rest = index.mapInArrow(partial(_reaching, queries=shared, corpus=corpus, thresholds=thresholds), schema.split(", ")[1])
        results = results.unionByName(store(spark, exact(rest), "ranked"))
    return results.join(asked, "number").select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    found = search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
