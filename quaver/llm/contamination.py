"""Find benchmark passages in documents with a Wu-Manber search over words.

The search strings are windows of ten consecutive words of the benchmark items.
A table of two-word blocks says how far a window's end must lie behind a given
block, so most positions of a document are skipped unread.  Where a block ends
some window, a hash of the window's last and first words picks the strings to
try, and a comparison word by word confirms each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.rows import KEY, with_keys, without_rows
from quaver.llm.words import ALPHANUMERIC, Words, hash_words, mix, slices

WINDOW = 10
#: Benchmark text held in memory at once; a larger benchmark is searched for in several parts.
PART_BYTES = 1 << 24
_LANE = 256
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _block(words: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Hash of the block of up to two words that ends at each given position."""
    return mix(words[end]) if length == 1 else mix(words[end] + words[end - 1] * _FACTOR)


class _Strings:
    """All search strings of one length."""

    def __init__(self, words: np.ndarray, start: np.ndarray, item: np.ndarray, length: int) -> None:
        self.words, self.length = words, length
        blocks = min(2, length)
        bits = max(8, int(2 * len(start) * length).bit_length())
        self.down = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, length - blocks + 1, np.uint8)
        for end in range(blocks - 1, length):
            np.minimum.at(self.shift, (_block(words, start + end, length) >> self.down).astype(np.int64), length - 1 - end)
        key = self.bucket(words, start + length - 1)
        order = np.argsort(key, kind="stable")
        self.key, self.start, self.item = key[order], start[order], item[order]

    def bucket(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _block(words, end, self.length) ^ mix(words[end - self.length + 1] + np.uint64(1))

    def ends(self, words: np.ndarray) -> np.ndarray:
        """Positions where a window may end, reading in lanes that skip by the shift table."""
        lanes = np.arange(self.length - 1, len(words), _LANE)
        stop = np.minimum(lanes + _LANE, len(words))
        found = []
        while len(lanes):
            skip = self.shift[(_block(words, lanes, self.length) >> self.down).astype(np.int64)]
            found.append(lanes[skip == 0])
            lanes = lanes + np.maximum(skip, 1)
            on = lanes < stop
            lanes, stop = lanes[on], stop[on]
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First position and item of every occurrence in a row of words."""
        end = self.ends(words)
        key = self.bucket(words, end)
        low, high = np.searchsorted(self.key, key, "left"), np.searchsorted(self.key, key, "right")
        n = high - low
        at = np.repeat(end - self.length + 1, n)
        string = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        for i in range(self.length):
            same = self.words[self.start[string] + i] == words[at + i]
            at, string = at[same], string[same]
        return at, self.item[string]


class Matcher:
    """Search strings of some benchmark items, by length."""

    def __init__(self, ids: list[str | None], texts: pa.Array) -> None:
        self.ids = ids
        found = hash_words(texts, ALPHANUMERIC)
        lengths = np.minimum(found.counts, WINDOW)
        self.groups = []
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            n = found.counts[rows] - length + 1
            item = np.repeat(rows, n)
            start = np.repeat(found.first[:-1][rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
            self.groups.append(_Strings(found.hashes, start, item, int(length)))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words lie in an occurrence, and the (text, item) pairs found."""
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        texts, items = [], []
        for strings in self.groups:
            at, item = strings.occurrences(words.hashes)
            text = np.searchsorted(words.first, at, "right") - 1
            inside = at + strings.length <= words.first[text + 1]
            at, item, text = at[inside], item[inside], text[inside]
            np.add.at(depth, at, 1)
            np.add.at(depth, at + strings.length, -1)
            texts.append(text)
            items.append(item)
        pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)]), axis=1) if texts else np.empty((2, 0), np.int64)
        return np.cumsum(depth[:-1]) > 0, pairs[0], pairs[1]


_FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


def _search(batches: Iterator[pa.RecordBatch], matcher: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            words = hash_words(part["text"], ALPHANUMERIC)
            hit, text, item = matcher.value.search(words)
            # A span ends where the next word is not hit or belongs to the next text.
            begins, edge = np.zeros(len(hit) + 1, bool), np.zeros(len(hit) + 1, bool)
            edge[words.first] = True
            begins[:-1] = hit & (edge[:-1] | np.concatenate([[True], ~hit[:-1]]))
            ends = hit & (edge[1:] | np.concatenate([~hit[1:], [True]]))
            first, last = np.flatnonzero(begins), np.flatnonzero(ends)
            base = words.first[np.searchsorted(words.first, first, "right") - 1]
            spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], names=["first", "last"])
            names = pa.array([matcher.value.ids[i] for i in item], pa.string())
            rows = np.arange(len(part) + 1)
            columns = {
                "n_words": pa.array(words.counts),
                "spans": pa.ListArray.from_arrays(np.searchsorted(first, words.first).astype(np.int32), spans),
                "items": pa.ListArray.from_arrays(np.searchsorted(text, rows).astype(np.int32), names),
            }
            kept = [name for name in part.schema.names if name not in columns and name != "text"]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *columns.values()], names=[*kept, *columns])


def _matchers(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Matchers for parts of the benchmark of about PART_BYTES each."""
    spark = benchmark.sparkSession
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // PART_BYTES
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        yield spark.sparkContext.broadcast(Matcher(rows["item_id"].to_pylist(), rows["text"].combine_chunks().cast(pa.large_string())))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """Benchmark passages in every row of ``docs``: ``id``, ``n_words``, ``spans``, ``items``.

    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z.
    ``spans`` are the stretches of words covered by occurrences (numbers of the
    first and last word), ``items`` the ids of the items found, as sorted text
    without repeats.  An item of fewer than ten words is searched for as a whole.
    Null texts have no words; an item without an id marks words but is not
    listed.  Other columns are not read.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item_id"), F.col(text_column).cast("string").alias("text"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    matchers = list(_matchers(items.where("text is not null")))
    if len(matchers) == 1:
        found = texts.mapInArrow(partial(_search, matcher=matchers[0]), f"id {kind}, {_FOUND}")
        return found.select("id", "n_words", "spans", F.array_sort(F.array_compact(F.array_distinct("items"))).alias("items"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    runs = [keyed.mapInArrow(partial(_search, matcher=m), f"id {kind}, key long, {_FOUND}") for m in matchers]
    hits = runs[0]
    for run in runs[1:]:
        hits = hits.union(run)
    hits = hits.where("size(spans) > 0").groupBy(F.col("id").alias("hit_id"), F.col("key").alias("hit_key")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set("items"))))).alias("items"),
    )
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<first:bigint,last:bigint>>), (done, s) ->
        if(size(done) > 0 and s.first <= element_at(done, -1).last,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, s.last)))),
           concat(done, array(s))))""")
    hits = hits.withColumn("spans", merged)
    base = runs[0].select("id", "key", "n_words")
    joined = base.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("key") == F.col("hit_key")), "left")
    none = F.array().cast("array<string>")
    return joined.select("id", "n_words", F.coalesce("spans", F.array().cast("array<struct<first:bigint,last:bigint>>")).alias("spans"), F.coalesce("items", none).alias("items"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many of its words lie in benchmark passages, and of which items."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "items", "spans",
    )


def without_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of ten words or more of the benchmark, with all their columns."""
    keyed = with_keys(docs, id_column, text_column)
    long = F.exists("spans", lambda s: s["last"] - s["first"] + 1 >= WINDOW)
    return without_rows(keyed, find_passages(keyed, benchmark, KEY, text_column).where(long))
