"""Near-duplicate documents by word shingles: SuperMinHash banding, exact confirmation, union-find grouping.

1. Each text becomes its set of word shingles, a 64-bit key of that set and one
   key per band of its SuperMinHash signature.  Texts with equal sets form one
   class and are never compared again, however many copies there are.
2. Classes that share a band key are candidates.  Every class is tied to the
   smallest class of its band only, so a large band costs as many rows as it
   has members; connected candidates form a neighbourhood.
3. Neighbourhoods are dealt into blocks of about 64 classes.  First each block
   meets one block of hubs.  Only classes that this leaves outside their
   neighbourhood's largest component meet all other blocks, so the members of a
   large group of copies are not compared with each other.  All comparisons use
   the full shingle sets.
4. Confirmed links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.components import UnionFind, components
from quaver.llm.rows import KEY, split_by_keys, with_keys, without_rows
from quaver.llm.stored import store
from quaver.llm.superminhash import band_keys, signatures
from quaver.llm.words import FEW_BYTES, hash_words, mix, shingle_sets, slices

BANDS, BAND_ROWS = 32, 5
BLOCK = 64


def _set_keys(sets) -> np.ndarray:
    """One 64-bit key for each set, whatever the order of its elements; 0 for empty sets."""
    total = np.zeros(len(sets.hashes) + 1, np.uint64)
    np.cumsum(mix(sets.hashes * np.uint64(3) + np.uint64(1)), out=total[1:])
    return np.where(sets.counts > 0, mix(total[sets.first[1:]] - total[sets.first[:-1]]), np.uint64(0))


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"], FEW_BYTES):
            part = batch.slice(start, end - start)
            sets = shingle_sets(hash_words(part["text"]), words)
            bands = band_keys(signatures(sets, BANDS * BAND_ROWS), BAND_ROWS).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(sets.counts), pa.array(_set_keys(sets).view(np.int64)), bands],
                names=["id", "n_shingles", "class", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"], FEW_BYTES):
            part = batch.slice(start, end - start)
            sets = shingle_sets(hash_words(part["text"]), words)
            # An id may stand on rows with other texts: only the text of the class counts.
            own = np.flatnonzero(_set_keys(sets).view(np.int64) == part["class"].to_numpy())
            body = [sets.hashes[sets.first[i] : sets.first[i + 1]].tobytes() for i in own]
            columns = [part["class"].take(own), part["hood"].take(own), pa.array(body, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["class", "hood", "shingles"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the intersection sizes of all given sets (each without repeats)."""
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    column = np.cumsum(np.concatenate([[False], items[1:] != items[:-1]])) if len(items) else items.astype(np.int64)
    common = np.bincount(column)[column] > 1 if len(items) else np.empty(0, bool)
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    total, width = np.zeros((len(sets), len(sets)), np.float64), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        total += has @ has.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total.astype(np.int64)


def _tile_links(names: list[int], bodies: list[bytes], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among the classes that meet in one tile."""
    names, bodies = zip(*dict(zip(names, bodies, strict=True)).items(), strict=True)
    if len(names) < 2:
        return []
    shared = shared_counts([np.frombuffer(b, np.uint64) for b in bodies])
    size = np.diag(shared)
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    forest, out = UnionFind(), []
    for i, j in zip(*np.nonzero(np.triu(linked, 1)), strict=True):
        if forest.root(int(i)) != forest.root(int(j)):
            forest.join(int(i), int(j))
            out.append((names[i], names[j]))
    return out


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside each tile; the rows of a tile follow one another."""

    def found(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    tile, names, bodies = None, [], []
    for batch in batches:
        pairs = []
        # A few rows at a time become Python values; the sets of a whole batch would be in memory twice.
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            for key, name, body in zip(*(part[c].to_pylist() for c in ("tile", "class", "shingles")), strict=True):
                if key != tile:
                    if names:
                        pairs += _tile_links(names, bodies, percent)
                    tile, names, bodies = key, [], []
                names.append(name)
                bodies.append(body)
        yield found(pairs)
    if names:
        yield found(_tile_links(names, bodies, percent))


def _meet(tiles: DataFrame, percent: int) -> DataFrame:
    """Links among the classes of each tile (columns tile, class, shingles)."""
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(partial(_links, percent=percent), "a long, b long")


def _blocks(size) -> F.Column:
    """Number of blocks for a group of the given size."""
    return F.ceil(size / F.lit(BLOCK)).cast("int")


def _confirmed_links(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect each neighbourhood exactly as all its links would."""
    sizes = store(spark, sets.groupBy("hood").agg(F.count("*").alias("size")), "neighbourhoods")
    dealt = sets.join(sizes, "hood").withColumn("block", F.pmod(F.hash("class"), _blocks(F.col("size"))))
    hubs = F.when(F.col("block") == 0, F.sequence(F.lit(0), _blocks(F.col("size")) - 1)).otherwise(F.array("block"))
    first = dealt.withColumn("with", F.explode(hubs)).select(F.xxhash64("hood", "with").alias("tile"), "class", "shingles")
    links = store(spark, _meet(first, percent), "links")

    # Neighbourhoods of several blocks: whoever is outside the largest component meets everybody.
    wide = sets.join(sizes.where(F.col("size") > BLOCK), "hood").select("hood", "class", "shingles")
    roots = components(spark, links)
    member = wide.select("hood", "class").join(roots, F.col("class") == F.col("node"), "left").select("hood", "class", F.coalesce("root", "class").alias("part"))
    member = store(spark, member, "parts")
    parts = member.groupBy("hood", "part").agg(F.count("*").alias("n"))
    largest = parts.groupBy("hood").agg(F.max(F.struct("n", "part")).alias("top"), F.sum("n").alias("all"))
    largest = largest.select("hood", F.col("top.part").alias("top"), F.col("top.n").alias("inside"), (F.col("all") - F.col("top.n")).alias("outside"))
    largest = store(spark, largest.where("outside > 0"), "largest")
    outside, inside = _blocks(F.col("outside")), _blocks(F.col("inside"))
    dealt = member.join(largest, "hood").withColumn("out", F.col("part") != F.col("top"))
    block = F.when(F.col("out"), F.pmod(F.hash("class", F.lit(1)), outside)).otherwise(outside + F.pmod(F.hash("class", F.lit(1)), inside))
    dealt = dealt.withColumn("block", block)
    others = F.when(F.col("out"), F.sequence(F.lit(0), outside + inside - 1)).otherwise(F.sequence(F.lit(0), outside - 1))
    dealt = dealt.withColumn("with", F.explode(others))
    tiles = dealt.select("class", F.xxhash64("hood", F.least("block", "with"), F.greatest("block", "with")).alias("tile"))
    second = tiles.join(wide.select("class", "shingles"), "class").select("tile", "class", "shingles")
    return links.union(_meet(second, percent))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard index of ``percent`` / 100 or more.

    A-Z count as a-z; words are what stands between blanks.  A text of fewer
    words is one shingle.  Returns ``id``, ``n_shingles`` (distinct shingles) and
    ``component_id`` (smallest id of the component, the document's own if it is
    linked with nothing) for every row.  Null and blank texts have no shingles
    and are linked with nothing.  Rows that repeat an id keep their own row;
    a row without an id is returned with a null component unless a copy has one.
    Other columns of ``docs`` are not read.

    A pair at the threshold is found with a probability of 1 - (1 - s^5)^32
    (0.999997 at 0.8; equal sets always).
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketch = texts.mapInArrow(partial(_sketch, words=words), f"id {kind}, n_shingles long, class long, bands array<long>")
    sketch = store(spark, sketch, "sketches")

    filled = sketch.where("n_shingles > 0")
    banded = filled.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    shared = store(spark, shared.select("band", "low"), "bands")
    candidates = banded.join(shared, "band").where("class != low").select(F.col("class").alias("a"), F.col("low").alias("b")).distinct()
    hoods = components(spark, candidates)
    hoods = hoods.select(F.col("node").alias("class"), F.col("root").alias("hood")).union(hoods.select("root", "root").distinct())
    hoods = store(spark, hoods, "hoods")

    # One text for each candidate class; copies of it are not read again.
    chosen = filled.select("id", "class").join(hoods, "class").groupBy("class", "hood").agg(F.min("id").alias("id"))
    chosen = store(spark, chosen.select("id", "class", "hood"), "chosen")
    # All other texts stay where they are, however many are chosen.
    possible, _ = split_by_keys(texts, "id", chosen)
    found = possible.join(chosen, "id").select("class", "hood", "text").mapInArrow(partial(_full_sets, words=words), "class long, hood long, shingles binary")
    sets = store(spark, found, "shingles")
    roots = components(spark, _confirmed_links(spark, sets, percent))

    classes = filled.groupBy("class").agg(F.min("id").alias("least"))
    rooted = classes.join(roots, F.col("class") == F.col("node"), "left").select("class", "least", F.coalesce("root", "class").alias("root"))
    rooted = store(spark, rooted, "classes")
    names = store(spark, rooted.groupBy("root").agg(F.min("least").alias("component_id")), "names")
    named = store(spark, rooted.join(names, "root").select("class", "component_id"), "named")
    return sketch.join(named, "class", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of 3-word shingles, its component at a similarity of 0.85, and whether it stays."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near copies, the one with the smallest id, with all its columns.

    Rows equal in id and text are copies too.  An id on several texts loses only those
    that are copies.  Texts without words all stay.
    """
    keyed = with_keys(docs, id_column, text_column)
    found = store(docs.sparkSession, near_duplicates(keyed, KEY, text_column), "copies")
    repeated = found.where((F.col("id") == F.col("component_id")) & (F.col("n_shingles") > 0)).groupBy("id").count().where("count > 1")
    return without_rows(keyed, found.where(F.col("id") != F.col("component_id")), repeated)
