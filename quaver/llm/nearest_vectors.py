"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Every tree halves the vectors again and again, each level along a random direction of
its own, until they lie in small leaves.  A query visits the leaves of all trees from
one shared priority queue: the next leaf is the one whose side of the cuts lies closest
to the query, in whichever tree.  It stops after a share of all rows that is measured
when the forest is fitted, so that data with clear neighbours cost little and data
without any still reach the wanted recall.  All rows of the visited leaves are compared,
and what may be among the nearest is scored exactly, in double precision.

The trees are fitted on a bounded sample, but every row is placed in them.  Queries are
answered in blocks; a task goes through its rows once for a block and keeps only each
query's nearest so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaver.llm.stored import store

#: Trees of the forest, and how often each one halves the rows.
TREES, DEPTH = 4, 7
#: About this many rows fit the trees and measure how many leaves to visit.
SAMPLE_ROWS = 1 << 14
#: Share of the sample's nearest neighbours that the visited leaves must hold.
RECALL = 0.95
#: Queries answered in one pass over the rows.
BLOCK = 1 << 14
#: Comparisons that a task holds at once.
TABLE = 1 << 22


class Forest(NamedTuple):
    """Directions of each tree's levels, cuts of its nodes level by level, and the longest length of a vector.

    Vectors get one more coordinate that makes all of them equally long; the largest
    inner product then belongs to the smallest distance.  ``share`` is the number of
    visited rows, repeats counted, as a share of all rows.
    """

    directions: np.ndarray
    cuts: np.ndarray
    longest: float
    share: float = 1.0

    def offsets(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Coordinates along every direction: vectors x trees x levels."""
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest**2 - length**2, 0))
        level = vectors * (self.longest / length)[:, None] if queries else vectors
        level = np.column_stack([level, rest]).astype(np.float32)
        return (level @ self.directions.reshape(-1, level.shape[1]).T).reshape(len(vectors), *self.directions.shape[:2])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree; leaves of all trees are numbered together."""
        at, node = self.offsets(vectors), np.zeros((len(vectors), TREES), np.int64)
        for level in range(DEPTH):
            cut = self.cuts[np.arange(TREES), (1 << level) - 1 + node]
            node = 2 * node + (at[:, :, level] > cut)
        return node + (np.arange(TREES) << DEPTH)

    def queue(self, queries: np.ndarray) -> np.ndarray:
        """All leaves in the order in which each query visits them.

        A leaf's distance sums the squares of what separates the query from the leaf's
        side of each cut.
        """
        at, far = self.offsets(queries, queries=True), np.zeros((len(queries), TREES, 1), np.float32)
        for level in range(DEPTH):
            beyond = at[:, :, level, None] - self.cuts[:, (1 << level) - 1 : (2 << level) - 1]
            far = np.stack([far + np.maximum(beyond, 0) ** 2, far + np.minimum(beyond, 0) ** 2], -1).reshape(len(queries), TREES, -1)
        return np.argsort(far.reshape(len(queries), -1), axis=1, kind="stable")


def fit_forest(sample: np.ndarray, longest: float, k: int, seed: int = 7) -> Forest:
    """Trees that halve the sample, and the share of rows to visit for the wanted recall."""
    rng, dimensions = np.random.default_rng(seed), sample.shape[1] + 1
    directions = np.empty((TREES, DEPTH, dimensions), np.float32)
    for tree in range(TREES):
        # Directions at right angles tell different things; where there are too few, they start again.
        found = [np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] for _ in range(-(-DEPTH // dimensions))]
        directions[tree] = np.concatenate(found)[:DEPTH]
    forest = Forest(directions, np.zeros((TREES, (1 << DEPTH) - 1), np.float32), longest)
    at = forest.offsets(sample)
    for tree in range(TREES):
        node = np.zeros(len(sample), np.int64)
        for level in range(DEPTH):
            order = np.lexsort((at[:, tree, level], node))
            first, last = np.searchsorted(node[order], [np.arange(1 << level), np.arange(1, (1 << level) + 1)])
            some = np.flatnonzero(last > first)
            cut = forest.cuts[tree, (1 << level) - 1 :]
            cut[some] = at[order[(first[some] + last[some] - 1) // 2], tree, level]
            node = 2 * node + (at[:, tree, level] > cut[node])
    asked = sample[:: max(1, len(sample) // 256)]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(0, len(sample), max(1, len(sample) // 256))] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    if not nearest.size:
        return forest
    leaves, queue = forest.leaves(sample), forest.queue(asked)
    sizes = np.bincount(leaves.ravel(), minlength=TREES << DEPTH)
    visited = np.empty(queue.shape)
    np.put_along_axis(visited, queue, np.cumsum(sizes[queue], axis=1), axis=1)
    needed = np.take_along_axis(visited[:, None, :], leaves[nearest], axis=2).min(2)
    return forest._replace(share=float(np.quantile(needed, RECALL)) / len(sample))


def _matrix(column: pa.Array, kind: type = np.float32) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _place(batches: Iterator[pa.RecordBatch], forest: Broadcast) -> Iterator[pa.RecordBatch]:
    """Add the leaves of each vector."""
    for batch in batches:
        if len(batch):
            leaves = pa.FixedSizeListArray.from_arrays(pa.array(forest.value.leaves(_matrix(batch["vector"])).astype(np.int32).ravel()), TREES)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], leaves.cast(pa.list_(pa.int32()))], names=["id", "vector", "leaves"])


# ------------------------------------------------------------------- search
class Nearest(NamedTuple):
    """The nearest rows of each query so far: number of the query, id and score, best first."""

    query: np.ndarray
    id: np.ndarray
    score: np.ndarray

    def with_(self, other: Nearest, k: int) -> Nearest:
        """The k best of both for each query, equal scores by ascending id; an id counts once, with its best score."""
        query, ids, score = (np.concatenate(x) for x in zip(self, other, strict=True))
        order = np.lexsort((-score, ids, query))
        query, ids, score = query[order], ids[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
        query, ids, score = query[new], ids[new], score[new]
        order = np.lexsort((ids, -score, query))
        query = query[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return Nearest(query[kept], ids[order][kept], score[order][kept])

    def least(self, queries: int, k: int) -> np.ndarray:
        """The k-th best score of each query; minus infinity where there are fewer."""
        out = np.full(queries, -np.inf)
        last = np.searchsorted(self.query, np.arange(queries)) + k - 1
        full = np.flatnonzero(last < np.searchsorted(self.query, np.arange(queries), "right"))
        out[full] = self.score[last[full]]
        return out


NONE = Nearest(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


class Queries(NamedTuple):
    """A block of queries: numbers, ids, vectors, the k-th best score known of each, and the queries that visit each leaf."""

    numbers: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    known: np.ndarray
    visitors: list[np.ndarray]


def _slack(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """More than single precision can be off by in the inner products of each query."""
    return 1e-5 * np.sqrt((queries**2).sum(1)) * np.sqrt((rows**2).sum(1).max())


def _exact(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, rows: np.ndarray, query: np.ndarray, row: np.ndarray) -> Nearest:
    """Exact scores of the pairs of a query and a row, without rows of the query's own id."""
    other = own[query] != ids[row]
    query, row = query[other], row[other]
    # Row by row, so that equal vectors get equal scores wherever they stand.
    parts = [(queries[query[i : i + 65536]] * rows[row[i : i + 65536]]).sum(1) for i in range(0, len(query), 65536)]
    return Nearest(query, ids[row], np.concatenate(parts or [NONE.score]))


def _prepare(batches: Iterator[pa.RecordBatch], forest: Broadcast, sample: Broadcast, sizes: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Add to each query the leaves that it visits, as bits, and its nearest rows in the sample."""
    ids, rows = sample.value
    budget = forest.value.share * sizes.sum() / TREES
    for batch in batches:
        for start in range(0, len(batch), max(1, TABLE // len(ids))):
            part = batch.slice(start, max(1, TABLE // len(ids)))
            own, vectors = part["id"].to_numpy(), _matrix(part["vector"], np.float64)
            queue = forest.value.queue(vectors)
            before = np.cumsum(sizes[queue], axis=1) - sizes[queue]
            visits = np.zeros(queue.shape, bool)
            np.put_along_axis(visits, queue, before < budget, axis=1)
            scores = vectors.astype(np.float32) @ rows.astype(np.float32).T
            # One more than k, for the query itself.
            most = min(k + 1, len(ids))
            least = np.partition(scores, len(ids) - most, axis=1)[:, len(ids) - most] - _slack(vectors, rows)
            best = NONE.with_(_exact(vectors, own, ids, rows, *np.nonzero(scores >= least[:, None])), k)
            at = pa.array(np.searchsorted(best.query, np.arange(len(part) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in best[1:]]
            bits = pa.array([v.tobytes() for v in np.packbits(visits, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([part["number"], part["id"], part["vector"], bits, *lists], names=["number", "id", "vector", "visits", "ids", "scores"])


def _distinct(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without repeats, and without those that k + 1 equal vectors of smaller ids outdo for every query."""
    _, same = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    order = order[np.append(True, (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0))]
    return np.sort(order[np.arange(len(order)) - np.searchsorted(same[order], same[order]) <= k])


def _search(batches: Iterator[pa.RecordBatch], block: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """This task's nearest rows for each query, as far as they are as near as what is known."""
    queries, best = block.value, NONE
    asked = queries.vectors.astype(np.float32)
    for batch in batches:
        if not len(batch):
            continue
        ids, rows = batch["id"].to_numpy(), np.ascontiguousarray(_matrix(batch["vector"], np.float64))
        kept = _distinct(ids, rows, k)
        ids, rows, leaves = ids[kept], rows[kept], _matrix(batch["leaves"], np.int64)[kept].ravel()
        low, least = rows.astype(np.float32), np.maximum(queries.known, best.least(len(asked), k)) - _slack(queries.vectors, rows)
        order, pairs = np.argsort(leaves, kind="stable"), []
        edges = np.flatnonzero(np.diff(leaves[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            here, visitors = order[a:b] // TREES, queries.visitors[leaves[order[a]]]
            for i in range(0, len(visitors), max(1, TABLE // len(here))):
                some = visitors[i : i + max(1, TABLE // len(here))]
                query, row = np.nonzero(asked[some] @ low[here].T >= least[some, None])
                pairs.append(some[query] * len(ids) + here[row])
        pairs = np.unique(np.concatenate(pairs or [NONE.id]))
        best = best.with_(_exact(queries.vectors, queries.ids, ids, rows, pairs // len(ids), pairs % len(ids)), k)
    near = best.score >= queries.known[best.query]
    yield pa.RecordBatch.from_arrays([pa.array(queries.numbers[best.query[near]]), pa.array(best.id[near]), pa.array(best.score[near])], names=["number", "id", "score"])


def _block(found: pa.Table, k: int) -> Queries:
    """The prepared queries in a form that tasks can search with."""
    scores = found["scores"].combine_chunks()
    known = np.array([s[k - 1] if len(s) >= k else -np.inf for s in scores.to_pylist()])
    visits = np.frombuffer(b"".join(found["visits"].to_pylist()), np.uint8).reshape(len(found), -1)
    visitors = [np.flatnonzero(v) for v in np.unpackbits(visits, axis=1).T]
    return Queries(found["number"].to_numpy(), found["id"].to_numpy(), _matrix(found["vector"].combine_chunks(), np.float64), known, visitors)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have both: whole, finite, not all zero, and of the most frequent length."""
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (size["n"] if size else 0))


def nearest(table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the k rows found nearest to each query.

    ``is_query`` is a condition on the column ``id``.  Nearness is the inner product, the
    largest first and equal ones by ascending id; rows of the query's own id are left
    out.  Vectors that are null, all zero, not finite, hold a null or differ in length
    from most others take no part.  Repeated rows count once; of an id with several
    vectors the nearest one counts.  Other columns are not read.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, id_column, vector_column)
    n, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()
    nothing = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    if not n:
        return nothing
    share = int(min(1.0, SAMPLE_ROWS / n) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < share).orderBy("id").toArrow()
    if not len(sample):
        sample = rows.limit(1).toArrow()
    sample = sample["id"].to_numpy(), _matrix(sample["vector"].combine_chunks(), np.float64)
    forest = spark.sparkContext.broadcast(fit_forest(sample[1].astype(np.float32), longest, k))
    kind = rows.schema["vector"].dataType.simpleString()
    index = store(spark, rows.mapInArrow(partial(_place, forest=forest), f"id long, vector {kind}, leaves array<int>"), "forest")

    sizes = np.zeros(TREES << DEPTH, np.int64)
    for leaf, size in index.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[leaf] = size
    asked = index.where(is_query).select("id", "vector").distinct().withColumn("number", F.monotonically_increasing_id()).select("number", "id", "vector")
    prepare = partial(_prepare, forest=forest, sample=spark.sparkContext.broadcast(sample), sizes=sizes, k=k)
    asked = store(spark, asked.mapInArrow(prepare, f"number long, id long, vector {kind}, visits binary, ids array<long>, scores array<double>"), "asked")
    first = asked.select("number", F.explode(F.arrays_zip("ids", "scores")).alias("f")).select("number", F.col("f.ids").alias("id"), F.col("f.scores").alias("score"))
    found, blocks = first, -(-asked.count() // BLOCK)
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).toArrow()
        if len(queries):
            shared = spark.sparkContext.broadcast(_block(queries, k))
            near = index.select("id", "vector", "leaves").mapInArrow(partial(_search, block=shared, k=k), first.schema)
            found = found.unionByName(store(spark, near, "near"))
    best = found.groupBy("number", "id").agg(F.max("score").alias("score"))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    return best.join(asked.select("number", F.col("id").alias("query_id")), "number").select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    found = nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
