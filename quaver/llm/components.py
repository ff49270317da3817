"""Connected components of a link table, by union-find in tasks and star contraction across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.stored import store


class UnionFind:
    """Disjoint sets over any hashable items; the smallest item is its set's root."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, x):
        top = x
        while (up := self.parent.get(top, top)) != top:
            top = up
        while x != top:
            self.parent[x], x = top, self.parent.get(x, x)
        return top

    def join(self, a, b) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            low, high = (a, b) if a < b else (b, a)
            self.parent[high] = low
            self.parent.setdefault(low, low)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one link from every node to its set's smallest node."""
    for batch in batches:
        sets = UnionFind()
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            sets.join(a, b)
        pairs = [(x, sets.root(x)) for x in list(sets.parent)]
        pairs = np.array([p for p in pairs if p[0] != p[1]], np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of the undirected links (``a``, ``b``: long).

    ``root`` is the smallest node reachable; roots themselves are not listed.
    Links with a null end, loops and repeated links change nothing.  Each round
    moves every link to the smallest neighbour of its ends, so even chains end
    after logarithmically many rounds.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    links, before = store(spark, links.mapInArrow(_contract, "a long, b long"), "links"), None
    while True:
        for keep in ("b > a", "b < a"):
            # Once toward larger neighbours (long chains shrink), once toward smaller ones (forks merge).
            around = links.union(links.select("b", "a")) if keep == "b > a" else links
            low = around.groupBy("a").agg(F.min("b").alias("low"))
            low = store(spark, low.select("a", F.least("a", "low").alias("low")), "lowest")
            moved = around.where(keep).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            if keep == "b < a":
                moved = moved.union(low)
            links = store(spark, moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
