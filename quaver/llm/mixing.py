"""Mix sources to target weights: hash-random order, distributed prefix sums, an exact cut for each source.

Every document gets a random but repeatable key, a hash of its id.  A source's
budget is cut at the exact word in the order of these keys.  The keys are split
into 4,096 ranges: sums per range and source show the range in which the budget
ends, and only that range's documents are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaver.llm.stored import store

RANGE_BITS = 12
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> dict[str | None, float]:
    """Words to take from each source.

    The sources, in code-point order with null last, take the weights in turn and
    share the total size by them.  No source gives more than ``most`` times its
    size; what that leaves over is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in full or open_:
            out[s] = most * float(sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "id", "size")


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Where each source is cut: one row per source, and the documents of the ranges where the cuts fall.

    ``sizes`` has ``id``, ``source`` and ``size``.  The driver holds one number
    per source, the length of the mixing recipe.
    """
    spark = sizes.sparkSession
    span = F.shiftrightunsigned(_key(seed), 64 - RANGE_BITS)
    ranges = store(spark, sizes.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words")), "ranges")
    total = {r["source"]: r["words"] for r in ranges.groupBy("source").agg(F.sum("words").alias("words")).toLocalIterator()}
    rows = []
    for source, target in targets(total, weights, most).items():
        words = total[source]
        epochs, rest = divmod(round(target), words) if words else (0, 0)
        rows.append((source, words, target, epochs, rest))
    cuts = spark.createDataFrame(rows, "source string, source_size long, target double, epochs long, rest long")

    order = Window.partitionBy("source").orderBy("span")
    before = ranges.withColumn("before", F.sum("words").over(order) - F.col("words")).withColumnRenamed("source", "from")
    at = before.join(cuts, F.col("from").eqNullSafe(F.col("source"))).where("before <= rest and rest < before + words")
    cuts = cuts.join(at.select("from", F.col("span").alias("cut"), "before"), F.col("source").eqNullSafe(F.col("from")), "left").drop("from")
    cuts = store(spark, cuts.withColumnRenamed("source", "from"), "cuts")

    # Copies of the document in which the budget ends share what is left of it.
    edge = sizes.withColumn("span", span).join(cuts, F.col("source").eqNullSafe(F.col("from"))).where("span = cut")
    order = Window.partitionBy("source").orderBy(_key(seed), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("size").over(order), F.lit(0)) + F.col("before")
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - inner))
    edge = edge.select("source", "id", "size", part.alias("part")).groupBy("source", "id", "size").agg(F.floor(F.avg("part")).alias("part"))
    edge = edge.select(F.col("source").alias("edge_source"), F.col("id").alias("edge_id"), F.col("size").alias("edge_size"), "part")
    return cuts, store(spark, edge, "edges")


def apply_plan(rows: DataFrame, plan: tuple[DataFrame, DataFrame], seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows that have ``id``, ``source`` and ``size``.

    ``taken`` counts the words that the mix takes of the row, repeats included.
    """
    cuts, edge = plan
    span = F.shiftrightunsigned(_key(seed), 64 - RANGE_BITS)
    found = rows.join(cuts, F.col("source").eqNullSafe(F.col("from")))
    same = F.col("id").eqNullSafe(F.col("edge_id")) & (F.col("size") == F.col("edge_size")) & F.col("source").eqNullSafe(F.col("edge_source"))
    found = found.join(edge, same, "left")
    last = F.when(span < F.col("cut"), F.col("size")).when(span == F.col("cut"), F.coalesce("part", F.lit(0))).otherwise(F.lit(0))
    found = found.withColumn("taken", F.col("epochs") * F.col("size") + last)
    return found.drop("from", "epochs", "rest", "cut", "before", "edge_id", "edge_source", "edge_size", "part")


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its size in words and how many of them a mix of all sources takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = store(spark, docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")), "sizes")
    return apply_plan(sizes, mixing_plan(sizes)).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def mix_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS, most: int = 3, seed: int = 0,
) -> DataFrame:
    """The mix itself: each document as often as its source's target asks, with the columns of ``docs``.

    Documents stay whole: the one in which a budget ends is taken if most of its
    words are.  Documents without words are left out.  Null is a source of its own.
    """
    packed = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        word_count(F.col(text_column)).alias("size"), F.struct(*(docs[c] for c in docs.columns)).alias("row"),
    )
    sizes = store(docs.sparkSession, packed.select("id", "source", "size"), "sizes")
    mixed = apply_plan(packed, mixing_plan(sizes, weights, most, seed), seed)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixed.where("taken > 0").withColumn("row", F.explode(F.array_repeat("row", times))).select("row.*")
