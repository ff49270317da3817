"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

The models predict each byte of a word from the six before it.  Each class has
its own discounted counts; what the discount frees goes to continuation counts
that both classes share, so an expression that a class has rarely or never shown
weighs little either way.  A text's evidence is the difference of the two
log-likelihoods, word by word: its mean over all words, and the highest of any
word, so that a single insult in a long text shows.  A logistic curve, fitted on
labelled texts that the models have not counted, turns both into a score.

A byte that never followed its context in the counts backs off: each class gives it the
share that its discount freed there, and the shared counts cancel out.

The evidence is a table of exact grams that grows with the corpus.  While it has no more
than SENT_ROWS entries, every task gets a copy.  A larger one stays a table: texts are
packed into chunks of a few megabytes, and each chunk asks once for the grams of its
distinct words.  Both ways give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.grams import LETTER, gram_codes, letters, word_positions
from quaver.llm.stored import store
from quaver.llm.words import hash_words, slices

ORDER = 7
DISCOUNT = 0.75
#: Bytes of text in a chunk (a longer text stands alone).
CHUNK_BYTES = 1 << 22
#: Most entries of the evidence (12 bytes each) that are sent to every task.
SENT_ROWS = 1 << 22
#: Marks the entries of contexts, which hold the evidence of bytes never seen behind them.
CONTEXT = 1 << 60
#: At most about this many labelled texts fit the logistic curve; the counts cover all others.
CURVE_ROWS = 50_000


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of each slice with their number in toxic and in ordinary texts."""
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            for toxic in (0, 1):
                texts = part["text"].filter(pa.array(part["toxic"].to_numpy(zero_copy_only=False) == toxic))
                body = letters(texts).body
                gram, n = np.unique(gram_codes(body, ORDER)[word_positions(body)], return_counts=True)
                columns = [pa.array(gram.astype(np.int64)), pa.array(np.full(len(gram), toxic, np.int32)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["gram", "toxic", "n"])


def gram_evidence(spark: SparkSession, labelled: DataFrame) -> DataFrame:
    """``gram`` and ``evidence`` (log-likelihood ratio, toxic over ordinary) of every gram and context of the labelled texts."""
    counts = labelled.select("text", "toxic").mapInArrow(_count_grams, "gram long, toxic int, n long")
    counts = store(spark, counts.groupBy("gram", "toxic").agg(F.sum("n").alias("n")), "grams")
    after, tail = F.shiftright("gram", 8), F.col("gram").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)
    seen = counts.groupBy("gram").agg(*(F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)))
    seen = seen.withColumns({"context": after, "tail": tail, "short": F.shiftright(tail, 8)})
    contexts = counts.groupBy(after.alias("context")).agg(
        *(F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"all{c}") for c in (0, 1)),
        *(F.count(F.when(F.col("toxic") == c, 1)).alias(f"kinds{c}") for c in (0, 1)),
    )
    # What each class leaves to the shared counts: all of it in a context that it has not seen.
    freed = [F.when(F.col(f"all{c}") > 0, DISCOUNT * F.col(f"kinds{c}") / F.col(f"all{c}")).otherwise(1.0).alias(f"freed{c}") for c in (0, 1)]
    contexts = store(spark, contexts.select("context", "all0", "all1", *freed), "contexts")
    tails = seen.groupBy("tail", "short").agg(F.count("*").alias("before"))
    shorts = tails.groupBy("short").agg(F.sum("before").alias("before_all"))
    known = seen.join(contexts, "context").join(tails.select("tail", "before"), "tail").join(shorts, "short")

    def likelihood(c: int) -> F.Column:
        own = F.when(F.col(f"all{c}") > 0, F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0)) / F.col(f"all{c}")).otherwise(0.0)
        return own + F.col(f"freed{c}") * F.col("before") / F.col("before_all")

    grams = known.select("gram", F.log(likelihood(1) / likelihood(0)).cast("float").alias("evidence"))
    unseen = contexts.select(F.col("context").bitwiseOR(F.lit(CONTEXT)).alias("gram"), F.log(F.col("freed1") / F.col("freed0")).cast("float").alias("evidence"))
    return store(spark, grams.unionByName(unseen), "gram-evidence")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk: ids, number of words of each text, all words as places in ``words``, and the distinct words."""
    for batch in batches:
        for first, last in slices(batch["text"], CHUNK_BYTES, len(batch)):
            part = batch.slice(first, last - first)
            bodies, starts, ends, hashes, counts, seen = [], [], [], [], [], 0
            for a, b in slices(part["text"], 1 << 20, len(part)):
                text = part["text"].slice(a, b - a)
                found = letters(text)
                bodies.append(found.body)
                starts.append(found.start + seen)
                ends.append(found.end + seen)
                hashes.append(hash_words(text, LETTER).hashes)
                counts.append(np.diff(found.first).astype(np.int64))
                seen += len(found.body)
            _, one, place, n = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
            # Frequent words come first and bytes of the same weight stand together: the places compress well.
            order = np.argsort(-n, kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            place, one = rank[place].view(np.uint8).reshape(-1, 4).T, one[order]
            start, end = np.concatenate(starts)[one], np.concatenate(ends)[one]
            size = end - start + 1
            words = np.concatenate(bodies)[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
            ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"])
            blobs = [np.concatenate(counts), place, words]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([x.tobytes()], pa.binary()) for x in blobs)], names=["ids", "counts", "places", "words"])


def _asked_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct grams and contexts of each chunk."""
    for batch in batches:
        for chunk, words in zip(batch["asking"].to_pylist(), batch["words"], strict=True):
            gram = np.unique(gram_codes(np.frombuffer(words.as_buffer(), np.uint8), ORDER)).astype(np.int64)
            gram = np.append(gram, np.unique(gram >> 8) | CONTEXT)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), chunk)), pa.array(gram)], names=["asking", "gram"])


def _sorted_evidence(known: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    gram, evidence = known["gram"].to_numpy(), known["evidence"].to_numpy()
    order = np.argsort(gram)
    # A last entry that no gram has, so that every search ends inside.
    return np.append(gram[order], np.iinfo(np.int64).max), np.append(evidence[order], np.float32(0))


def _find(asked: np.ndarray, gram: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Evidence of each gram; that of its context if it is unknown, and 0 if that is unknown too."""
    at = np.searchsorted(gram, asked)
    value, unseen = evidence[at], np.flatnonzero(gram[at] != asked)
    context = asked[unseen] >> 8 | CONTEXT
    at = np.searchsorted(gram, context)
    value[unseen] = np.where(gram[at] == context, evidence[at], 0)
    return value


def _weigh(packed: pa.Table | pa.RecordBatch, gram: np.ndarray, evidence: np.ndarray) -> list[pa.Array]:
    """Ids, mean and highest evidence per word, and number of words, of the texts of one chunk."""
    n, place, words = (np.frombuffer(packed[c][0].as_buffer(), kind) for c, kind in (("counts", np.int64), ("places", np.uint8), ("words", np.uint8)))
    place = np.ascontiguousarray(place.reshape(4, -1).T).view(np.int32).ravel()
    value = _find(gram_codes(words, ORDER).astype(np.int64), gram, evidence).astype(np.float64)
    mean, peak = np.zeros(len(n)), np.zeros(len(n))
    some = np.flatnonzero(n)
    if len(some):
        word = np.add.reduceat(value, np.append(0, np.flatnonzero(words == 0)[:-1] + 1))[place]
        begins = (np.cumsum(n) - n)[some]
        mean[some] = np.add.reduceat(word, begins) / n[some]
        peak[some] = np.maximum.reduceat(word, begins)
    return [pa.array(mean), pa.array(peak), pa.array(n)]


def _weigh_chunk(packed: pa.Table, known: pa.Table) -> pa.Table:
    ids = packed["ids"].combine_chunks().flatten()
    return pa.table([ids, *_weigh(packed, *_sorted_evidence(known))], names=["id", "mean", "peak", "n_words"])


def _weigh_texts(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    for packed in _pack(batches):
        yield pa.RecordBatch.from_arrays([packed["ids"].flatten(), *_weigh(packed, *table.value)], names=["id", "mean", "peak", "n_words"])


def text_evidence(spark: SparkSession, texts: DataFrame, evidence: DataFrame) -> DataFrame:
    """``id``, ``mean``, ``peak`` and ``n_words`` of every text, from the stored ``evidence`` of each ``gram``."""
    kind = texts.schema["id"].dataType.simpleString()
    weighed = f"id {kind}, mean double, peak double, n_words long"
    if evidence.count() <= SENT_ROWS:
        table = spark.sparkContext.broadcast(_sorted_evidence(evidence.toArrow()))
        return texts.mapInArrow(partial(_weigh_texts, table=table), weighed)
    packed = texts.mapInArrow(_pack, f"ids array<{kind}>, counts binary, places binary, words binary")
    packed = store(spark, packed.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    asked = packed.select(F.col("chunk").alias("asking"), "words").mapInArrow(_asked_grams, "asking long, gram long")
    known = asked.join(evidence, "gram").select("asking", "gram", "evidence")
    return packed.groupBy("chunk").cogroup(known.groupBy("asking")).applyInArrow(_weigh_chunk, weighed)


def _terms(mean, peak, n_words, log1p) -> list:
    """What the curve weighs, from numpy arrays or from columns."""
    length = log1p(n_words)
    return [mean, peak, length, mean * length, peak * length]


def _fit_curve(rows: pa.Table) -> list[float] | None:
    """Weights of the logistic curve, the constant first; None if the rows do not hold both classes."""
    y = rows["toxic"].to_numpy().astype(float)
    if len(np.unique(y)) < 2:
        return None
    x = np.stack(_terms(*(rows[c].to_numpy().astype(float) for c in ("mean", "peak", "n_words")), np.log1p), 1)
    centre, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    weights = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        bend = (z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, z.T @ (y - p) - 0.1 * weights)
    slopes = weights[1:] / spread
    return [float(weights[0] - slopes @ centre), *map(float, slopes)]


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: F.Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1), ``mean``, ``peak`` and ``n_words`` for every row of ``docs``.

    ``labels`` holds ids and ``toxic`` (0 or 1; rows with a null in either are not
    used); ``learn`` is a condition on the column ``id`` that says which rows may
    be learned from.  Three quarters of them, by a hash of the id, are counted by the
    language models, and up to CURVE_ROWS of the others fit the curve.  Null and
    empty texts get the score of a text without evidence.  An id that repeats in either
    table learns once for each pair of its rows, and every row is scored.  Without labels of both
    classes every score is 0.  Other columns of either table are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    marks = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int")).where(learn & F.col("id").isNotNull() & F.col("toxic").isin(0, 1)).distinct()
    # A stored table has a known size, so a small one goes to the texts and not the other way round.
    marks = store(spark, marks, "marks")
    counted = F.pmod(F.xxhash64("id"), F.lit(4)) != 0
    labelled = texts.where(learn & counted).join(marks.where(counted), "id").select("text", "toxic")
    found = store(spark, text_evidence(spark, texts, gram_evidence(spark, labelled)), "evidence")

    fresh = marks.where(~counted)
    share = min(1.0, CURVE_ROWS / max(1, fresh.count()))
    fresh = fresh.where(F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(1 << 20)) < int(share * (1 << 20)))
    weights = _fit_curve(found.join(fresh, "id").select("mean", "peak", "n_words", "toxic").toArrow())
    if weights is None:
        return found.select("id", F.lit(0.0).alias("score"), "mean", "peak", "n_words")
    total = F.lit(weights[0])
    for weight, term in zip(weights[1:], _terms(F.col("mean"), F.col("peak"), F.col("n_words"), F.log1p), strict=True):
        total = total + weight * term
    return found.select("id", (1 / (1 + F.exp(-total))).alias("score"), "mean", "peak", "n_words")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("id").cast("string")), F.lit(4)) == 2
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "mean", "peak", "n_words")
