"""SpotSigs fingerprints: chains of content words behind common-word anchors.

Running text is full of common words, navigation and lists are not.  Each common
word (an anchor) with the one or two content words behind it is a spot
signature, and the set of a text's signatures is its fingerprint.  Two texts are
as alike as the Jaccard index of their sets.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaver.llm.stored import store

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was what with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "avec dans de des du elle est et la le les par pour qui sur un une "
    "al con del el en es las los no para por que se su una y"
).split()
#: Most parts that the ordered table is cut into; larger parts spill to disk.
MOST_PARTS = 8192
ROWS_IN_PART = 500
_FIRST = -(1 << 63)


def fingerprint(text: Column) -> Column:
    """Sorted 32-bit hashes of a text's spot signatures.

    The beginning of a text counts as an anchor, so only texts without letters
    have no signature.
    """
    words = F.concat(F.lit("^ "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")), F.lit(" "))
    anchors = "|".join(sorted(set(ANCHORS)))
    chains = F.split(words, f" (?=(?:{anchors}) )")
    chains = F.filter(F.transform(chains, lambda c: F.substring_index(F.rtrim(c), " ", 3)), lambda c: F.contains(c, F.lit(" ")))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(c))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two fingerprints; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, 1.0).otherwise(shared / total)


def _in_ordered_parts(rows: DataFrame) -> DataFrame:
    """Cut rows into parts by ``key`` and lend each part the first row of the next.

    Adds ``part`` and ``guest``.  The last part borrows the table's first row.
    """
    n, least = rows.agg(F.count("*"), F.min("key")).first()
    parts = min(MOST_PARTS, n // ROWS_IN_PART + 1)
    shares = [i / parts for i in range(1, parts)]
    cuts = rows.agg(F.percentile_approx("key", shares, 10 * parts)).first()[0] if shares else []
    cuts = sorted({c for c in cuts if c > least})
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    if cuts:
        bounds = F.lit(cuts)
        # Binary search: the number of bounds up to the key.
        part = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("key"), at + step).otherwise(at))
        before = F.when(F.get(bounds, F.col("part") - 1) == F.col("key"), F.col("part") - 1)
    else:
        part, before = F.lit(0), F.lit(None).cast("int")
    before = F.when(F.col("key") == F.lit(least), F.lit(len(cuts))).otherwise(before)
    rows = rows.withColumn("part", part)
    places = F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(before.alias("part"), F.lit(True).alias("guest")))
    rows = rows.withColumn("place", F.explode(F.filter(places, lambda p: p["part"].isNotNull()))).drop("part")
    return rows.select("*", "place.part", "place.guest").drop("place")


def fingerprints_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every text, of an edited form of it, and how alike they are.

    The edited text has its last half of characters replaced by as many from the
    beginning of the next text in ascending order of the (whole-number) id; the
    first text follows the last.  Returns ``id``, ``n_chars``, ``edited``,
    ``spots``, ``edited_spots``, ``near_edited`` and ``near_next``.  Null texts
    count as empty; rows without an id come first; rows that repeat an id follow
    one another.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = _in_ordered_parts(rows.withColumn("key", F.coalesce(F.col("id").cast("long"), F.lit(_FIRST))))
    order = Window.partitionBy("part").orderBy("guest", "key", F.xxhash64("text"))
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn("spots", fingerprint(F.col("text")))
    rows = rows.withColumn("next_spots", F.lead("spots").over(order)).where(~F.col("guest"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_spots", fingerprint(F.col("edited")))
    return rows.select(
        "id", n.cast("long").alias("n_chars"), "edited", "spots", "edited_spots",
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"), likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def find_alike(
    docs: DataFrame, asks: Column, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8
) -> DataFrame:
    """For each row that ``asks`` selects, all texts whose fingerprint is at least ``least`` like its own.

    Sets are partitioned by length, so that a set meets only those of its own and the
    two neighbouring lengths.  Two sets as alike as that share one of the first
    n - ceil(least * n) + 1 signatures of the asking set in whatever order, so only its
    rarest ones are looked up; the full Jaccard index then decides.

    Returns ``id`` (of the asking row), ``alike_id`` (smallest id among the copies of a
    found fingerprint), ``copies`` (their number) and ``likeness``; a row finds its own
    fingerprint too.  Null texts and texts without letters find nothing and are not
    found.  Rows that repeat an id count each.  The work grows with the number of
    asking rows times the near copies that each of them has.
    """
    spark = docs.sparkSession
    n = F.size("spots")
    # Each length class ends at 1 / least times its beginning, or somewhat later.
    length = F.floor(F.log(n) / log(1 / min(least, 0.9))).cast("int")
    spots = fingerprint(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    sets = docs.select(F.col(id_column).alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), spots.alias("spots"))
    sets = store(spark, sets.where(n > 0).select("*", F.xxhash64("spots").alias("class"), length.alias("length")), "fingerprints")
    asking = store(spark, sets.where("asks").groupBy("class", "length").agg(F.any_value("spots").alias("spots")), "asking")

    index = sets.select("class", "length", F.explode("spots").alias("spot"))
    asked = asking.select("class", "length", n.alias("n"), F.explode("spots").alias("spot"))
    common = index.join(asked.select("spot").distinct(), "spot").groupBy("spot").agg(F.count("*").alias("rows"))
    rarest = asked.join(common, "spot").groupBy("class", "length", "n").agg(F.array_sort(F.collect_list(F.struct("rows", "spot"))).alias("spots"))
    rarest = rarest.withColumn("spots", F.slice("spots", F.lit(1), (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int")))
    near = F.explode(F.array(*[F.col("length") + d for d in (-1, 0, 1)]))
    wanted = rarest.select(F.col("class").alias("asker"), "length", F.explode("spots.spot").alias("spot")).withColumn("length", near)
    pairs = store(spark, index.join(store(spark, wanted, "wanted"), ["length", "spot"]).select("asker", "class").distinct(), "candidates")

    found = sets.join(pairs.select("class").distinct(), "class", "left_semi")
    found = found.groupBy("class").agg(F.any_value("spots").alias("spots"), F.min("id").alias("alike_id"), F.count("*").alias("copies"))
    both = pairs.join(found, "class").join(asking.select(F.col("class").alias("asker"), F.col("spots").alias("own")), "asker")
    alike = both.withColumn("likeness", likeness(F.col("own"), F.col("spots"))).where(F.col("likeness") >= least)
    return sets.where("asks").select("id", F.col("class").alias("asker")).join(alike, "asker").select("id", "alike_id", "copies", "likeness")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    found = fingerprints_with_next(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.col("spots").cast("array<string>"), ",").alias("fingerprint"),
        F.array_join(F.col("edited_spots").cast("array<string>"), ",").alias("edited_fingerprint"), "near_edited", "near_next",
    )
