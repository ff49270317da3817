"""Choosing rows of a table of documents by id and text together.

An id may stand on several texts, and a row may repeat.  What is decided about one
text must not touch the others of its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaver.llm.stored import store

#: The column that :func:`with_keys` adds.
KEY = "_row_key"

#: Bits that tell which keys a table may hold: 8 MB, however many keys there are.
KEY_BITS = 1 << 26


def with_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add a key of the row's id and a hash of its text, ordered by the id; rows equal in both share it."""
    return docs.withColumn(KEY, F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text")))


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in the first column of ``keys``, and those whose key is certainly not.

    Large rows can so be told apart where they are, and only the first ones need a join.
    """

    def bit(column: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(KEY_BITS))

    held = keys.select(bit(keys.columns[0]).alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
    held = held.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    marked = rows.withColumn("_bit", bit(key)).withColumn("_at", F.bitmap_bit_position("_bit"))
    marked = marked.join(F.broadcast(held), F.bitmap_bucket_number("_bit") == F.col("_bucket"), "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (F.col("_at") % 8).cast("int")) == 1, F.lit(False))
    return marked.where(possible).select(*rows.columns), marked.where(~possible).select(*rows.columns)


def without_rows(keyed: DataFrame, dropped: DataFrame, once: DataFrame | None = None) -> DataFrame:
    """The rows whose key is not the first column of ``dropped``; of those with a key in ``once`` one each."""
    spark, name = keyed.sparkSession, F.col(KEY)

    def stored(keys: DataFrame, purpose: str) -> DataFrame:
        # Structs compare equal where both hold a null.
        return store(spark, keys.select(F.col(keys.columns[0]).alias("_chosen")).distinct(), purpose)

    gone = stored(dropped, "dropped")
    possible, others = split_by_keys(keyed, KEY, gone)
    kept = possible.join(gone, name == F.col("_chosen"), "left_anti").unionByName(others)
    if once is not None:
        repeated = stored(once, "repeated")
        first = kept.join(repeated, name == F.col("_chosen"), "left_semi").dropDuplicates([KEY])
        kept = kept.join(repeated, name == F.col("_chosen"), "left_anti").unionByName(first)
    return kept.drop(KEY)
