"""From raw documents to balanced shards of a training mix.

Each stage takes the documents that the one before it kept.  ``run`` stores every
stage's result in the cluster's shared folder, so a later stage never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaver.llm.contamination import without_passages
from quaver.llm.language import in_known_language
from quaver.llm.mixing import mix_documents
from quaver.llm.near_duplicates import keep_one_of_each
from quaver.llm.sharding import with_shards
from quaver.llm.stored import store


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return in_known_language(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target weight; documents repeat where the target exceeds the source."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document."""
    return with_shards(docs)


STAGES = [
    ("known languages", known_languages),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole table ``documents`` in the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
