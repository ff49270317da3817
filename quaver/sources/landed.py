"""Reading the landing area.

The landing area is exposed as one *landed table* per entity: every record of
every CSV file that landed for the entity, as raw positional text, followed by
the lineage columns ``file_name``, ``file_row`` and ``landed_at``.  The tables
are Parquet, so column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.specs import DEFAULT_LOAD_PATTERN, ENTITIES, LOAD_SUFFIX


def landed_path(root: str, entity: str) -> str:
    return os.path.join(root, f"landed_{entity}.parquet")


def read_landed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """All landed records of one entity, whatever the file suffix.

    The landed layout is declared, not inferred, so no file footer is read to
    plan the scan.
    """
    if entity not in ENTITIES:
        raise KeyError(f"unknown entity {entity!r}")
    return spark.read.schema(ENTITIES[entity].landed_schema).parquet(landed_path(root, entity))


def loadable(landed: DataFrame) -> DataFrame:
    """Records of files the load pattern accepts: names ending in '.csv'.

    ``endswith`` is pushed to the Parquet scan as a string filter.
    """
    return landed.where(F.col("file_name").endswith(LOAD_SUFFIX))


def file_pattern_select(landed: DataFrame, pattern: str = DEFAULT_LOAD_PATTERN) -> DataFrame:
    """Records whose whole file name matches ``pattern`` (anchored, case-sensitive)."""
    return landed.where(F.col("file_name").rlike(f"^(?:{pattern})\\z"))


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file across all entities: entity, record count, landing time."""
    parts = [
        read_landed(spark, root, name)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("records"), F.max("landed_at").alias("landed_at"))
        .select("file_name", F.lit(name).alias("entity"), "records", "landed_at")
        for name in ENTITIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_preview(landed: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` loadable records as raw positional text c1..cN, untyped and untrimmed."""
    fields = [c for c in landed.columns if c not in ("file_name", "file_row", "landed_at")]
    cols = [F.col(c).cast("string").alias(f"c{i + 1}") for i, c in enumerate(fields)]
    return loadable(landed).select(*cols).limit(n)
