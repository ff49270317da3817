"""Orphans of every declared reference between bronze tables, kept up to date by load.

An orphan is a key value that loaded rows refer to and no loaded parent row has.  New
child rows can only add orphans and new parent rows can only clear them, so a refresh
counts the rows of new loads alone.  The loads that were counted are stored with the
orphans and appear together with them: no row is counted twice, whatever fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaver.operators.contracts import audit_foreign_key, union_all
from quaver.plans.pipeline import LOAD_ID, bronze, unseen_loads
from quaver.sources.tables import TableStore
from quaver.specs import ENTITIES

LAYER, TABLE = "audits", "orphans"
ORPHANS = "edge string, key_value bigint, rows bigint"


def orphans(store: TableStore) -> DataFrame:
    """``edge``, ``key_value`` and the number of ``rows`` that refer to it, over all loads counted so far."""
    at = store.current(LAYER, TABLE)
    return store.spark.read.schema(ORPHANS).parquet(f"{at}/rows") if at else store.spark.createDataFrame([], ORPHANS)


def refresh(store: TableStore) -> bool:
    """Count the loads not counted yet; says whether there were any.

    Of two refreshes at once one succeeds and the other raises.
    """
    at, version = store.current(LAYER, TABLE), len(store.versions(LAYER, TABLE))
    seen = store.spark.read.parquet(f"{at}/loads") if at else None
    loads = unseen_loads(store, tuple(ENTITIES), seen)
    if loads.isEmpty():
        return False
    known = (loads if seen is None else seen.union(loads)).checkpoint()

    def rows(entity: str, which: DataFrame) -> DataFrame:
        return bronze(store, entity).join(which.where(F.col("entity") == entity).select(LOAD_ID), LOAD_ID, "left_semi")

    changed, stored, parts = {r["entity"] for r in loads.select("entity").distinct().collect()}, orphans(store), []
    for entity, spec in ENTITIES.items():
        for column, parent in spec.references:
            edge, key = f"{entity}.{column}", ENTITIES[parent].key[0]
            part = stored.where(F.col("edge") == edge)
            if parent in changed:
                part = part.join(rows(parent, loads).select(F.col(key).alias("key_value")), "key_value", "left_anti")
            if entity in changed:
                # A load that commits during the refresh is left to the next one, as parent and as child.
                part = part.unionByName(audit_foreign_key(rows(entity, loads), column, rows(parent, known), key, edge))
            parts.append(part)
    found = union_all(parts).groupBy("edge", "key_value").agg(F.sum("rows").alias("rows"))

    def write(folder: str) -> None:
        found.write.parquet(f"{folder}/rows")
        known.coalesce(1).write.parquet(f"{folder}/loads")

    store.publish(LAYER, TABLE, write, after=version)
    return True
