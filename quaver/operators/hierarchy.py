"""Transitive closure of a parent relation (the management hierarchy).

Breadth-first: each round joins the pairs found in the previous round with the
edges and keeps only pairs not seen before, so the first round that reaches a
pair gives its shortest distance and a cycle ends the walk once no new pair
appears.  The driver only decides whether to run another round; the pairs
stay distributed, and each round's result is checkpointed to keep lineage
short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaver.session import ensure_checkpoint_dir


def transitive_closure(edges: DataFrame, child: str, parent: str, max_rounds: int | None = None) -> DataFrame:
    """All (child, ancestor, depth) pairs reachable by one or more edges.

    ``edges`` holds (child, parent) pairs; NULL parents and repeats are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = (
        edges.where(F.col(parent).isNotNull() & F.col(child).isNotNull())
        .select(F.col(child).alias("node"), F.col(parent).alias("up"))
        .distinct()
        .checkpoint(eager=True)
    )
    known = e.select(F.col("node").alias("employee_id"), F.col("up").alias("manager_id"), F.lit(1).cast("bigint").alias("depth"))
    known = known.checkpoint(eager=True)
    frontier = known
    depth = 1
    while max_rounds is None or depth < max_rounds:
        step = (
            frontier.select("employee_id", F.col("manager_id").alias("node"))
            .join(e, "node")
            .select("employee_id", F.col("up").alias("manager_id"))
            .distinct()
        )
        new = step.join(known.select("employee_id", "manager_id"), ["employee_id", "manager_id"], "left_anti")
        new = new.withColumn("depth", F.lit(depth + 1).cast("bigint")).checkpoint(eager=True)
        if new.isEmpty():
            break
        known = known.unionByName(new).checkpoint(eager=True)
        frontier = new
        depth += 1
    return known
