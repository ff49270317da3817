"""Consumers of bronze change feeds, on Structured Streaming.

A load is committed by its ledger entry, so a consumer follows the ledger: a file
stream over it names the newly committed loads, and their bronze rows go to the
consumer's merge function.  A load that commits late is delivered late, never
missed, and one that died half-way is never seen.  Spark's checkpoint holds each
consumer's offset and moves on only after the merge function has returned.

Every merge function leaves a table that depends only on the set of rows it was
given, so a batch that runs again changes nothing.  State tables are partitioned by
a hash bucket of their key; a batch reads and writes only the buckets it touches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaver.functions.text import money_sum, month_label, ntz_literal
from quaver.plans.history import ARRIVAL_ORDER, version_history
from quaver.plans.pipeline import LOAD_ID
from quaver.sources.tables import BRONZE, LEDGER, TableStore

Merge = Callable[[DataFrame], None]

DEFAULT_INTERVAL = "1 minute"
#: Ledger files in one micro-batch; bounds the list of loads that the driver sees.
MAX_LEDGER_FILES = 1000
#: Hash bucket of a state table's key.
BUCKET = "_bucket"
STATE = "state"


# ---------------------------------------------------------------- consumers
def loaded_rows(store: TableStore, entity: str, loads: list[str]) -> DataFrame | None:
    """Bronze rows of the given loads; None while the table has no rows at all."""
    rows = store.read(BRONZE, entity)
    return None if rows is None else rows.where(F.col(LOAD_ID).isin(loads))


def start_consumer(
    store: TableStore,
    entity: str,
    name: str,
    merge: Merge,
    since: dt.datetime | None = None,
    interval: str = DEFAULT_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the consumer ``name`` of an entity's feed, from where it last stopped.

    It receives rows of files that landed after ``since`` (all if None).  The entity
    must have been loaded once, if only from an empty landing.  With
    ``available_now`` the query handles every committed load and then stops.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = loaded_rows(store, entity, [r[0] for r in batch.select(LOAD_ID).distinct().collect()])
        if rows is not None:
            merge(rows if since is None else rows.where(F.col("landed_at") > ntz_literal(since)))

    ledger = (
        store.spark.readStream.schema(f"entity string, {LOAD_ID} string")
        .option("maxFilesPerTrigger", MAX_LEDGER_FILES)
        # A load that runs again replaces its ledger files; the new ones are delivered.
        .option("ignoreMissingFiles", "true")
        .parquet(store.path(LEDGER, entity))
    )
    writer = (
        ledger.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .option("checkpointLocation", store.path("consumers", name))
        .foreachBatch(handle)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


# ---------------------------------------------------------- merge functions
def copy_rows(store: TableStore, layer: str, table: str, columns: list[str]) -> Merge:
    """Copy the rows as they are, repeats included; a load that comes again replaces its earlier copy."""

    def merge(rows: DataFrame) -> None:
        store.write_partition(rows.select(*columns, LOAD_ID), layer, table, LOAD_ID)

    return merge


def _buckets(store: TableStore, layer: str, table: str) -> int:
    """Number of buckets of a state table: fixed at its first write and stored with
    it, so a key keeps its bucket whatever the settings of later runs."""
    known = store.read(layer, f"{table}_buckets")
    if known is not None:
        return known.first()["n"]
    n = max(1, int(store.spark.conf.get("spark.sql.shuffle.partitions")))
    store.replace(store.spark.range(1).select(F.lit(n).alias("n")), layer, f"{table}_buckets", check=False)
    return n


def _merge_buckets(
    store: TableStore, layer: str, table: str, key: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Combine rows with the stored ones of their buckets, write these and return them."""
    n = _buckets(store, layer, table)
    rows = rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(n)).cast("int"))
    stored = store.read(layer, table)
    if stored is not None:
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        rows = stored.where(F.col(BUCKET).isin(touched)).unionByName(rows)
    merged = combine(rows).checkpoint()
    store.write_partition(merged, layer, table, BUCKET)
    return merged


def _one_arrival(rows: DataFrame, key: str, pick: Callable[[Column, Column], Column]) -> DataFrame:
    """One row per key, picked by arrival; an aggregate, so a key that comes often shrinks before the shuffle."""
    rest = F.struct(*[c for c in rows.columns if c != key])
    return rows.groupBy(key).agg(pick(rest, F.struct(*ARRIVAL_ORDER)).alias("_picked")).select(key, "_picked.*")


def merge_distinct(store: TableStore, layer: str, table: str, key: str, shape: Callable[[DataFrame], DataFrame]) -> Merge:
    """Insert shaped rows unless an equal row (nulls equal) is stored; nothing is deleted."""

    def merge(rows: DataFrame) -> None:
        _merge_buckets(store, layer, table, key, shape(rows), DataFrame.distinct)

    return merge


def merge_latest(store: TableStore, layer: str, table: str, key: str, columns: list[str]) -> Merge:
    """Keep the last-arrived row of each key: known keys are updated, new ones inserted, none deleted."""

    def merge(rows: DataFrame) -> None:
        rows = rows.select(*columns, *ARRIVAL_ORDER)
        _merge_buckets(store, layer, table, key, rows, lambda r: _one_arrival(r, key, F.max_by))

    return merge


def merge_versions(store: TableStore, layer: str, table: str, key: str, columns: list[str]) -> Merge:
    """Keep every version of each key with its validity.

    All arrivals are kept as state, so a row that is loaded late takes its place
    between the versions around it.
    """

    def merge(rows: DataFrame) -> None:
        rows = rows.select(*columns, *ARRIVAL_ORDER)
        arrivals = _merge_buckets(store, STATE, f"{table}_arrivals", key, rows, DataFrame.distinct)
        versions = version_history(arrivals, key, [*columns, BUCKET])
        store.write_partition(versions, layer, table, BUCKET)

    return merge


def merge_totals(
    store: TableStore,
    layer: str,
    table: str,
    key: str,
    columns: list[str],
    total: Callable[[DataFrame, list[str]], DataFrame],
    add_up: Callable[[DataFrame], DataFrame],
) -> Merge:
    """Publish totals over the first arrival of each key after every batch.

    ``total(rows, by)`` summarises rows within the columns ``by``; the totals of each
    bucket are stored, and ``add_up`` joins those of all buckets to the published table.
    """

    def merge(rows: DataFrame) -> None:
        rows = rows.select(*columns, *ARRIVAL_ORDER)
        firsts = _merge_buckets(store, STATE, f"{table}_firsts", key, rows, lambda r: _one_arrival(r, key, F.min_by))
        store.write_partition(total(firsts, [BUCKET]), STATE, f"{table}_totals", BUCKET)
        totals = store.read(STATE, f"{table}_totals")
        if totals is not None:
            store.replace(add_up(totals), layer, table, check=False)

    return merge


# ------------------------------------------------------------------- totals
def monthly_revenue(invoices: DataFrame, by: list[str]) -> DataFrame:
    """Revenue and number of invoices per invoice month."""
    return invoices.groupBy(*by, month_label(F.col("invoice_date")).alias("month")).agg(
        money_sum(F.col("total")).alias("revenue"), F.count(F.lit(1)).alias("invoices")
    )


def add_monthly_revenue(totals: DataFrame) -> DataFrame:
    return totals.groupBy("month").agg(money_sum(F.col("revenue")).alias("revenue"), F.sum("invoices").alias("invoices"))


def track_lines(lines: DataFrame, by: list[str]) -> DataFrame:
    """Lines and units sold per track."""
    return lines.groupBy(*by, "track_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))


def add_track_lines(totals: DataFrame) -> DataFrame:
    return totals.groupBy("track_id").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
