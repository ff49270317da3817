"""Batch pipeline runs that persist the layers.

* :func:`load_pending` appends one entity's not-yet-loaded landed files to
  bronze, writes the rejects beside it and records every file it handled in a
  ledger.  The ledger partition is written last and is what commits a load:
  bronze readers only see loads that have a ledger entry, so a load that died
  half-way is invisible and its files are picked up again by the next run.
* :func:`refresh_all` rebuilds the seven dimensions from bronze and the five
  facts from the stored dimensions, in dependency order, replacing each table
  after its contract checks pass.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.functions.text import ntz_literal
from quaver.operators import load as loader
from quaver.operators.contracts import union_all
from quaver.plans import gold, reports, silver
from quaver.plans.layers import DIMENSIONS, FACTS
from quaver.session import ensure_checkpoint_dir
from quaver.sources.csv_landing import bind_fields, file_name, landing_time, read_landing_csv
from quaver.sources.landed import file_pattern_select, loadable, read_landed
from quaver.sources.tables import BRONZE, GOLD, LEDGER, SILVER, TableStore
from quaver.specs import ENTITIES, LINEAGE

LOAD_ID = "load_id"


def new_load_id(prefix: str = "run") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def committed(store: TableStore, layer: str, name: str, ledger: str) -> DataFrame | None:
    """Rows of a load_id-partitioned table whose load has a ledger entry, folded loads included."""
    table = store.read(layer, name)
    if table is None:
        return None
    marks = store.read(LEDGER, ledger)
    if marks is None:
        return table.where(F.lit(False))
    loads = marks.select(LOAD_ID).distinct()
    folded = store.current(layer, f"{name}_folded")
    if folded is None:
        return table.join(loads, LOAD_ID, "left_semi")
    # The loads to read are known before the table is scanned, so folded ones are not opened again.
    loads = loads.join(store.spark.read.parquet(f"{folded}/loads"), LOAD_ID, "left_anti")
    return table.join(loads, LOAD_ID, "left_semi").unionByName(store.spark.read.schema(table.schema).parquet(f"{folded}/rows"))


#: Rows in one file of a folded table.
FOLDED_ROWS = 5_000_000


def fold_loads(store: TableStore, entity: str) -> None:
    """Store the bronze rows of all committed loads of an entity in few files, with their load as a column.

    The folded rows replace an earlier folded version at once, so a run that dies leaves
    the table as it was.  Loads that commit meanwhile stay beside it, and are folded by
    the next run.  The ledger is not touched: files that were loaded stay known.  The
    folders of the single loads are no longer read; they may be cleared once no reader
    that began before needs them.
    """
    ledger = store.read(LEDGER, entity)
    if ledger is None:
        return
    loads = ledger.select(LOAD_ID).distinct().checkpoint()
    for name in (entity, f"{entity}_rejects"):
        rows = committed(store, BRONZE, name, entity)
        if rows is not None:
            rows = rows.join(loads, LOAD_ID, "left_semi")
            files = 1 + rows.count() // FOLDED_ROWS

            def write(folder: str, rows: DataFrame = rows, files: int = files) -> None:
                # Rows that landed together lie together, which serves change feeds.
                few = rows.repartitionByRange(files, "landed_at") if files > 1 else rows.coalesce(1)
                few.sortWithinPartitions("landed_at", "file_name", "file_row").write.parquet(f"{folder}/rows")
                loads.coalesce(1).write.parquet(f"{folder}/loads")

            store.publish(BRONZE, f"{name}_folded", write)


def data_files(store: TableStore, entity: str) -> int:
    """Number of files that hold the committed bronze rows of an entity."""
    rows, folded = store.read(BRONZE, entity), store.current(BRONZE, f"{entity}_folded")
    if rows is None:
        return 0
    rows, file = rows.select(LOAD_ID, F.input_file_name().alias("file")), F.input_file_name().alias("file")
    live = store.read(LEDGER, entity).select(LOAD_ID)
    files = []
    if folded is not None:
        live = live.join(store.spark.read.parquet(f"{folded}/loads"), LOAD_ID, "left_anti")
        files = [store.spark.read.parquet(f"{folded}/rows").select(file)]
    return union_all([rows.join(live, LOAD_ID, "left_semi").select("file"), *files]).distinct().count()


def bronze(store: TableStore, entity: str, profile: str = loader.CLEAN) -> DataFrame:
    """Committed bronze rows of an entity (typed fields, lineage, load_id)."""
    rows = committed(store, BRONZE, entity, entity)
    if rows is None:
        spec = loader.profile_spec(entity, profile)
        schema = ", ".join(f"{f.name} {f.spark_type}" for f in spec.fields)
        schema += ", file_name string, file_row bigint, landed_at timestamp_ntz, loaded_at timestamp_ntz, load_id string"
        return store.spark.createDataFrame([], schema)
    return rows


#: Start of the names of loads that hold repaired records.
REPAIR = "repair"


def rejected(store: TableStore, entity: str) -> DataFrame | None:
    """Rejected records of an entity's committed loads that no repair has loaded since, with their landing time."""
    rows = committed(store, BRONZE, f"{entity}_rejects", entity)
    if rows is None:
        return None
    repairs = committed(store, BRONZE, entity, entity)
    if repairs is not None:
        repaired = repairs.where(F.col(LOAD_ID).startswith(f"{REPAIR}-")).select("file_name", "landed_at", "file_row")
        rows = rows.join(repaired, ["file_name", "landed_at", "file_row"], "left_anti")
    return rows.select("entity", "file_name", "file_row", "column_name", "reason", "landed_at")


def rejects(store: TableStore, entity: str) -> DataFrame | None:
    """The rejects table of an entity: ``entity``, ``file_name``, ``file_row``, ``column_name``, ``reason``."""
    rows = rejected(store, entity)
    return None if rows is None else rows.drop("landed_at")


def unseen_loads(store: TableStore, entities: tuple[str, ...], seen: DataFrame | None, again: list[str] | None = None) -> DataFrame:
    """``entity`` and ``load_id`` of committed loads that ``seen`` does not list, and of those named in ``again``."""
    ledgers = [ledger.select("entity", LOAD_ID) for e in entities if (ledger := store.read(LEDGER, e)) is not None]
    if not ledgers:
        return store.spark.createDataFrame([], f"entity string, {LOAD_ID} string")
    loads = union_all(ledgers).distinct()
    new = loads if seen is None else loads.join(seen, ["entity", LOAD_ID], "left_anti")
    if again:
        new = new.union(loads.where(F.col(LOAD_ID).isin(again))).distinct()
    return new.checkpoint()


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from a thread pool.

    The scheduler interleaves their jobs, so small tables do not wait for each
    other and the cluster's task slots stay busy.  The first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _of_load(load_id: str) -> F.Column:
    """Whether a row belongs to a load or to a part of it."""
    return (F.col(LOAD_ID) == load_id) | F.col(LOAD_ID).startswith(f"{load_id}~")


def add_marks(marks: F.Column) -> F.Column:
    """The sum of 63-bit marks, each half by itself; it tells groups apart in which records repeat, too."""
    high = F.sum(F.shiftrightunsigned(marks, 32).bitwiseAND((1 << 31) - 1)).bitwiseAND((1 << 31) - 1)
    return F.shiftleft(high, 32).bitwiseOR(F.sum(marks.bitwiseAND((1 << 32) - 1)).bitwiseAND((1 << 32) - 1))


def _records_mark() -> F.Column:
    """A mark of the record numbers in a group; marks of several groups combine by :func:`add_marks`."""
    return add_marks(F.xxhash64("file_row"))


def _unloaded(pending: DataFrame, ledger: DataFrame, store: TableStore, entity: str, load_id: str) -> DataFrame:
    """Pending records without those of earlier loads.

    A file is known by its name and landing time, so a new delivery under an old
    name loads.  Files of which the ledger holds exactly the pending records are
    skipped as a whole; records are compared only for files that are known in part,
    and only with the loads that hold records of these files.
    """
    # Structs compare equal where both hold a null.
    file = F.struct("file_name", "landed_at").alias("_file")
    known = ledger.groupBy(file).agg(add_marks(F.col("records_mark")).alias("_known"))
    pending = pending.withColumn("_file", file)
    marks = pending.groupBy("_file").agg(_records_mark().alias("_mark")).join(known, "_file").checkpoint()
    if marks.isEmpty():
        return pending.drop("_file")
    # One row for each file, so these lists are small however many records the files hold.
    new = pending.join(F.broadcast(marks.select("_file")), "_file", "left_anti")
    partly = F.broadcast(marks.where("_mark != _known").select("_file"))
    loads = [r[0] for r in ledger.select(file, LOAD_ID).join(partly, "_file", "left_semi").select(LOAD_ID).distinct().collect()]
    if not loads:
        return new.drop("_file")
    records = [committed(store, BRONZE, name, entity) for name in (entity, f"{entity}_rejects")]
    records = [r.where(F.col(LOAD_ID).isin(loads)).select(file, "file_row").join(partly, "_file", "left_semi") for r in records if r is not None]
    rest = pending.join(partly, "_file", "left_semi").join(union_all(records), ["_file", "file_row"], "left_anti")
    return new.unionByName(rest).drop("_file")


def _written(store: TableStore, name: str, load_id: str, whole: bool) -> DataFrame:
    """Lineage and load of the rows that a load has written to a bronze table, as one partition or as several."""
    schema = "file_name string, file_row bigint, landed_at timestamp_ntz"
    if whole:
        return store.spark.read.schema(schema).parquet(store.partition(BRONZE, name, LOAD_ID, load_id)).withColumn(LOAD_ID, F.lit(load_id))
    return store.spark.read.schema(f"{schema}, {LOAD_ID} string").parquet(store.path(BRONZE, name)).where(_of_load(load_id))


def load_pending(
    landed: DataFrame,
    entity: str,
    store: TableStore,
    load_id: str,
    load_time: dt.datetime | None = None,
    profile: str = loader.CLEAN,
    pattern: str | None = None,
    parts: F.Column | None = None,
) -> DataFrame:
    """Load the records of landed files of ``entity`` that no committed load holds.

    Files load if their whole name matches ``pattern``, by default if it ends in
    '.csv'.  Ids may arrive as numbers or as text.  A file whose records arrive in
    several batches is completed by the later ones.

    ``parts``, a text made from the lineage columns, keeps the parts of a backlog apart
    as loads of their own, named ``<load_id>~<part>``; they are written in one pass.

    Returns the ledger rows of this load: one per file, with landed, loaded and
    rejected record counts.  Rerunning with the same ``load_id`` rewrites the
    same partitions, so a replay adds nothing.
    """
    spark = landed.sparkSession
    ensure_checkpoint_dir(spark)
    spec = loader.profile_spec(entity, profile).for_text_ids(landed.schema)
    stamp = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    pending = loadable(landed) if pattern is None else file_pattern_select(landed, pattern)
    if profile == loader.LITERAL and entity == "employee":
        pending = loader.bind_literal_employee(pending)
    ledger = store.read(LEDGER, entity)
    if ledger is not None:
        pending = _unloaded(pending, ledger.where(~_of_load(load_id)), store, entity, load_id)
    load = (F.lit(load_id) if parts is None else F.concat(F.lit(f"{load_id}~"), parts)).alias(LOAD_ID)
    # Each side checks the records for itself: that costs less than keeping all of them
    # in memory, and a task holds no more than the records it works on.
    loaded = loader.passing_records(pending, spec).select(*spec.columns, *LINEAGE, ntz_literal(stamp).alias("loaded_at"), load)
    rejects = loader.failing_records(pending, spec).select(
        F.lit(entity).alias("entity"),
        "file_name",
        "file_row",
        F.col(loader.REJECT_COLUMN).alias("column_name"),
        F.col(loader.REJECT_REASON).alias("reason"),
        "landed_at",
        load,
    )

    def write(rows: DataFrame, name: str) -> DataFrame:
        if parts is None:
            store.write_one_partition(rows.drop(LOAD_ID), BRONZE, name, LOAD_ID, load_id)
        else:
            store.write_partition(rows, BRONZE, name, LOAD_ID)
        return _written(store, name, load_id, parts is None)

    # Loaded rows and rejects are written side by side; the ledger entry that
    # commits the load is written only after both succeeded.  It counts what was written.
    sides = run_concurrently({"loaded": lambda: write(loaded, entity), "rejects": lambda: write(rejects, f"{entity}_rejects")})
    records = union_all([rows.withColumn("_ok", F.lit(side == "loaded")) for side, rows in sides.items()])
    files = records.groupBy("file_name", "landed_at", LOAD_ID).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if("_ok").alias("loaded_rows"),
        F.count_if(~F.col("_ok")).alias("rejected_rows"),
        _records_mark().alias("records_mark"),
    ).select(F.lit(entity).alias("entity"), "file_name", "landed_rows", "loaded_rows", "rejected_rows", "landed_at", "records_mark", LOAD_ID)
    store.write_partition(files, LEDGER, entity, LOAD_ID)
    written = store.read(LEDGER, entity)
    if written is None:
        return files.limit(0)
    return written.where(_of_load(load_id))


def load_csv_files(
    spark: SparkSession,
    landing_root: str,
    entity: str,
    store: TableStore,
    load_id: str,
    folder: str | None = None,
    profile: str = loader.CLEAN,
    pattern: str | None = None,
    quoting: bool = True,
) -> DataFrame:
    """Load the CSV files under ``<landing_root>/<folder>`` (the entity's name by default) that are new.

    Fields bind by position.  Without ``quoting`` every line break ends a record.
    Returns the ledger rows of this load, like :func:`load_pending`.
    """
    columns = ENTITIES[entity].columns
    records = read_landing_csv(spark, landing_root, len(columns), folder or entity, multi_line=quoting, quoting=quoting)
    return load_pending(bind_fields(records, columns), entity, store, load_id, profile=profile, pattern=pattern)


def load_new_files(spark: SparkSession, landing_root: str, entity: str, store: TableStore, load_id: str, folder: str) -> bool:
    """Load the CSV files of one folder if any is new by name and modification time; says whether one was.

    Only the folder is listed to find out; no file is opened.  A missing folder has no files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{landing_root.rstrip('/')}/{folder}")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return False
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(path.toString())
    found = found.select(file_name(landing_root), landing_time())
    ledger = store.read(LEDGER, entity)
    if ledger is not None:
        found = found.join(ledger.select("file_name", "landed_at"), ["file_name", "landed_at"], "left_anti")
    if found.isEmpty():
        return False
    load_csv_files(spark, landing_root, entity, store, load_id, folder=folder)
    return True


def load_summary(ledger_rows: DataFrame, entity: str) -> DataFrame:
    """entity, files, loaded_rows, rejected_rows of one load's ledger rows."""
    return ledger_rows.agg(
        F.count_distinct("file_name").alias("files"),
        F.coalesce(F.sum("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.coalesce(F.sum("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"),
    ).select(F.lit(entity).alias("entity"), "files", "loaded_rows", "rejected_rows")


def load_pending_all(
    spark: SparkSession, landed_root: str, store: TableStore, load_id: str | None = None, before: dt.datetime | None = None
) -> DataFrame:
    """One pass over every entity's pending files; returns per-entity counts.

    With ``before`` only files that landed earlier are found.

    The eleven entity loads are independent and run concurrently.
    """
    lid = load_id or new_load_id()
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def landed(entity: str) -> DataFrame:
        rows = read_landed(spark, landed_root, entity)
        return rows if before is None else rows.where(F.col("landed_at") < ntz_literal(before))

    tasks = {entity: (lambda e=entity: load_pending(landed(e), e, store, lid, stamp)) for entity in ENTITIES}
    rows = run_concurrently(tasks)
    return union_all([load_summary(rows[e], e) for e in ENTITIES])


def _stored_dims(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(SILVER, name) for name in DIMENSIONS}


def build_dimensions(store: TableStore, names=DIMENSIONS) -> None:
    """Rebuild silver dimensions from committed bronze, replacing each table."""
    b = {e: bronze(store, e) for e in ENTITIES}
    builders = {
        "dim_album_artist": lambda: silver.dim_album_artist(b["album"], b["artist"]),
        "dim_playlist": lambda: silver.dim_playlist(b["playlist"], b["playlist_track"]),
        "dim_track": lambda: silver.dim_track(b["track"], b["media_type"], b["genre"]),
        "dim_customer": lambda: silver.dim_customer(b["customer"]),
        "dim_employees": lambda: silver.dim_employees(b["employee"]),
        "dim_invoice": lambda: silver.dim_invoice(b["invoice"]),
        "dim_invoice_line": lambda: silver.dim_invoice_line(b["invoice_line"]),
    }
    run_concurrently({name: (lambda n=name: store.replace(builders[n](), SILVER, n)) for name in names})


def build_facts(store: TableStore, names=FACTS, as_of: dt.date | None = None) -> None:
    """Rebuild gold facts from the stored dimensions, replacing each table."""
    d = _stored_dims(store)
    builders = {
        "fact_track_sales": lambda: gold.fact_track_sales(d["dim_invoice_line"], d["dim_invoice"]),
        "fact_customer_purchase_behavior": lambda: gold.fact_customer_purchase_behavior(d["dim_invoice"]),
        "fact_track_streaming": lambda: gold.fact_track_streaming(d["dim_playlist"], as_of),
        "fact_geographic_sales": lambda: gold.fact_geographic_sales(d["dim_invoice"]),
        "fact_employee_sales": lambda: gold.fact_employee_sales(
            d["dim_customer"], d["dim_invoice"], d["dim_employees"]
        ),
    }
    run_concurrently({name: (lambda n=name: store.replace(builders[n](), GOLD, n)) for name in names})


def refresh_all(store: TableStore, as_of: dt.date | None = None) -> DataFrame:
    """Replace all dimensions, then all facts; report each written table's rows."""
    build_dimensions(store)
    build_facts(store, as_of=as_of)
    return union_all([_row_count(store.read(layer, n), layer, n) for layer, names in ((SILVER, DIMENSIONS), (GOLD, FACTS)) for n in names])


def _row_count(table: DataFrame, layer: str, name: str) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")


def stored_rows(store: TableStore) -> dict[tuple[str, str], int]:
    """Number of rows of every bronze, silver and gold table of a warehouse, by layer and name; 0 if it is not there yet."""
    tables = {(BRONZE, e): bronze(store, e) for e in ENTITIES}
    tables |= {(layer, n): store.read(layer, n) for layer, names in ((SILVER, DIMENSIONS), (GOLD, FACTS)) for n in names}
    counts = union_all([_row_count(t, *key) for key, t in tables.items() if t is not None]).collect()
    return dict.fromkeys(tables, 0) | {(r["layer"], r["table_name"]): r["row_count"] for r in counts}


def update_warehouse(spark: SparkSession, landed_root: str, store: TableStore, before: dt.datetime | None = None) -> DataFrame:
    """Load what the warehouse does not hold yet, then refresh its silver and gold tables.

    The warehouse is all that a run knows of earlier ones.  Returns ``layer``,
    ``table_name``, ``rows_before`` and ``row_count`` of every table.
    """
    earlier = stored_rows(store)
    load_pending_all(spark, landed_root, store, before=before)
    build_dimensions(store)
    build_facts(store)
    rows = [(layer, name, earlier[layer, name], n) for (layer, name), n in stored_rows(store).items()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, row_count bigint")


def landing_to_monthly_trend(spark: SparkSession, landed_root: str, store: TableStore) -> DataFrame:
    """Load pending invoices and lines, rebuild their dimensions and the
    track-sales fact, and report revenue per month from the stored fact."""
    lid = new_load_id()
    for entity in ("invoice", "invoice_line"):
        load_pending(read_landed(spark, landed_root, entity), entity, store, lid)
    build_dimensions(store, ("dim_invoice", "dim_invoice_line"))
    build_facts(store, ("fact_track_sales",))
    return reports.monthly_sales_trend(store.read(GOLD, "fact_track_sales"))
