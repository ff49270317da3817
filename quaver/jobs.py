"""Job entry points: one function per job, each taking ``(spark, landed_root)``.

``landed_root`` is the folder holding the landed tables
(``landed_<entity>.parquet``).  Each job returns a DataFrame; jobs that write
tables (the pipeline and streaming jobs) do so under a fresh folder beneath the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.functions.text import money_sum, ntz_literal
from quaver.ml import recommend
from quaver.operators import contracts, load as loader
from quaver.operators.hierarchy import transitive_closure
from quaver.plans import affinity, approx, catalog, forecast, history, kept_sales, orphans, pipeline, quality, repair, reports, sales_history, silver
from quaver.plans.layers import DIMENSIONS, FACTS, Layers
from quaver.session import work_dir
from quaver.sources import landed as landing
from quaver.sources.tables import GOLD, SILVER, TableStore
from quaver.specs import ENTITIES, NOT_NULL, SILVER_KEYS
from quaver.streaming import feeds


def _layers(spark: SparkSession, root: str, **kw) -> Layers:
    return Layers(spark, root, **kw)


# ---------------------------------------------------------------- bronze loads
def _fresh_store(spark: SparkSession, purpose: str):
    return TableStore(spark, work_dir(spark, purpose))


def _load(entity: str, profile: str = loader.CLEAN):
    def job(spark: SparkSession, root: str) -> DataFrame:
        store = _fresh_store(spark, "warehouse")
        landed = landing.read_landed(spark, root, entity)
        pipeline.load_pending(landed, entity, store, pipeline.new_load_id(), profile=profile)
        return pipeline.bronze(store, entity, profile).select(*loader.profile_spec(entity, profile).columns)

    job.__name__ = f"load_{entity}" + ("_literal" if profile == loader.LITERAL else "")
    job.__doc__ = (
        f"Load the landed {entity} files into a bronze table: '.csv' records that convert and fit "
        "their limits are appended, the others go to the rejects table, every file is recorded so a "
        "rerun adds nothing.  Returns the committed bronze rows."
    )
    return job


load_artist = _load("artist")
load_album = _load("album")
load_genre = _load("genre")
load_media_type = _load("media_type")
load_playlist = _load("playlist")
load_playlist_track = _load("playlist_track")
load_employee = _load("employee")
load_customer = _load("customer")
load_invoice = _load("invoice")
load_invoice_line = _load("invoice_line")
load_invoice_literal = _load("invoice", loader.LITERAL)
load_employee_literal = _load("employee", loader.LITERAL)


def load_track(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed track files into bronze with source file, record number
    and the load's start time on every row; returns the committed rows."""
    store = _fresh_store(spark, "warehouse")
    pipeline.load_pending(landing.read_landed(spark, root, "track"), "track", store, pipeline.new_load_id())
    return pipeline.bronze(store, "track").select(
        *ENTITIES["track"].columns,
        F.col("file_name").alias("source_file_name"),
        F.col("file_row").alias("source_file_row_number"),
        F.col("loaded_at").alias("ingestion_timestamp"),
    )


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Load everything pending and return the rejects stored beside bronze: every
    rejected record of every entity, with its first failing field and the reason."""
    store = _fresh_store(spark, "warehouse")
    pipeline.load_pending_all(spark, root, store)
    stored = [pipeline.rejects(store, e) for e in ENTITIES]
    return contracts.union_all([r for r in stored if r is not None])


def repair_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load everything pending, then load the rejected records whose values are only written
    differently; every rejected record with whether it was repaired and, if not, why."""
    store = _fresh_store(spark, "warehouse")
    pipeline.load_pending_all(spark, root, store)
    repairs = {e: (lambda e=e: repair.repair_rejects(landing.read_landed(spark, root, e), e, store)) for e in ENTITIES}
    return contracts.union_all(list(pipeline.run_concurrently(repairs).values()))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: records landed, loaded, rejected, and whether the pattern skipped it."""
    return contracts.union_all(
        [loader.load_outcomes(landing.read_landed(spark, root, e), e) for e in ENTITIES]
    ).drop("landed_at")


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file of every entity: entity, record count (repeated captures included) and landing time."""
    return landing.landing_manifest(spark, root)


def landing_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Up to ``n`` landed track records of '.csv' files as raw positional text c1..c9, untrimmed and untyped."""
    return landing.landing_preview(landing.read_landed(spark, root, "track"), n)


def file_pattern_select(spark: SparkSession, root: str, pattern: str = ".*[.]csv") -> DataFrame:
    """Landed invoice records whose whole file name matches ``pattern`` (anchored, case-sensitive), unchanged."""
    return landing.file_pattern_select(landing.read_landed(spark, root, "invoice"), pattern)


# ------------------------------------------------------------ silver and gold
def _dim(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        store = _fresh_store(spark, "warehouse")
        store.replace(_layers(spark, root).dim(name), SILVER, name)
        return store.read(SILVER, name)

    job.__name__ = name
    job.__doc__ = (
        f"Build {name} and replace the stored silver table; its NOT NULL and length limits are "
        "checked first and a breach writes nothing.  Returns the stored table."
    )
    return job


dim_album_artist = _dim("dim_album_artist")
dim_playlist = _dim("dim_playlist")
dim_track = _dim("dim_track")
dim_customer = _dim("dim_customer")
dim_employees = _dim("dim_employees")
dim_invoice = _dim("dim_invoice")
dim_invoice_line = _dim("dim_invoice_line")


def _fact(name: str):
    def job(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
        store = _fresh_store(spark, "warehouse")
        store.replace(_layers(spark, root, as_of=as_of).fact(name), GOLD, name)
        return store.read(GOLD, name)

    job.__name__ = name
    job.__doc__ = (
        f"Build {name} with its gap-free surrogate key and replace the stored gold table; declared "
        "NOT NULL columns are checked first.  Returns the stored table."
    )
    return job


fact_track_sales = _fact("fact_track_sales")
fact_customer_purchase_behavior = _fact("fact_customer_purchase_behavior")
fact_track_streaming = _fact("fact_track_streaming")
fact_geographic_sales = _fact("fact_geographic_sales")
fact_employee_sales = _fact("fact_employee_sales")


# --------------------------------------------------------------------- reports
def top_tracks_by_revenue(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` track names with the highest sales revenue (tracks missing from dim_track drop out)."""
    L = _layers(spark, root)
    return reports.top_tracks_by_revenue(L.fact_rows("fact_track_sales"), L.dim("dim_track"), k)


def top_customers_by_ltv(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` customer names ('first last') with the highest lifetime spend."""
    L = _layers(spark, root)
    return reports.top_customers_by_ltv(L.fact_rows("fact_customer_purchase_behavior"), L.dim("dim_customer"), k)


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Track-sales revenue per 'yyyy-MM' month of the sale date, in month order."""
    return reports.monthly_sales_trend(_layers(spark, root).fact_rows("fact_track_sales"))


def top_employees_by_sales(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` employee names credited with the most sales."""
    L = _layers(spark, root)
    return reports.top_employees_by_sales(L.fact_rows("fact_employee_sales"), L.dim("dim_employees"), k)


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoice revenue per customer country (not billing country), largest first."""
    L = _layers(spark, root)
    return reports.revenue_by_country(L.fact_rows("fact_geographic_sales"), L.dim("dim_customer"))


def revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Track-sales revenue and line count per genre name."""
    L = _layers(spark, root)
    return reports.revenue_by_genre(L.fact_rows("fact_track_sales"), L.dim("dim_track"))


def revenue_by_media_type(spark: SparkSession, root: str) -> DataFrame:
    """Track-sales revenue and line count per media type name."""
    L = _layers(spark, root)
    return reports.revenue_by_media_type(L.fact_rows("fact_track_sales"), L.dim("dim_track"))


def revenue_by_album(spark: SparkSession, root: str) -> DataFrame:
    """Track-sales revenue, distinct tracks and line count per album id."""
    L = _layers(spark, root)
    return reports.revenue_by_album(L.fact_rows("fact_track_sales"), L.dim("dim_track"))


def revenue_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Track-sales revenue and line count per artist name, through track and album."""
    L = _layers(spark, root)
    return reports.revenue_by_artist(L.fact_rows("fact_track_sales"), L.dim("dim_track"), L.dim("dim_album_artist"))


def top_tracks_per_genre(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling track ids within each genre, ranked 1..k."""
    L = _layers(spark, root)
    return reports.top_tracks_per_genre(L.fact_rows("fact_track_sales"), L.dim("dim_track"), k)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id: invoices, lifetime spend, first and last purchase dates."""
    return reports.customer_lifetime_value(_layers(spark, root).fact_rows("fact_customer_purchase_behavior"))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend, for marketing segments."""
    return sales_history.customer_rfm_scores(customer_lifetime_value(spark, root))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's invoice revenue grew as late invoices landed."""
    return sales_history.revenue_restatements(_layers(spark, root).bronze_lineage("invoice"))


def track_sales_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Replace the gold table of sold lines with the list price and customer country at
    the time of the sale; returns the stored table."""
    store, layers = _fresh_store(spark, "warehouse"), _layers(spark, root)
    sources = [layers.bronze_lineage(e) for e in ("invoice_line", "invoice", "track", "customer")]
    store.replace(sales_history.track_sales_point_in_time(*sources), GOLD, "track_sales_point_in_time", check=False)
    return store.read(GOLD, "track_sales_point_in_time")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Track sales by year, customer country and genre with every subtotal, for dashboards."""
    layers = _layers(spark, root)
    sales = sales_history.track_sales_point_in_time(*(layers.bronze_lineage(e) for e in ("invoice_line", "invoice", "track", "customer")))
    return sales_history.sales_cube(sales, sales_history.latest_genres(layers.bronze_lineage("track")))


def genre_affinity_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten tracks for each customer of the app, from the three genres in which they own most."""
    invoices, lines = (
        loader.load_with_lineage(spark.read.schema(ENTITIES[e].landed_schema).parquet(f"{root}/landed_app_{e}.parquet"), e) for e in ("invoice", "invoice_line")
    )
    return affinity.genre_affinity(invoices, lines, sales_history.latest_genres(_layers(spark, root).bronze_lineage("track")))


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct purchasing customers, invoices and revenue per calendar month."""
    return reports.monthly_active_customers(_layers(spark, root).fact_rows("fact_customer_purchase_behavior"))


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoice revenue and invoice count per month and customer country."""
    L = _layers(spark, root)
    return reports.monthly_revenue_by_country(L.fact_rows("fact_geographic_sales"), L.dim("dim_customer"))


def revenue_forecast_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each country's invoice revenue in the next three months, beside forecasts of the last twelve made from earlier months."""
    return forecast.revenue_forecast(monthly_revenue_by_country(spark, root))


def employee_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's credited invoices and sales per month."""
    return reports.employee_monthly_sales(_layers(spark, root).fact_rows("fact_employee_sales"))


def revenue_by_billing_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoice revenue by billing country, largest first."""
    return reports.revenue_by_billing_country(_layers(spark, root).dim("dim_invoice"))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Active customers and revenue per first-purchase month and months since."""
    return reports.customer_cohorts(_layers(spark, root).fact_rows("fact_customer_purchase_behavior"))


def customer_churn_monthly(spark: SparkSession, root: str, months: int = 6) -> DataFrame:
    """Per month end and customer country: customers so far, and those whose last purchase is over ``months`` months old."""
    L = _layers(spark, root)
    return reports.customer_churn_monthly(L.fact_rows("fact_customer_purchase_behavior"), L.dim("dim_customer"), months)


def genre_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's revenue and its share of all track sales, per month."""
    L = _layers(spark, root)
    return reports.genre_share_monthly(L.fact_rows("fact_track_sales"), L.dim("dim_track"))


# ------------------------------------------------------------------ contracts
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every declared NOT NULL column of the silver and gold tables,
    over the rows that their jobs would write, surrogate keys included."""
    L = _layers(spark, root)
    frames = [contracts.null_counts(L.dim(name), name) for name in DIMENSIONS if NOT_NULL.get(name)]
    frames += [contracts.null_counts(L.fact(name), name) for name in FACTS]
    return contracts.union_all(frames)


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    """Over-long values of every limited silver column."""
    L = _layers(spark, root)
    return contracts.union_all(
        [contracts.length_violations(L.dim(name), name) for name in DIMENSIONS if name != "dim_invoice_line"]
    )


def composer_limit_widen(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Track rows whose composer exceeds ``n`` characters: the rows a limit of ``n`` blocks."""
    return catalog.composer_limit_widen(_layers(spark, root).dim("dim_track"), n)


def audit_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL declared keys in bronze and silver, no row dropped."""
    L = _layers(spark, root)
    frames = [contracts.audit_primary_key(L.bronze(e), f"bronze_{e}", spec.key) for e, spec in ENTITIES.items()]
    frames += [contracts.audit_primary_key(L.dim(name), name, keys) for name, keys in SILVER_KEYS.items()]
    return contracts.union_all(frames)


def audit_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Child key values with no parent, for every declared reference between bronze tables."""
    L = _layers(spark, root)
    return contracts.audit_foreign_keys([
        (L.bronze(e), column, L.bronze(parent), ENTITIES[parent].key[0], f"{e}.{column}")
        for e, spec in ENTITIES.items()
        for column, parent in spec.references
    ])


# -------------------------------------------------------------------- quality
def invoice_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose stated total disagrees with their lines by more than 0.005, or that lack priced lines."""
    L = _layers(spark, root)
    return quality.invoice_total_reconciliation(L.dim("dim_invoice"), L.dim("dim_invoice_line"))


def redelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed record contents that arrived in two or more files, per entity."""
    return quality.redelivered_rows({e: landing.read_landed(spark, root, e) for e in quality.REDELIVERY_ENTITIES})


def late_invoices(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Loaded invoices that landed more than ``days`` days after their invoice time."""
    return quality.late_invoices(_layers(spark, root).bronze_lineage("invoice"), days)


def lines_landed_after_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Loaded invoice lines that landed after their invoice first landed, with the lag."""
    L = _layers(spark, root)
    return quality.lines_landed_after_invoice(L.bronze_lineage("invoice"), L.bronze_lineage("invoice_line"))


def customers_without_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Loaded customer ids that no loaded invoice refers to."""
    L = _layers(spark, root)
    return quality.ids_without_reference(L.bronze("customer"), "customer_id", L.bronze("invoice"), "customer_id")


def tracks_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Loaded track ids that no loaded invoice line refers to."""
    L = _layers(spark, root)
    return quality.ids_without_reference(L.bronze("track"), "track_id", L.bronze("invoice_line"), "track_id")


def artists_without_albums(spark: SparkSession, root: str) -> DataFrame:
    """Loaded artist ids that no loaded album refers to."""
    L = _layers(spark, root)
    return quality.ids_without_reference(L.bronze("artist"), "artist_id", L.bronze("album"), "artist_id")


# -------------------------------------------------------------------- catalog
def playlist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Memberships and distinct tracks per playlist after the 8-into-1 merge."""
    return catalog.playlist_summary(_layers(spark, root).dim("dim_playlist"))


def playlists_sharing_name(spark: SparkSession, root: str) -> DataFrame:
    """Playlist names held by two or more playlist ids, with the ids."""
    return catalog.playlists_sharing_name(_layers(spark, root).bronze("playlist"))


def merge_playlists_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Playlist memberships with every playlist merged into the lowest id sharing its exact name."""
    L = _layers(spark, root)
    return catalog.merge_playlists_by_name(L.bronze("playlist"), L.bronze("playlist_track"))


def track_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The published catalogue: each track with album title, artist, genre, media type, length and price."""
    L = _layers(spark, root)
    return catalog.track_catalog(L.dim("dim_track"), L.dim("dim_album_artist"))


def tracks_bought_together(spark: SparkSession, root: str, min_invoices: int = 5) -> DataFrame:
    """Pairs of tracks found together on at least ``min_invoices`` invoices."""
    return catalog.tracks_bought_together(_layers(spark, root).dim("dim_invoice_line"), min_invoices)


# ---------------------------------------------------------------- hierarchy
def employee_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """Every employee's direct and indirect managers with the fewest steps."""
    return transitive_closure(_layers(spark, root).dim("dim_employees"), "employee_id", "reports_to")


def manager_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's own credited sales and those of everyone below them."""
    L = _layers(spark, root)
    employees = L.dim("dim_employees").select("employee_id").distinct()
    own = L.fact_rows("fact_employee_sales").groupBy("employee_id").agg(
        money_sum(F.col("total_sales")).alias("_own")
    )
    base = employees.join(own, "employee_id", "left").select(
        "employee_id", F.coalesce("_own", F.lit(0.0)).alias("_own")
    )
    chain = transitive_closure(L.dim("dim_employees"), "employee_id", "reports_to").where(
        F.col("employee_id") != F.col("manager_id")
    )
    below = (
        chain.select("employee_id", "manager_id")
        .join(base, "employee_id", "left")
        .groupBy("manager_id")
        .agg(
            F.count_distinct("employee_id").alias("reports"),
            money_sum(F.col("_own")).alias("_below"),
        )
        .withColumnRenamed("manager_id", "employee_id")
    )
    return base.join(below, "employee_id", "left").select(
        "employee_id",
        F.col("_own").alias("own_sales"),
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        (F.col("_own") + F.coalesce("_below", F.lit(0.0))).alias("team_sales"),
    )


# ---------------------------------------------------------------- sketches
def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct purchasing customers (HyperLogLog++) and exact invoices per month."""
    return approx.approx_distinct_customers_monthly(_layers(spark, root).fact_rows("fact_customer_purchase_behavior"))


def approx_invoice_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of invoice totals within 1/10000 rank error."""
    return approx.approx_quantiles(_layers(spark, root).dim("dim_invoice"), "total")


def heavy_hitter_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks on at least one percent of all invoice lines, with their line counts."""
    return approx.heavy_hitters(_layers(spark, root).dim("dim_invoice_line"), "track_id", 0.01)


# ---------------------------------------------------------- change history
def _feed(entity: str):
    def job(spark: SparkSession, root: str, since: dt.datetime = history.DEFAULT_FEED_SINCE) -> DataFrame:
        rows = _layers(spark, root).bronze_lineage(entity)
        return history.change_feed(rows, ENTITIES[entity].columns, since)

    job.__name__ = f"change_feed_{entity}"
    job.__doc__ = f"Append-only change feed of bronze {entity}: rows from files landed after ``since``."
    return job


change_feed_album = _feed("album")
change_feed_artist = _feed("artist")
change_feed_employee = _feed("employee")
change_feed_genre = _feed("genre")
change_feed_invoice = _feed("invoice")
change_feed_invoice_line = _feed("invoice_line")
change_feed_customer = _feed("customer")
change_feed_media_type = _feed("media_type")
change_feed_playlist = _feed("playlist")
change_feed_playlist_track = _feed("playlist_track")
change_feed_track = _feed("track")


# ------------------------------------------------------------- pipeline runs
def load_pending_all(spark: SparkSession, root: str) -> DataFrame:
    """Load every entity's pending landed files into a fresh bronze layer once;
    per entity: files, loaded rows and rejected rows of this run."""
    return pipeline.load_pending_all(spark, root, _fresh_store(spark, "warehouse"))


def refresh_all_layers(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Load bronze, then replace all seven dimensions and five facts in
    dependency order; report each written table's row count."""
    store = _fresh_store(spark, "warehouse")
    pipeline.load_pending_all(spark, root, store)
    return pipeline.refresh_all(store, as_of)


def landing_to_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Landed invoice and line files through bronze, silver and gold to the
    monthly sales trend, all persisted in a fresh warehouse."""
    return pipeline.landing_to_monthly_trend(spark, root, _fresh_store(spark, "warehouse"))


def warehouse_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring one kept warehouse up to date three times, as files land: those before 2024, before 2025, and all.

    ``warehouse`` is its folder, by default a fresh one.  Every run loads only what the
    warehouse lacks.  Returns each run's row counts before and after, by table.
    """
    runs = []
    for run, before in enumerate((dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1), None), 1):
        store = TableStore(spark, warehouse) if warehouse else _fresh_store(spark, "warehouse")
        warehouse = store.root
        counts = pipeline.update_warehouse(spark, root, store, before)
        runs.append(counts.select(F.lit(run).cast("bigint").alias("run"), "*"))
    return contracts.union_all(runs)


def create_fact_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create two facts as new tables, then try again with fewer files, which must change nothing."""
    store, out = _fresh_store(spark, "warehouse"), []
    for attempt, before in enumerate((None, dt.datetime(2025, 1, 1)), 1):
        layers = _layers(spark, root, before=before)
        for name in ("fact_track_sales", "fact_customer_purchase_behavior"):
            created = store.create_once(lambda n=name, L=layers: L.fact(n), GOLD, name)
            out.append((name, attempt, created, store.read(GOLD, name).count()))
    return spark.createDataFrame(out, "table_name string, attempt bigint, created boolean, row_count bigint")


def compact_bronze_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load every month of landed files as a load of its own, then fold the loads of each table into few files."""
    store = _fresh_store(spark, "warehouse")

    def load_and_fold(entity: str) -> tuple[str, int, int, int, int]:
        landed = landing.read_landed(spark, root, entity)
        ledger = pipeline.load_pending(landed, entity, store, "backlog", parts=F.date_format("landed_at", "yyyy-MM"))
        loads, before = ledger.select(pipeline.LOAD_ID).distinct().count(), pipeline.data_files(store, entity)
        pipeline.fold_loads(store, entity)
        return entity, loads, pipeline.bronze(store, entity).count(), before, pipeline.data_files(store, entity)

    rows = pipeline.run_concurrently({e: (lambda e=e: load_and_fold(e)) for e in ENTITIES})
    return spark.createDataFrame(list(rows.values()), "entity string, loads bigint, row_count bigint, files_before bigint, files_after bigint")


# ------------------------------------------------------------ feed consumers
def _follow(
    spark: SparkSession, root: str, entity: str, consumers, since: dict[str, dt.datetime] | None = None, replay: bool = False
) -> TableStore:
    """Load an entity's landed files in two loads, the earlier half of the landing time first.

    After each load the consumers run until they have seen it; the second run resumes
    where the first one stopped.  ``consumers(store)`` maps names to merge functions.
    With ``replay`` the last load is delivered once more, which changes nothing.
    """
    store = _fresh_store(spark, "warehouse")
    landed, start = landing.read_landed(spark, root, entity), since or {}
    first, last = landed.agg(F.min("landed_at"), F.max("landed_at")).first()
    parts = [landed]
    if first != last:
        middle = ntz_literal(first + (last - first) / 2)
        parts = [landed.where(F.col("landed_at") <= middle), landed.where(F.col("landed_at") > middle)]
    merges = consumers(store)
    for part in parts:
        load_id = pipeline.new_load_id()
        pipeline.load_pending(part, entity, store, load_id)
        running = [feeds.start_consumer(store, entity, n, m, start.get(n), available_now=True) for n, m in merges.items()]
        for query in running:
            query.awaitTermination()
    again = feeds.loaded_rows(store, entity, [load_id]) if replay else None
    if again is not None:
        for merge in merges.values():
            merge(again)
    return store


def _current_state(spark: SparkSession, root: str, entity: str, key: str) -> DataFrame:
    table, columns = f"{entity}_current", ENTITIES[entity].columns
    store = _follow(spark, root, entity, lambda s: {table: feeds.merge_latest(s, SILVER, table, key, columns)})
    stored = store.read(SILVER, table)
    stored = pipeline.bronze(store, entity).limit(0) if stored is None else stored
    return stored.select(*columns, F.col("landed_at").alias("updated_at"))


def customer_current(spark: SparkSession, root: str) -> DataFrame:
    """Upsert loaded customer rows into a current-state table: the latest
    arrived version of each customer id."""
    return _current_state(spark, root, "customer", "customer_id")


def track_current(spark: SparkSession, root: str) -> DataFrame:
    """Upsert loaded track rows into a current-state table: the latest arrived
    version of each track id."""
    return _current_state(spark, root, "track", "track_id")


def customer_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct consecutive version of each customer with its validity
    interval; each load adds new versions and closes the previous ones."""
    table, columns = "customer_versions", ENTITIES["customer"].columns
    store = _follow(spark, root, "customer", lambda s: {table: feeds.merge_versions(s, SILVER, table, "customer_id", columns)})
    stored = store.read(SILVER, table)
    if stored is None:
        at = F.col("landed_at")
        return pipeline.bronze(store, "customer").limit(0).select(*columns, at.alias("valid_from"), at.alias("valid_to"), F.lit(True).alias("is_current"))
    return stored.select(*columns, "valid_from", "valid_to", "is_current")


def _incremental_dimension(spark: SparkSession, root: str, entity: str, key: str, shape) -> DataFrame:
    table = f"dim_{entity}"
    store = _follow(spark, root, entity, lambda s: {table: feeds.merge_distinct(s, SILVER, table, key, shape)}, replay=True)
    stored = store.read(SILVER, table)
    return shape(pipeline.bronze(store, entity)).limit(0) if stored is None else stored.drop(feeds.BUCKET)


def incremental_dim_invoice_line(spark: SparkSession, root: str) -> DataFrame:
    """Maintain dim_invoice_line by merging newly loaded rows, not rebuilding."""
    return _incremental_dimension(spark, root, "invoice_line", "invoice_line_id", silver.invoice_line_rows)


def incremental_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Maintain dim_customer by merging newly loaded rows, not rebuilding."""
    return _incremental_dimension(spark, root, "customer", "customer_id", silver.clean_customer)


def _waves(spark: SparkSession, root: str, entities: tuple[str, ...], waves: int = 3):
    """Load entities in order of landing time, each wave a span of equal length; yields a newly opened warehouse and the load after each."""
    landed = {e: landing.read_landed(spark, root, e) for e in entities}
    first, last = contracts.union_all([t.select("landed_at") for t in landed.values()]).agg(F.min("landed_at"), F.max("landed_at")).first()
    path = work_dir(spark, "warehouse")
    for wave in range(waves):
        part, load_id = landed, pipeline.new_load_id()
        if first is not None:
            ends = [ntz_literal(first + (last - first) * (wave + i) / waves) for i in (0, 1)]
            after = F.col("landed_at") > ends[0] if wave else F.lit(True)
            until = F.col("landed_at") <= ends[1] if wave < waves - 1 else F.lit(True)
            part = {e: t.where(after & until) for e, t in landed.items()}
        store = TableStore(spark, path)
        pipeline.run_concurrently({e: (lambda e=e: pipeline.load_pending(part[e], e, store, load_id)) for e in entities})
        yield store, load_id


def incremental_fact_track_sales(spark: SparkSession, root: str) -> DataFrame:
    """Keep the track-sales fact up to date through three loads of invoices and lines instead of rebuilding it.

    Every refresh resumes from the loads stored with the fact; the last load is delivered
    once more, which changes nothing.  Returns the kept fact.
    """
    for store, load_id in _waves(spark, root, ("invoice", "invoice_line")):
        kept_sales.refresh(store)
    kept_sales.refresh(store, again=[load_id])
    return kept_sales.track_sales(store)


def kept_foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Keep the list of key values without a parent up to date through two loads of all tables, counting only new rows."""
    for store, _ in _waves(spark, root, tuple(ENTITIES), waves=2):
        orphans.refresh(store)
    return orphans.orphans(store)


# Start offsets of the two independent invoice-feed consumers.
INVOICE_FEED_CONSUMERS = {"a": dt.datetime(2024, 1, 1), "b": dt.datetime(2025, 1, 1)}


def consume_invoice_feed(spark: SparkSession, root: str) -> DataFrame:
    """Two consumers copy the invoice change feed into their own sinks, each
    advancing its own offset only after a successful write."""
    columns = ["invoice_id", "total", "file_name", "landed_at"]
    store = _follow(
        spark, root, "invoice", lambda s: {n: feeds.copy_rows(s, "sinks", n, columns) for n in INVOICE_FEED_CONSUMERS}, INVOICE_FEED_CONSUMERS
    )
    out = []
    for name in INVOICE_FEED_CONSUMERS:
        stored = store.read("sinks", name)
        stored = pipeline.bronze(store, "invoice").limit(0) if stored is None else stored
        out.append(stored.select(F.lit(name).alias("consumer"), *columns))
    return contracts.union_all(out)


def _published_totals(spark: SparkSession, root: str, entity: str, table: str, columns: list[str], total, add_up) -> DataFrame:
    store = _follow(spark, root, entity, lambda s: {table: feeds.merge_totals(s, GOLD, table, columns[0], columns, total, add_up)})
    stored = store.read(GOLD, table)
    return add_up(total(pipeline.bronze(store, entity).limit(0), [])) if stored is None else stored


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoice revenue, published anew as invoices are loaded, each
    invoice id counted at its first arrival only."""
    columns = ["invoice_id", "invoice_date", "total"]
    return _published_totals(spark, root, "invoice", "monthly_revenue", columns, feeds.monthly_revenue, feeds.add_monthly_revenue)


def stream_track_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Line and unit counts per track, published anew as invoice lines are
    loaded, each line id counted at its first arrival only."""
    columns = ["invoice_line_id", "track_id", "quantity"]
    return _published_totals(spark, root, "invoice_line", "track_line_counts", columns, feeds.track_lines, feeds.add_track_lines)


# ------------------------------------------------------------ recommendations
def track_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-k unbought tracks per customer, by popularity and an implicit-feedback ALS model
    trained on all purchases: customer_id, rank, track_id, score."""
    L = _layers(spark, root)
    bought = recommend.purchases(L.dim("dim_invoice_line"), L.dim("dim_invoice")).checkpoint(eager=True)
    model = recommend.train(bought)
    return recommend.recommend(model, bought, k)


def track_recommendations_eval(spark: SparkSession, root: str) -> DataFrame:
    """Held-out hit rate at ten of the recommender and of a popularity list, per cohort month."""
    L = _layers(spark, root)
    return recommend.held_out_hit_rates(L.dim("dim_invoice_line"), L.dim("dim_invoice"))
