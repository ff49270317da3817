"""Typed bronze loads: landed text records -> typed rows plus rejects.

A load reads the records of '.csv' files only, trims every text field, maps
the null tokens to NULL, converts each field to its declared type and checks
its character limit.  A record loads when every non-null field converts and no
text is too long; otherwise it is rejected with the first failing field (in
file order) and the reason ('type' or 'length').

Rows are validated explicitly with ``try_cast`` and patterns instead of the CSV
reader's DROPMALFORMED mode, whose result depends on which columns a query
happens to read.  Everything is a single narrow projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaver.functions.text import clean_sql, column_sql, convert_sql, passes_sql
from quaver.specs import ENTITIES, ID, INT, LINEAGE, TEXT, Entity
from quaver.sources.landed import loadable

CLEAN = "clean"
LITERAL = "literal"

REJECT_COLUMN = "_reject_column"
REJECT_REASON = "_reject_reason"


def profile_spec(entity: str, profile: str = CLEAN) -> Entity:
    """The entity's spec under a load profile.

    ``clean`` (the default) loads the billing postal code as text.  ``literal``
    keeps the declared bronze definitions as they stand: the invoice postal code
    is an integer, which rejects codes with letters and drops leading zeros.
    """
    spec = ENTITIES[entity]
    if profile == LITERAL and entity == "invoice":
        spec = spec.with_kind("billing_postal_code", INT)
    elif profile not in (CLEAN, LITERAL):
        raise ValueError(f"unknown profile {profile!r}")
    return spec


def bind_literal_employee(landed: DataFrame) -> DataFrame:
    """Bind employee fields by the declared column order, which lists the first
    name before the last name while the files carry the last name first."""
    return landed.select(
        *[
            F.col("last_name").alias("first_name")
            if c == "first_name"
            else F.col("first_name").alias("last_name")
            if c == "last_name"
            else F.col(c)
            for c in landed.columns
        ]
    )


def _failure_sql(cleaned: str, converted: str, kind: str, limit: int | None) -> str | None:
    if kind == ID:
        return None
    if kind == TEXT:
        if limit is None:
            return None
        return f"CASE WHEN char_length({cleaned}) > {int(limit)} THEN 'length' END"
    return f"CASE WHEN {cleaned} IS NOT NULL AND {converted} IS NULL THEN 'type' END"


def check_records(landed: DataFrame, spec: Entity, only_loadable: bool = True) -> DataFrame:
    """Converted fields, the lineage columns and the first failure (NULL if none).

    The result has the spec's columns (typed), ``file_name``, ``file_row``,
    ``landed_at``, and the two reject columns.  The text fields are cleaned in
    one projection; the next converts them and searches the first failing
    field, which only runs for records that fail.  Spark collapses both into
    one codegen stage with the cleaned text shared.
    """
    src = loadable(landed) if only_loadable else landed
    cleaned = src.selectExpr(
        *[f"`{f.name}`" if f.kind == ID else f"{clean_sql(column_sql(f.name))} AS `{f.name}`" for f in spec.fields],
        *LINEAGE,
    )
    fails = []
    ok = []
    for f in spec.fields:
        if f.kind == ID:
            continue
        name = f"`{f.name}`"
        conv = convert_sql(name, f.kind)
        fail = _failure_sql(name, conv, f.kind, f.limit)
        if fail is not None:
            fails.append(
                f"CASE WHEN ({fail}) IS NOT NULL THEN named_struct('c', '{f.name}', 'r', {fail}) END"
            )
            if f.kind == TEXT:
                ok.append(f"({name} IS NULL OR char_length({name}) <= {int(f.limit)})")
            else:
                ok.append(f"({name} IS NULL OR {conv} IS NOT NULL)")
    first = f"coalesce({', '.join(fails + ['CAST(NULL AS STRUCT<c: STRING, r: STRING>)'])})"
    gate = " AND ".join(ok) or "TRUE"
    typed = cleaned.selectExpr(
        *[f"CAST({convert_sql(f'`{f.name}`', f.kind)} AS {f.spark_type}) AS `{f.name}`" for f in spec.fields],
        *LINEAGE,
        f"CASE WHEN NOT ({gate}) THEN {first} END AS _first",
    )
    return typed.select(
        *spec.columns,
        *LINEAGE,
        F.col("_first.c").alias(REJECT_COLUMN),
        F.col("_first.r").alias(REJECT_REASON),
    )


def record_passes(spec: Entity) -> Column:
    """Whether a raw landed record loads under ``spec`` (one pattern per field)."""
    checks = [passes_sql(column_sql(f.name), f.kind, f.limit) for f in spec.fields]
    checks = [c for c in checks if c is not None]
    return F.expr(" AND ".join(checks) if checks else "TRUE")


def passing_records(landed: DataFrame, spec: Entity) -> DataFrame:
    """The records that load under ``spec``, typed, with the lineage columns."""
    return landed.where(record_passes(spec)).selectExpr(
        *[
            f"`{f.name}`"
            if f.kind == ID
            else f"CAST({convert_sql(clean_sql(column_sql(f.name)), f.kind)} AS {f.spark_type}) AS `{f.name}`"
            for f in spec.fields
        ],
        *LINEAGE,
    )


def failing_records(landed: DataFrame, spec: Entity) -> DataFrame:
    """The records that do not load under ``spec``, as :func:`check_records` returns them.

    Records that pass the cheap raw-text check are dropped first, so the
    search for the first failing field runs on rejected records only.
    """
    return check_records(landed.where(~record_passes(spec)), spec, only_loadable=False)


def load_with_lineage(landed: DataFrame, entity: str, profile: str = CLEAN) -> DataFrame:
    """Loaded rows of one entity, typed, with file_name, file_row and landed_at.

    Loading needs only whether a record passes, so the filter is a conjunction
    of per-field checks on the raw text (one pattern per field in the common
    case); cleaning and conversion then run once, on passing records only.
    The first failing field is worked out only for the reject listing.
    """
    spec = profile_spec(entity, profile)
    if profile == LITERAL and entity == "employee":
        landed = bind_literal_employee(landed)
    return passing_records(loadable(landed), spec)


def load_entity(landed: DataFrame, entity: str, profile: str = CLEAN) -> DataFrame:
    """The typed bronze rows of one entity: one row per loaded landed record."""
    spec = profile_spec(entity, profile)
    return load_with_lineage(landed, entity, profile).select(*spec.columns)


def load_track_with_lineage(landed: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Bronze track rows with source file, record number and the load's start time.

    ``load_time`` defaults to the query's local timestamp, which Spark fixes once
    per query, so one load run stamps one value.
    """
    stamp = load_time if load_time is not None else F.localtimestamp()
    spec = ENTITIES["track"]
    return load_with_lineage(landed, "track").select(
        *spec.columns,
        F.col("file_name").alias("source_file_name"),
        F.col("file_row").alias("source_file_row_number"),
        stamp.cast("timestamp_ntz").alias("ingestion_timestamp"),
    )


def rejects(landed: DataFrame, entity: str) -> DataFrame:
    """Rejected records of one entity: entity, file_name, file_row, column_name, reason."""
    return failing_records(loadable(landed), profile_spec(entity)).select(
        F.lit(entity).alias("entity"),
        "file_name",
        "file_row",
        F.col(REJECT_COLUMN).alias("column_name"),
        F.col(REJECT_REASON).alias("reason"),
    )


def load_outcomes(landed: DataFrame, entity: str) -> DataFrame:
    """Per landed file of one entity: landed, loaded and rejected record counts.

    Only whether each record loads matters here, so the cheap raw-text check
    is all that runs per record.
    """
    spec = profile_spec(entity)
    ok = record_passes(spec)
    is_csv = F.col("file_name").endswith(".csv")
    return landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(is_csv & ok).alias("loaded_rows"),
        F.count_if(is_csv & ~ok).alias("rejected_rows"),
        F.max("landed_at").alias("landed_at"),
    ).select(
        F.lit(entity).alias("entity"),
        "file_name",
        "landed_rows",
        "loaded_rows",
        "rejected_rows",
        (~F.col("file_name").endswith(".csv")).alias("skipped"),
        "landed_at",
    )
