"""Repair of rejected records whose values are right but written differently.

A price with a decimal comma, a date without a time and a track length in minutes and
seconds are rewritten to the form that the load expects.  A record that then loads goes
to bronze as part of a load of its own; the entry of that load in the ledger moves it
out of the rejects at the same moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaver.functions.text import TRIM_CHARS, ntz_literal
from quaver.operators import load as loader
from quaver.plans.pipeline import LOAD_ID, REPAIR, new_load_id, rejected
from quaver.sources.tables import BRONZE, LEDGER, TableStore
from quaver.specs import DEC, LINEAGE, TIME

COMMA_DECIMAL = "^(-?[0-9]+),([0-9]+)$"
DAY_FIRST_DATE = "^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
MINUTES_SECONDS = "^([0-9]+):([0-5][0-9])$"
#: Fields that hold a length in milliseconds.
DURATIONS = {("track", "milliseconds")}


def _rewritten(entity: str, name: str, kind: str) -> Column:
    """The field in the form that the load converts; as it is if it has none of the known forms."""
    raw = F.col(name)
    text = F.btrim(raw, F.lit(TRIM_CHARS))
    if kind == DEC:
        return F.when(text.rlike(COMMA_DECIMAL), F.regexp_replace(text, COMMA_DECIMAL, "$1.$2")).otherwise(raw)
    if kind == TIME:
        return F.when(text.rlike(DAY_FIRST_DATE), F.regexp_replace(text, DAY_FIRST_DATE, "$3-$2-$1 00:00:00")).otherwise(raw)
    if (entity, name) in DURATIONS:
        minutes, seconds = (F.regexp_extract(text, MINUTES_SECONDS, i).try_cast("decimal(30,0)") for i in (1, 2))
        return F.when(text.rlike(MINUTES_SECONDS), F.coalesce(((minutes * 60 + seconds) * 1000).cast("string"), raw)).otherwise(raw)
    return raw


def repair_rejects(landed: DataFrame, entity: str, store: TableStore) -> DataFrame:
    """Load the rejected records of ``entity`` that a known rewriting repairs.

    ``landed`` holds the landed records; only rejected ones are checked again.  Returns one
    row for each: ``entity``, ``file_name``, ``file_row``, ``repaired``, and ``column_name``
    and ``reason`` of the first field that still fails, null if none does.  Repaired records
    are no rejects any more, so a second run finds nothing to add.
    """
    spec = loader.profile_spec(entity).for_text_ids(landed.schema)
    refused = rejected(store, entity)
    if refused is None:
        refused = landed.select("file_name", "landed_at", "file_row").limit(0)
    again = landed.join(refused, ["file_name", "landed_at", "file_row"], "left_semi")
    again = again.select(*(_rewritten(entity, f.name, f.kind).alias(f.name) for f in spec.fields), *LINEAGE)
    checked = loader.check_records(again, spec).checkpoint()
    repaired = F.col(loader.REJECT_REASON).isNull()
    load_id, now = new_load_id(REPAIR), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = checked.where(repaired)
    if not rows.isEmpty():
        rows = rows.select(*spec.columns, *LINEAGE, ntz_literal(now).alias("loaded_at"), F.lit(load_id).alias(LOAD_ID))
        store.write_partition(rows, BRONZE, entity, LOAD_ID)
        # The records were landed and marked by an earlier load; here they only change sides.
        moved = rows.groupBy("file_name", "landed_at", LOAD_ID).agg(F.count("*").alias("loaded_rows")).select(
            F.lit(entity).alias("entity"), "file_name", F.lit(0).cast("bigint").alias("landed_rows"), "loaded_rows",
            (-F.col("loaded_rows")).alias("rejected_rows"), "landed_at", F.lit(0).cast("bigint").alias("records_mark"), LOAD_ID,
        )
        store.write_partition(moved, LEDGER, entity, LOAD_ID)
    return checked.select(
        F.lit(entity).alias("entity"), "file_name", "file_row", repaired.alias("repaired"),
        F.col(loader.REJECT_COLUMN).alias("column_name"), F.col(loader.REJECT_REASON).alias("reason"),
    )
