"""Wiring of the medallion layers over one landing area.

``Layers`` builds every bronze, silver and gold DataFrame lazily from the
landed tables and memoises each one, so a job that needs several tables plans
each of them once.  Nothing is computed until a job acts on a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.functions.text import ntz_literal
from quaver.operators import load as loader
from quaver.plans import gold, silver
from quaver.sources.landed import read_landed


class Layers:
    def __init__(self, spark: SparkSession, landed_root: str, profile: str = loader.CLEAN, as_of: dt.date | None = None, before: dt.datetime | None = None):
        """``before`` leaves out files that landed at that time or later."""
        self.spark = spark
        self.root = landed_root
        self.profile = profile
        self.as_of = as_of
        self.before = before
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # landing and bronze ---------------------------------------------------
    def landed(self, entity: str) -> DataFrame:
        def read() -> DataFrame:
            rows = read_landed(self.spark, self.root, entity)
            return rows if self.before is None else rows.where(F.col("landed_at") < ntz_literal(self.before))

        return self._get(f"landed:{entity}", read)

    def bronze(self, entity: str) -> DataFrame:
        """Typed rows the load of ``entity`` keeps (no lineage columns)."""
        return self._get(f"bronze:{entity}", lambda: loader.load_entity(self.landed(entity), entity, self.profile))

    def bronze_lineage(self, entity: str) -> DataFrame:
        """Loaded rows with file_name, file_row and landed_at."""
        return self._get(
            f"lineage:{entity}", lambda: loader.load_with_lineage(self.landed(entity), entity, self.profile)
        )

    # silver ----------------------------------------------------------------
    def dim(self, name: str) -> DataFrame:
        builders = {
            "dim_album_artist": lambda: silver.dim_album_artist(self.bronze("album"), self.bronze("artist")),
            "dim_playlist": lambda: silver.dim_playlist(self.bronze("playlist"), self.bronze("playlist_track")),
            "dim_track": lambda: silver.dim_track(self.bronze("track"), self.bronze("media_type"), self.bronze("genre")),
            "dim_customer": lambda: silver.dim_customer(self.bronze("customer")),
            "dim_employees": lambda: silver.dim_employees(self.bronze("employee")),
            "dim_invoice": lambda: silver.dim_invoice(self.bronze("invoice")),
            "dim_invoice_line": lambda: silver.dim_invoice_line(self.bronze("invoice_line")),
        }
        return self._get(name, builders[name])

    # gold ------------------------------------------------------------------
    def fact_rows(self, name: str) -> DataFrame:
        """Fact rows without the surrogate key, for reports that do not need it."""
        builders = {
            "fact_track_sales": lambda: gold.track_sales_rows(self.dim("dim_invoice_line"), self.dim("dim_invoice")),
            "fact_customer_purchase_behavior": lambda: self.dim("dim_invoice").selectExpr(
                "customer_id", "invoice_id", "total AS total_spent", "invoice_date AS transaction_date"
            ),
            "fact_geographic_sales": lambda: self.dim("dim_invoice").selectExpr(
                "invoice_id", "customer_id", "total AS invoice_amount", "invoice_date AS sale_date"
            ),
            "fact_employee_sales": lambda: gold.employee_sales_rows(
                self.dim("dim_customer"), self.dim("dim_invoice"), self.dim("dim_employees")
            ),
            "fact_track_streaming": lambda: gold.track_streaming_rows(self.dim("dim_playlist"), self.as_of),
        }
        return self._get(f"rows:{name}", builders[name])

    def fact(self, name: str) -> DataFrame:
        builders = {
            "fact_track_sales": lambda: gold.fact_track_sales(self.dim("dim_invoice_line"), self.dim("dim_invoice")),
            "fact_customer_purchase_behavior": lambda: gold.fact_customer_purchase_behavior(self.dim("dim_invoice")),
            "fact_track_streaming": lambda: gold.fact_track_streaming(self.dim("dim_playlist"), self.as_of),
            "fact_geographic_sales": lambda: gold.fact_geographic_sales(self.dim("dim_invoice")),
            "fact_employee_sales": lambda: gold.fact_employee_sales(
                self.dim("dim_customer"), self.dim("dim_invoice"), self.dim("dim_employees")
            ),
        }
        return self._get(name, builders[name])


DIMENSIONS = (
    "dim_album_artist",
    "dim_playlist",
    "dim_track",
    "dim_customer",
    "dim_employees",
    "dim_invoice",
    "dim_invoice_line",
)
FACTS = (
    "fact_track_sales",
    "fact_customer_purchase_behavior",
    "fact_track_streaming",
    "fact_geographic_sales",
    "fact_employee_sales",
)
