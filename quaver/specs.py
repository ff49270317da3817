"""Declarative table specifications for the store's bronze, silver and gold tables.

Every landed entity has one spec: its fields in file order, the type each text
field converts to, and the character limit a text field may not exceed.  The
same specs drive the typed bronze loads, the reject listing, the table audits
and the pre-write contract checks, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructType

# Field kinds.  ``id`` fields arrive already typed as 64-bit integers; the others
# arrive as raw text and are converted at load time.
ID = "id"
INT = "int"
DEC = "dec"
TIME = "time"
TEXT = "text"

SPARK_TYPES = {ID: "bigint", INT: "bigint", DEC: "double", TIME: "timestamp_ntz", TEXT: "string"}

# Lineage columns every landed table ends with.
LINEAGE = ("file_name", "file_row", "landed_at")


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    limit: int | None = None

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Entity:
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    references: tuple[tuple[str, str], ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def landed_table(self) -> str:
        return f"landed_{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def landed_schema(self) -> str:
        """DDL of the landed table: ids as integers, every other field as text,
        then the lineage columns."""
        cols = [f"`{f.name}` {'bigint' if f.kind == ID else 'string'}" for f in self.fields]
        return ", ".join(cols + ["file_name string", "file_row bigint", "landed_at timestamp_ntz"])

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def with_limit(self, column: str, limit: int | None) -> "Entity":
        """Return a copy with one text limit changed (used to widen a column)."""
        fields = tuple(Field(f.name, f.kind, limit) if f.name == column else f for f in self.fields)
        return Entity(self.name, fields, self.key, self.references)

    def for_text_ids(self, landed: StructType) -> "Entity":
        """Return a copy that converts ids too where the landed records hold them as text."""
        text = {f.name for f in landed if isinstance(f.dataType, StringType)}
        fields = tuple(Field(f.name, INT) if f.kind == ID and f.name in text else f for f in self.fields)
        return Entity(self.name, fields, self.key, self.references)

    def with_kind(self, column: str, kind: str) -> "Entity":
        fields = tuple(Field(f.name, kind, f.limit) if f.name == column else f for f in self.fields)
        return Entity(self.name, fields, self.key, self.references)


def _t(name: str, limit: int | None = None) -> Field:
    return Field(name, TEXT, limit)


# Bronze entities in the order the landing area is loaded.  Limits are the
# declared VARCHAR lengths of the bronze tables; None means unlimited.
ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (
        Entity("artist", (Field("artist_id", ID), _t("name", 100)), ("artist_id",)),
        Entity(
            "album",
            (Field("album_id", ID), _t("title", 300), Field("artist_id", ID)),
            ("album_id",),
            (("artist_id", "artist"),),
        ),
        Entity("genre", (Field("genre_id", ID), _t("name", 200)), ("genre_id",)),
        Entity("media_type", (Field("media_type_id", ID), _t("name", 500)), ("media_type_id",)),
        Entity(
            "track",
            (
                Field("track_id", ID),
                _t("name"),
                Field("album_id", ID),
                Field("media_type_id", ID),
                Field("genre_id", ID),
                _t("composer"),
                Field("milliseconds", INT),
                Field("bytes", INT),
                Field("unit_price", DEC),
            ),
            ("track_id",),
            (("album_id", "album"), ("media_type_id", "media_type"), ("genre_id", "genre")),
        ),
        Entity("playlist", (Field("playlist_id", ID), _t("playlist_name", 500)), ("playlist_id",)),
        Entity(
            "playlist_track",
            (Field("playlist_id", ID), Field("track_id", ID)),
            ("playlist_id", "track_id"),
            (("playlist_id", "playlist"), ("track_id", "track")),
        ),
        Entity(
            "employee",
            (
                Field("employee_id", ID),
                _t("last_name", 200),
                _t("first_name", 200),
                _t("title", 300),
                Field("reports_to", ID),
                Field("birth_date", TIME),
                Field("hire_date", TIME),
                _t("address", 300),
                _t("city", 100),
                _t("state", 100),
                _t("country", 100),
                _t("postal_code", 100),
                _t("phone", 50),
                _t("fax", 50),
                _t("email", 100),
            ),
            ("employee_id",),
            (("reports_to", "employee"),),
        ),
        Entity(
            "customer",
            (
                Field("customer_id", ID),
                _t("first_name", 100),
                _t("last_name", 100),
                _t("company", 300),
                _t("address", 300),
                _t("city"),
                _t("state"),
                _t("country"),
                _t("postal_code", 20),
                _t("phone", 50),
                _t("fax", 50),
                _t("email", 100),
                Field("support_rep_id", ID),
            ),
            ("customer_id",),
            (("support_rep_id", "employee"),),
        ),
        Entity(
            "invoice",
            (
                Field("invoice_id", ID),
                Field("customer_id", ID),
                Field("invoice_date", TIME),
                _t("billing_address", 700),
                _t("billing_city", 500),
                _t("billing_state", 500),
                _t("billing_country", 500),
                _t("billing_postal_code"),
                Field("total", DEC),
            ),
            ("invoice_id",),
            (("customer_id", "customer"),),
        ),
        Entity(
            "invoice_line",
            (
                Field("invoice_line_id", ID),
                Field("invoice_id", ID),
                Field("track_id", ID),
                Field("unit_price", DEC),
                Field("quantity", INT),
            ),
            ("invoice_line_id",),
            (("invoice_id", "invoice"), ("track_id", "track")),
        ),
    )
}

# The landing pattern a file name must match to be loaded.
LOAD_SUFFIX = ".csv"
DEFAULT_LOAD_PATTERN = ".*[.]csv"
# Entities whose original definition loads every file, partial uploads included.
LOAD_ANY_FILE = ("genre", "media_type", "playlist", "playlist_track", "invoice", "invoice_line")


def declared_pattern(entity: str) -> str:
    """The file pattern of the entity's original load definition."""
    return ".*" if entity in LOAD_ANY_FILE else DEFAULT_LOAD_PATTERN


# Silver column limits (declared VARCHAR lengths), checked before each write.
SILVER_LIMITS: dict[str, dict[str, int]] = {
    "dim_album_artist": {"title": 300, "artist_name": 200},
    "dim_playlist": {"name": 300},
    "dim_track": {"name": 300, "composer": 500, "media_type_name": 100, "genre_name": 100},
    "dim_customer": {
        "first_name": 200,
        "last_name": 200,
        "address": 300,
        "city": 200,
        "state": 100,
        "country": 50,
        "postal_code": 100,
        "phone": 100,
        "email": 100,
    },
    "dim_employees": {
        "first_name": 100,
        "last_name": 100,
        "title": 300,
        "address": 300,
        "city": 100,
        "state": 100,
        "country": 100,
        "postal_code": 100,
        "phone": 40,
        "email": 100,
    },
    "dim_invoice": {
        "billing_address": 300,
        "billing_city": 100,
        "billing_state": 100,
        "billing_country": 100,
        "billing_postal_code": 100,
    },
    "dim_invoice_line": {},
}


def widened(limits: dict[str, dict[str, int]], table: str, column: str, n: int) -> dict[str, dict[str, int]]:
    """A copy of ``limits`` with one column's limit raised to ``n``.

    Widening only relaxes the check for the next build; rows already stored
    are not touched, and rows the old limit blocked load on the next build.
    """
    if n < limits[table][column]:
        raise ValueError(f"{table}.{column}: {n} is narrower than {limits[table][column]}")
    out = {t: dict(cols) for t, cols in limits.items()}
    out[table][column] = n
    return out


# Columns the silver and gold tables declare NOT NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "dim_album_artist": ("album_id",),
    "dim_playlist": ("playlist_id", "track_id"),
    "dim_track": ("track_id",),
    "dim_customer": (),
    "dim_employees": (),
    "dim_invoice": (),
    "dim_invoice_line": (),
    "fact_track_sales": ("sale_id", "invoice_line_id", "invoice_id", "track_id"),
    "fact_customer_purchase_behavior": ("purchase_id", "customer_id", "invoice_id"),
    "fact_track_streaming": ("stream_id", "playlist_id", "track_id"),
    "fact_geographic_sales": ("sale_id", "invoice_id", "customer_id"),
    "fact_employee_sales": ("sale_id", "employee_id", "invoice_id"),
}

# Primary key of each silver dimension, as declared (informational only).
SILVER_KEYS: dict[str, tuple[str, ...]] = {
    "dim_album_artist": ("album_id",),
    "dim_playlist": ("playlist_id",),
    "dim_track": ("track_id",),
    "dim_customer": ("customer_id",),
    "dim_employees": ("employee_id",),
    "dim_invoice": ("invoice_id",),
    "dim_invoice_line": ("invoice_line_id",),
}
