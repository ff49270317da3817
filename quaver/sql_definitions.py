"""Plain-SQL statements of what the jobs return, written for DuckDB.

Each constant is one SELECT over the landed tables (registered as views named
``landed_<entity>``) and states, independently of the Spark code, the rows a
job must produce.  The test suite runs these statements with DuckDB and
compares them with the Spark jobs.  Jobs whose output is approximate or open
(sketches, previews, load-time stamps) have no statement.

Money sums are taken over DECIMAL(38,10) and cast back to DOUBLE, as the jobs
do, so results do not depend on summation order.
"""

from __future__ import annotations

# Characters trimmed from both ends of every landed text field.
_WS = "' ' || chr(9) || chr(10) || chr(13)"
_TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"

# Field lists of the landed entities in file order: (name, kind, limit).
# kinds: id (already an integer), int, dec, time, text.
ENTITY_FIELDS = {
    "artist": [("artist_id", "id"), ("name", "text", 100)],
    "album": [("album_id", "id"), ("title", "text", 300), ("artist_id", "id")],
    "genre": [("genre_id", "id"), ("name", "text", 200)],
    "media_type": [("media_type_id", "id"), ("name", "text", 500)],
    "track": [
        ("track_id", "id"), ("name", "text"), ("album_id", "id"), ("media_type_id", "id"), ("genre_id", "id"),
        ("composer", "text"), ("milliseconds", "int"), ("bytes", "int"), ("unit_price", "dec"),
    ],
    "playlist": [("playlist_id", "id"), ("playlist_name", "text", 500)],
    "playlist_track": [("playlist_id", "id"), ("track_id", "id")],
    "employee": [
        ("employee_id", "id"), ("last_name", "text", 200), ("first_name", "text", 200), ("title", "text", 300),
        ("reports_to", "id"), ("birth_date", "time"), ("hire_date", "time"), ("address", "text", 300),
        ("city", "text", 100), ("state", "text", 100), ("country", "text", 100), ("postal_code", "text", 100),
        ("phone", "text", 50), ("fax", "text", 50), ("email", "text", 100),
    ],
    "customer": [
        ("customer_id", "id"), ("first_name", "text", 100), ("last_name", "text", 100), ("company", "text", 300),
        ("address", "text", 300), ("city", "text"), ("state", "text"), ("country", "text"),
        ("postal_code", "text", 20), ("phone", "text", 50), ("fax", "text", 50), ("email", "text", 100),
        ("support_rep_id", "id"),
    ],
    "invoice": [
        ("invoice_id", "id"), ("customer_id", "id"), ("invoice_date", "time"), ("billing_address", "text", 700),
        ("billing_city", "text", 500), ("billing_state", "text", 500), ("billing_country", "text", 500),
        ("billing_postal_code", "text"), ("total", "dec"),
    ],
    "invoice_line": [
        ("invoice_line_id", "id"), ("invoice_id", "id"), ("track_id", "id"), ("unit_price", "dec"),
        ("quantity", "int"),
    ],
}


def _clean(c: str) -> str:
    return f"CASE WHEN trim({c}, {_WS}) IN ('', 'NULL', 'null') THEN NULL ELSE trim({c}, {_WS}) END AS {c}"


def _problem(name: str, kind: str, limit: int | None) -> str | None:
    """SQL condition that is true when the cleaned field fails its rule."""
    if kind == "int":
        return f"({name} IS NOT NULL AND NOT (regexp_full_match({name}, '-?[0-9]+') AND TRY_CAST({name} AS BIGINT) IS NOT NULL))"
    if kind == "dec":
        return f"({name} IS NOT NULL AND NOT (regexp_full_match({name}, '-?[0-9]+([.][0-9]+)?') AND TRY_CAST({name} AS DOUBLE) IS NOT NULL))"
    if kind == "time":
        return (
            f"({name} IS NOT NULL AND NOT (regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
            f" AND try_strptime({name}, {_TIME_FORMAT}) IS NOT NULL))"
        )
    if kind == "text" and limit is not None:
        return f"({name} IS NOT NULL AND length({name}) > {limit})"
    return None


def _convert(name: str, kind: str) -> str:
    if kind == "int":
        return f"TRY_CAST({name} AS BIGINT) AS {name}"
    if kind == "dec":
        return f"TRY_CAST({name} AS DOUBLE) AS {name}"
    if kind == "time":
        return f"try_strptime({name}, {_TIME_FORMAT}) AS {name}"
    return name


def _fields(entity: str, overrides: dict | None = None):
    out = []
    for f in ENTITY_FIELDS[entity]:
        name, kind = f[0], f[1]
        limit = f[2] if len(f) > 2 else None
        if overrides and name in overrides:
            kind = overrides[name]
        out.append((name, kind, limit))
    return out


def _text_cte(entity: str, source: str | None = None, rename: dict | None = None) -> str:
    src = source or f"landed_{entity}"
    cols = []
    for name, kind, _ in _fields(entity):
        origin = (rename or {}).get(name, name)
        if kind == "id":
            cols.append(f"{origin} AS {name}")
        else:
            cols.append(_clean(f"{origin}").replace(f" AS {origin}", f" AS {name}"))
    return (
        f"{entity}_text AS (SELECT {', '.join(cols)}, file_name, file_row, landed_at "
        f"FROM {src} WHERE suffix(file_name, '.csv'))"
    )


def _load_cte(entity: str, overrides: dict | None = None, name: str | None = None) -> str:
    fields = _fields(entity, overrides)
    problems = [p for p in (_problem(n, k, lim) for n, k, lim in fields) if p]
    where = " AND ".join(f"NOT {p}" for p in problems) or "TRUE"
    cols = ", ".join(_convert(n, k) for n, k, _ in fields)
    return f"{name or 'load_' + entity} AS (SELECT {cols}, file_name, file_row, landed_at FROM {entity}_text WHERE {where})"


def _reject_cte(entity: str) -> str:
    fields = _fields(entity)
    checks = [(n, k, _problem(n, k, lim)) for n, k, lim in fields]
    checks = [(n, k, p) for n, k, p in checks if p]
    if not checks:
        return (
            f"reject_{entity} AS (SELECT '{entity}' AS entity, file_name, file_row, "
            f"CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS reason FROM {entity}_text WHERE FALSE)"
        )
    col_case = " ".join(f"WHEN {p} THEN '{n}'" for n, _, p in checks)
    reason_case = " ".join(f"WHEN {p} THEN '{'length' if k == 'text' else 'type'}'" for n, k, p in checks)
    any_problem = " OR ".join(p for _, _, p in checks)
    return (
        f"reject_{entity} AS (SELECT '{entity}' AS entity, file_name, file_row, CASE {col_case} END AS column_name, "
        f"CASE {reason_case} END AS reason FROM {entity}_text WHERE {any_problem})"
    )


def _columns(entity: str) -> str:
    return ", ".join(f[0] for f in ENTITY_FIELDS[entity])


def _loads(*entities: str) -> str:
    """CTE list loading the given entities as the clean bronze loads do."""
    parts = []
    for e in entities:
        parts.append(_text_cte(e))
        parts.append(_load_cte(e))
    return ", ".join(parts)


ALL_ENTITIES = tuple(ENTITY_FIELDS)


def _money_sum(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(38,10))) AS DOUBLE)"


# ----------------------------------------------------------------- loads
LOAD_ARTIST = f"WITH {_loads('artist')} SELECT {_columns('artist')} FROM load_artist"
LOAD_ALBUM = f"WITH {_loads('album')} SELECT {_columns('album')} FROM load_album"
LOAD_GENRE = f"WITH {_loads('genre')} SELECT {_columns('genre')} FROM load_genre"
LOAD_MEDIA_TYPE = f"WITH {_loads('media_type')} SELECT {_columns('media_type')} FROM load_media_type"
LOAD_PLAYLIST = f"WITH {_loads('playlist')} SELECT {_columns('playlist')} FROM load_playlist"
LOAD_PLAYLIST_TRACK = f"WITH {_loads('playlist_track')} SELECT {_columns('playlist_track')} FROM load_playlist_track"
LOAD_EMPLOYEE = f"WITH {_loads('employee')} SELECT {_columns('employee')} FROM load_employee"
LOAD_CUSTOMER = f"WITH {_loads('customer')} SELECT {_columns('customer')} FROM load_customer"
LOAD_INVOICE = f"WITH {_loads('invoice')} SELECT {_columns('invoice')} FROM load_invoice"
LOAD_INVOICE_LINE = f"WITH {_loads('invoice_line')} SELECT {_columns('invoice_line')} FROM load_invoice_line"

# The declared bronze definitions: the invoice postal code is an integer.
LOAD_INVOICE_LITERAL = (
    f"WITH {_text_cte('invoice')}, {_load_cte('invoice', {'billing_postal_code': 'int'})} "
    f"SELECT {_columns('invoice')} FROM load_invoice"
)

# Fields bound in declared order: the file's last name lands in first_name.
LOAD_EMPLOYEE_LITERAL = (
    f"WITH {_text_cte('employee', rename={'first_name': 'last_name', 'last_name': 'first_name'})}, "
    f"{_load_cte('employee')} SELECT {_columns('employee')} FROM load_employee"
)

LOAD_REJECTS = (
    "WITH "
    + ", ".join(f"{_text_cte(e)}, {_reject_cte(e)}" for e in ALL_ENTITIES)
    + " "
    + " UNION ALL ".join(f"SELECT * FROM reject_{e}" for e in ALL_ENTITIES)
)

LOAD_RECONCILIATION = (
    "WITH "
    + ", ".join(f"{_text_cte(e)}, {_load_cte(e)}, {_reject_cte(e)}" for e in ALL_ENTITIES)
    + ", landed AS ("
    + " UNION ALL ".join(f"SELECT '{e}' AS entity, file_name FROM landed_{e}" for e in ALL_ENTITIES)
    + "), loaded AS ("
    + " UNION ALL ".join(f"SELECT '{e}' AS entity, file_name FROM load_{e}" for e in ALL_ENTITIES)
    + "), rejected AS ("
    + " UNION ALL ".join(f"SELECT entity, file_name FROM reject_{e}" for e in ALL_ENTITIES)
    + "), l AS (SELECT entity, file_name, count(*) AS landed_rows FROM landed GROUP BY ALL)"
    + ", k AS (SELECT entity, file_name, count(*) AS n FROM loaded GROUP BY ALL)"
    + ", r AS (SELECT entity, file_name, count(*) AS n FROM rejected GROUP BY ALL)"
    + " SELECT l.entity, l.file_name, l.landed_rows, coalesce(k.n, 0) AS loaded_rows, coalesce(r.n, 0) AS rejected_rows,"
    + " NOT suffix(l.file_name, '.csv') AS skipped FROM l"
    + " LEFT JOIN k ON l.entity = k.entity AND l.file_name = k.file_name"
    + " LEFT JOIN r ON l.entity = r.entity AND l.file_name = r.file_name"
)

LANDING_MANIFEST = " UNION ALL ".join(
    f"SELECT file_name, '{e}' AS entity, count(*) AS records, max(landed_at) AS landed_at FROM landed_{e} GROUP BY file_name"
    for e in ALL_ENTITIES
)

FILE_PATTERN_SELECT = "SELECT * FROM landed_invoice WHERE regexp_full_match(file_name, '.*[.]csv')"

# ------------------------------------------------------------ dimensions
_DIM_ALBUM_ARTIST = (
    "dim_album_artist AS (SELECT DISTINCT a.album_id, a.title, r.name AS artist_name FROM load_album a "
    "JOIN load_artist r ON a.artist_id = r.artist_id WHERE a.title IS NOT NULL AND r.name IS NOT NULL)"
)
_DIM_PLAYLIST = (
    "dim_playlist AS (SELECT CASE WHEN p.playlist_id = 8 THEN 1 ELSE p.playlist_id END AS playlist_id, "
    "p.playlist_name AS name, t.track_id FROM load_playlist_track t JOIN load_playlist p ON t.playlist_id = p.playlist_id)"
)
_DIM_TRACK = (
    "dim_track AS (SELECT DISTINCT t.track_id, t.album_id, t.name, t.composer, m.name AS media_type_name, "
    "g.name AS genre_name, t.milliseconds, t.bytes, t.unit_price FROM load_track t "
    "JOIN load_media_type m ON t.media_type_id = m.media_type_id JOIN load_genre g ON t.genre_id = g.genre_id "
    "WHERE t.composer IS NOT NULL)"
)
_DIM_CUSTOMER = (
    "dim_customer AS (SELECT DISTINCT customer_id, first_name, last_name, address, city, "
    "coalesce(state, 'UNKNOWN') AS state, country, CASE WHEN city = 'Lisbon' THEN '1000' WHEN city = 'Porto' THEN '4000' "
    "WHEN city = 'Dublin' THEN 'D02XY12' WHEN city = 'Santiago' THEN '8320000' ELSE postal_code END AS postal_code, "
    "phone, email, support_rep_id FROM load_customer)"
)
_DIM_EMPLOYEES = (
    "dim_employees AS (SELECT employee_id, first_name, last_name, title, reports_to, CAST(birth_date AS DATE) AS birth_date, "
    "CAST(hire_date AS DATE) AS hire_date, address, city, state, country, postal_code, phone, email FROM load_employee)"
)
_DIM_INVOICE = (
    "dim_invoice AS (SELECT DISTINCT invoice_id, customer_id, CAST(invoice_date AS DATE) AS invoice_date, billing_address, "
    "billing_city, coalesce(billing_state, 'UNKNOWN') AS billing_state, billing_country, billing_postal_code, total "
    "FROM load_invoice)"
)
_DIM_INVOICE_LINE = (
    "dim_invoice_line AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM load_invoice_line)"
)

_DIM_SOURCES = {
    "dim_album_artist": (("album", "artist"), _DIM_ALBUM_ARTIST),
    "dim_playlist": (("playlist", "playlist_track"), _DIM_PLAYLIST),
    "dim_track": (("track", "media_type", "genre"), _DIM_TRACK),
    "dim_customer": (("customer",), _DIM_CUSTOMER),
    "dim_employees": (("employee",), _DIM_EMPLOYEES),
    "dim_invoice": (("invoice",), _DIM_INVOICE),
    "dim_invoice_line": (("invoice_line",), _DIM_INVOICE_LINE),
}


def _with_dims(*dims: str, extra_entities: tuple[str, ...] = ()) -> str:
    entities: list[str] = []
    for d in dims:
        for e in _DIM_SOURCES[d][0]:
            if e not in entities:
                entities.append(e)
    for e in extra_entities:
        if e not in entities:
            entities.append(e)
    return "WITH " + ", ".join([_loads(*entities)] + [_DIM_SOURCES[d][1] for d in dims])


DIM_ALBUM_ARTIST = f"{_with_dims('dim_album_artist')} SELECT * FROM dim_album_artist"
DIM_PLAYLIST = f"{_with_dims('dim_playlist')} SELECT * FROM dim_playlist"
DIM_TRACK = f"{_with_dims('dim_track')} SELECT * FROM dim_track"
DIM_CUSTOMER = f"{_with_dims('dim_customer')} SELECT * FROM dim_customer"
DIM_EMPLOYEES = f"{_with_dims('dim_employees')} SELECT * FROM dim_employees"
DIM_INVOICE = f"{_with_dims('dim_invoice')} SELECT * FROM dim_invoice"
DIM_INVOICE_LINE = f"{_with_dims('dim_invoice_line')} SELECT * FROM dim_invoice_line"

# ------------------------------------------------------------------ facts
_TRACK_SALES = (
    "track_sales AS (SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price * l.quantity AS total_revenue, "
    "i.invoice_date AS sale_date FROM dim_invoice_line l JOIN dim_invoice i ON l.invoice_id = i.invoice_id)"
)
_PURCHASES = (
    "purchases AS (SELECT customer_id, invoice_id, total AS total_spent, invoice_date AS transaction_date FROM dim_invoice)"
)
_GEO_SALES = (
    "geo_sales AS (SELECT invoice_id, customer_id, total AS invoice_amount, invoice_date AS sale_date FROM dim_invoice)"
)
_EMPLOYEE_SALES = (
    "employee_sales AS (SELECT e.employee_id, i.invoice_id, i.total AS total_sales, i.invoice_date AS sale_date "
    "FROM dim_invoice i JOIN dim_customer c ON i.customer_id = c.customer_id "
    "JOIN dim_employees e ON c.support_rep_id = e.employee_id)"
)
_STREAMING = (
    "streaming AS (SELECT playlist_id, track_id, count(track_id) AS total_playlist_adds, current_date AS stream_date "
    "FROM dim_playlist GROUP BY playlist_id, track_id)"
)


def _nf(*cols: str) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


_WITH_TRACK_SALES = f"{_with_dims('dim_invoice', 'dim_invoice_line')}, {_TRACK_SALES}"
_WITH_PURCHASES = f"{_with_dims('dim_invoice')}, {_PURCHASES}"
_WITH_GEO_SALES = f"{_with_dims('dim_invoice')}, {_GEO_SALES}"
_WITH_EMPLOYEE_SALES = f"{_with_dims('dim_invoice', 'dim_customer', 'dim_employees')}, {_EMPLOYEE_SALES}"

FACT_TRACK_SALES = (
    f"{_WITH_TRACK_SALES} SELECT row_number() OVER (ORDER BY "
    f"{_nf('invoice_id', 'invoice_line_id', 'track_id', 'total_revenue', 'sale_date')}) AS sale_id, "
    "invoice_line_id, invoice_id, track_id, total_revenue, sale_date FROM track_sales"
)
FACT_CUSTOMER_PURCHASE_BEHAVIOR = (
    f"{_WITH_PURCHASES} SELECT row_number() OVER (ORDER BY "
    f"{_nf('invoice_id', 'customer_id', 'total_spent', 'transaction_date')}) AS purchase_id, "
    "customer_id, invoice_id, total_spent, transaction_date FROM purchases"
)
FACT_GEOGRAPHIC_SALES = (
    f"{_WITH_GEO_SALES} SELECT row_number() OVER (ORDER BY "
    f"{_nf('invoice_id', 'customer_id', 'invoice_amount', 'sale_date')}) AS sale_id, "
    "invoice_id, customer_id, invoice_amount, sale_date FROM geo_sales"
)
FACT_EMPLOYEE_SALES = (
    f"{_WITH_EMPLOYEE_SALES} SELECT row_number() OVER (ORDER BY "
    f"{_nf('invoice_id', 'employee_id', 'total_sales', 'sale_date')}) AS sale_id, "
    "employee_id, invoice_id, total_sales, sale_date FROM employee_sales"
)
FACT_TRACK_STREAMING = (
    f"{_with_dims('dim_playlist')}, {_STREAMING} SELECT row_number() OVER (ORDER BY {_nf('playlist_id', 'track_id')}) "
    "AS stream_id, playlist_id, track_id, total_playlist_adds, stream_date FROM streaming"
)

# ---------------------------------------------------------------- reports
TOP_TRACKS_BY_REVENUE = (
    f"{_with_dims('dim_invoice', 'dim_invoice_line', 'dim_track')}, {_TRACK_SALES} "
    f"SELECT d.name AS track_name, {_money_sum('f.total_revenue')} AS total_revenue "
    "FROM track_sales f JOIN dim_track d ON f.track_id = d.track_id GROUP BY d.name "
    "ORDER BY total_revenue DESC NULLS FIRST, track_name ASC NULLS LAST LIMIT 5"
)
TOP_CUSTOMERS_BY_LTV = (
    f"{_with_dims('dim_invoice', 'dim_customer')}, {_PURCHASES} "
    f"SELECT c.first_name || ' ' || c.last_name AS customer_name, {_money_sum('p.total_spent')} AS total_ltv "
    "FROM purchases p JOIN dim_customer c ON p.customer_id = c.customer_id GROUP BY 1 "
    "ORDER BY total_ltv DESC NULLS FIRST, customer_name ASC NULLS LAST LIMIT 5"
)
MONTHLY_SALES_TREND = (
    f"{_WITH_TRACK_SALES} SELECT strftime(sale_date, '%Y-%m') AS month, {_money_sum('total_revenue')} AS monthly_revenue "
    "FROM track_sales GROUP BY 1 ORDER BY month ASC NULLS LAST"
)
TOP_EMPLOYEES_BY_SALES = (
    f"{_WITH_EMPLOYEE_SALES} SELECT e.first_name || ' ' || e.last_name AS employee_name, "
    f"{_money_sum('s.total_sales')} AS total_revenue_generated FROM employee_sales s "
    "JOIN dim_employees e ON s.employee_id = e.employee_id GROUP BY 1 "
    "ORDER BY total_revenue_generated DESC NULLS FIRST, employee_name ASC NULLS LAST LIMIT 3"
)
REVENUE_BY_COUNTRY = (
    f"{_with_dims('dim_invoice', 'dim_customer')}, {_GEO_SALES} "
    f"SELECT c.country, {_money_sum('g.invoice_amount')} AS total_revenue FROM geo_sales g "
    "JOIN dim_customer c ON g.customer_id = c.customer_id GROUP BY c.country "
    "ORDER BY total_revenue DESC NULLS FIRST, country ASC NULLS LAST"
)
_WITH_SALES_AND_TRACKS = f"{_with_dims('dim_invoice', 'dim_invoice_line', 'dim_track')}, {_TRACK_SALES}"
REVENUE_BY_GENRE = (
    f"{_WITH_SALES_AND_TRACKS} SELECT d.genre_name, {_money_sum('f.total_revenue')} AS total_revenue, count(*) AS lines "
    "FROM track_sales f JOIN dim_track d ON f.track_id = d.track_id GROUP BY d.genre_name"
)
REVENUE_BY_MEDIA_TYPE = (
    f"{_WITH_SALES_AND_TRACKS} SELECT d.media_type_name, {_money_sum('f.total_revenue')} AS total_revenue, "
    "count(*) AS lines FROM track_sales f JOIN dim_track d ON f.track_id = d.track_id GROUP BY d.media_type_name"
)
REVENUE_BY_ALBUM = (
    f"{_WITH_SALES_AND_TRACKS} SELECT d.album_id, {_money_sum('f.total_revenue')} AS total_revenue, "
    "count(DISTINCT f.track_id) AS tracks, count(*) AS lines FROM track_sales f "
    "JOIN dim_track d ON f.track_id = d.track_id GROUP BY d.album_id"
)
REVENUE_BY_ARTIST = (
    f"{_with_dims('dim_invoice', 'dim_invoice_line', 'dim_track', 'dim_album_artist')}, {_TRACK_SALES} "
    f"SELECT a.artist_name, {_money_sum('f.total_revenue')} AS total_revenue, count(*) AS lines FROM track_sales f "
    "JOIN dim_track d ON f.track_id = d.track_id JOIN dim_album_artist a ON d.album_id = a.album_id "
    "GROUP BY a.artist_name"
)
TOP_TRACKS_PER_GENRE = (
    f"{_WITH_SALES_AND_TRACKS}, sums AS (SELECT d.genre_name, f.track_id, {_money_sum('f.total_revenue')} AS total_revenue "
    "FROM track_sales f JOIN dim_track d ON f.track_id = d.track_id GROUP BY d.genre_name, f.track_id), "
    "ranked AS (SELECT genre_name, row_number() OVER (PARTITION BY genre_name ORDER BY total_revenue DESC NULLS LAST, "
    "track_id ASC) AS rank, track_id, total_revenue FROM sums) SELECT * FROM ranked WHERE rank <= 3"
)
CUSTOMER_LIFETIME_VALUE = (
    f"{_WITH_PURCHASES} SELECT customer_id, count(*) AS invoices, {_money_sum('total_spent')} AS total_spent, "
    "min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase FROM purchases GROUP BY customer_id"
)
MONTHLY_ACTIVE_CUSTOMERS = (
    f"{_WITH_PURCHASES} SELECT strftime(transaction_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers, "
    f"count(*) AS invoices, {_money_sum('total_spent')} AS revenue FROM purchases GROUP BY 1"
)
MONTHLY_REVENUE_BY_COUNTRY = (
    f"{_with_dims('dim_invoice', 'dim_customer')}, {_GEO_SALES} SELECT strftime(g.sale_date, '%Y-%m') AS month, "
    f"c.country, {_money_sum('g.invoice_amount')} AS revenue, count(*) AS invoices FROM geo_sales g "
    "JOIN dim_customer c ON g.customer_id = c.customer_id GROUP BY 1, 2"
)
EMPLOYEE_MONTHLY_SALES = (
    f"{_WITH_EMPLOYEE_SALES} SELECT employee_id, strftime(sale_date, '%Y-%m') AS month, "
    f"count(DISTINCT invoice_id) AS invoices, {_money_sum('total_sales')} AS total_sales FROM employee_sales GROUP BY 1, 2"
)
CUSTOMER_COHORTS = (
    f"{_WITH_PURCHASES}, dated AS (SELECT customer_id, date_trunc('month', transaction_date) AS m, total_spent "
    "FROM purchases WHERE transaction_date IS NOT NULL), first AS (SELECT customer_id, min(m) AS cohort FROM dated "
    "GROUP BY customer_id) SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, "
    "CAST(date_diff('month', f.cohort, d.m) AS BIGINT) AS months_since, count(DISTINCT d.customer_id) AS customers, "
    f"{_money_sum('d.total_spent')} AS revenue FROM dated d JOIN first f ON d.customer_id = f.customer_id GROUP BY 1, 2"
)

REVENUE_BY_BILLING_COUNTRY = (
    f"{_with_dims('dim_invoice')} SELECT billing_country, {_money_sum('total')} AS total_revenue, count(*) AS invoices "
    "FROM dim_invoice GROUP BY billing_country ORDER BY total_revenue DESC NULLS FIRST, billing_country ASC NULLS LAST"
)

# -------------------------------------------------------------- contracts
CHECK_NOT_NULL = (
    f"{_with_dims(*_DIM_SOURCES)}, {_TRACK_SALES}, {_PURCHASES}, {_GEO_SALES}, {_EMPLOYEE_SALES}, {_STREAMING} "
    "SELECT 'dim_album_artist' AS table_name, 'album_id' AS column_name, count(*) FILTER (WHERE album_id IS NULL) AS null_count FROM dim_album_artist "
    "UNION ALL SELECT 'dim_playlist', 'playlist_id', count(*) FILTER (WHERE playlist_id IS NULL) FROM dim_playlist "
    "UNION ALL SELECT 'dim_playlist', 'track_id', count(*) FILTER (WHERE track_id IS NULL) FROM dim_playlist "
    "UNION ALL SELECT 'dim_track', 'track_id', count(*) FILTER (WHERE track_id IS NULL) FROM dim_track "
    "UNION ALL SELECT 'fact_track_sales', 'sale_id', 0 "
    "UNION ALL SELECT 'fact_track_sales', 'invoice_line_id', count(*) FILTER (WHERE invoice_line_id IS NULL) FROM track_sales "
    "UNION ALL SELECT 'fact_track_sales', 'invoice_id', count(*) FILTER (WHERE invoice_id IS NULL) FROM track_sales "
    "UNION ALL SELECT 'fact_track_sales', 'track_id', count(*) FILTER (WHERE track_id IS NULL) FROM track_sales "
    "UNION ALL SELECT 'fact_customer_purchase_behavior', 'purchase_id', 0 "
    "UNION ALL SELECT 'fact_customer_purchase_behavior', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM purchases "
    "UNION ALL SELECT 'fact_customer_purchase_behavior', 'invoice_id', count(*) FILTER (WHERE invoice_id IS NULL) FROM purchases "
    "UNION ALL SELECT 'fact_track_streaming', 'stream_id', 0 "
    "UNION ALL SELECT 'fact_track_streaming', 'playlist_id', count(*) FILTER (WHERE playlist_id IS NULL) FROM streaming "
    "UNION ALL SELECT 'fact_track_streaming', 'track_id', count(*) FILTER (WHERE track_id IS NULL) FROM streaming "
    "UNION ALL SELECT 'fact_geographic_sales', 'sale_id', 0 "
    "UNION ALL SELECT 'fact_geographic_sales', 'invoice_id', count(*) FILTER (WHERE invoice_id IS NULL) FROM geo_sales "
    "UNION ALL SELECT 'fact_geographic_sales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM geo_sales "
    "UNION ALL SELECT 'fact_employee_sales', 'sale_id', 0 "
    "UNION ALL SELECT 'fact_employee_sales', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM employee_sales "
    "UNION ALL SELECT 'fact_employee_sales', 'invoice_id', count(*) FILTER (WHERE invoice_id IS NULL) FROM employee_sales"
)

# Declared silver limits, as (table, column, limit).
_SILVER_LIMITS = [
    ("dim_album_artist", "title", 300), ("dim_album_artist", "artist_name", 200),
    ("dim_playlist", "name", 300),
    ("dim_track", "name", 300), ("dim_track", "composer", 500), ("dim_track", "media_type_name", 100),
    ("dim_track", "genre_name", 100),
    ("dim_customer", "first_name", 200), ("dim_customer", "last_name", 200), ("dim_customer", "address", 300),
    ("dim_customer", "city", 200), ("dim_customer", "state", 100), ("dim_customer", "country", 50),
    ("dim_customer", "postal_code", 100), ("dim_customer", "phone", 100), ("dim_customer", "email", 100),
    ("dim_employees", "first_name", 100), ("dim_employees", "last_name", 100), ("dim_employees", "title", 300),
    ("dim_employees", "address", 300), ("dim_employees", "city", 100), ("dim_employees", "state", 100),
    ("dim_employees", "country", 100), ("dim_employees", "postal_code", 100), ("dim_employees", "phone", 40),
    ("dim_employees", "email", 100),
    ("dim_invoice", "billing_address", 300), ("dim_invoice", "billing_city", 100), ("dim_invoice", "billing_state", 100),
    ("dim_invoice", "billing_country", 100), ("dim_invoice", "billing_postal_code", 100),
]
CHECK_MAX_LENGTH = f"{_with_dims(*[d for d in _DIM_SOURCES if d != 'dim_invoice_line'])} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS BIGINT) AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
    for t, c, n in _SILVER_LIMITS
)
COMPOSER_LIMIT_WIDEN = (
    f"{_with_dims('dim_track')} SELECT track_id, CAST(length(composer) AS BIGINT) AS composer_length "
    "FROM (SELECT DISTINCT track_id, composer FROM dim_track) WHERE length(composer) > 100"
)

_KEYS = {
    "artist": ["artist_id"], "album": ["album_id"], "genre": ["genre_id"], "media_type": ["media_type_id"],
    "track": ["track_id"], "playlist": ["playlist_id"], "playlist_track": ["playlist_id", "track_id"],
    "employee": ["employee_id"], "customer": ["customer_id"], "invoice": ["invoice_id"],
    "invoice_line": ["invoice_line_id"],
}
_DIM_KEYS = {
    "dim_album_artist": "album_id", "dim_playlist": "playlist_id", "dim_track": "track_id",
    "dim_customer": "customer_id", "dim_employees": "employee_id", "dim_invoice": "invoice_id",
    "dim_invoice_line": "invoice_line_id",
}


def _pk_select(table_label: str, source: str, keys: list[str]) -> str:
    text = " || ',' || ".join(f"coalesce(CAST({k} AS VARCHAR), 'null')" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{table_label}' AS table_name, {text} AS key_value, count(*) AS rows FROM {source} "
        f"GROUP BY {', '.join(keys)} HAVING count(*) >= 2 OR bool_or({any_null})"
    )


AUDIT_PRIMARY_KEY = f"{_with_dims(*_DIM_SOURCES, extra_entities=ALL_ENTITIES)} " + " UNION ALL ".join(
    [_pk_select(f"bronze_{e}", f"load_{e}", k) for e, k in _KEYS.items()]
    + [_pk_select(d, d, [k]) for d, k in _DIM_KEYS.items()]
)

_EDGES = [
    ("album", "artist_id", "artist", "artist_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("playlist_track", "playlist_id", "playlist", "playlist_id"),
    ("playlist_track", "track_id", "track", "track_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("invoice", "customer_id", "customer", "customer_id"),
    ("customer", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
]
AUDIT_FOREIGN_KEY = f"WITH {_loads(*ALL_ENTITIES)} " + " UNION ALL ".join(
    f"SELECT '{c}.{col}' AS edge, {col} AS key_value, count(*) AS rows FROM load_{c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM load_{p} WHERE {pk} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pk in _EDGES
)

# ---------------------------------------------------------------- quality
INVOICE_TOTAL_RECONCILIATION = (
    f"{_with_dims('dim_invoice', 'dim_invoice_line')}, heads AS (SELECT DISTINCT invoice_id, total FROM dim_invoice), "
    "lines AS (SELECT invoice_id, count(*) AS lines, sum(CAST(unit_price * quantity AS DECIMAL(38,10))) AS line_total "
    "FROM dim_invoice_line GROUP BY invoice_id) SELECT h.invoice_id, h.total, CAST(l.line_total AS DOUBLE) AS line_total, "
    "coalesce(l.lines, 0) AS lines FROM heads h LEFT JOIN lines l ON h.invoice_id = l.invoice_id "
    "WHERE h.total IS NULL OR l.line_total IS NULL OR abs(CAST(h.total AS DECIMAL(38,10)) - l.line_total) > 0.005"
)

_REDELIVERY = ["artist", "album", "track", "playlist_track", "customer", "invoice", "invoice_line"]
REDELIVERED_ROWS = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, {ENTITY_FIELDS[e][0][0]} AS id, count(DISTINCT file_name) AS files, count(*) AS records "
    f"FROM landed_{e} WHERE suffix(file_name, '.csv') GROUP BY {_columns(e)} HAVING count(DISTINCT file_name) >= 2"
    for e in _REDELIVERY
)

LATE_INVOICES = (
    f"WITH {_loads('invoice')} SELECT DISTINCT invoice_id, invoice_date, landed_at, "
    "CAST(floor(date_diff('second', invoice_date, landed_at) / 86400) AS BIGINT) AS delay_days FROM load_invoice "
    "WHERE invoice_date IS NOT NULL AND date_diff('second', invoice_date, landed_at) > 7 * 86400"
)
LINES_LANDED_AFTER_INVOICE = (
    f"WITH {_loads('invoice', 'invoice_line')}, first AS (SELECT invoice_id, min(landed_at) AS invoice_landed_at "
    "FROM load_invoice GROUP BY invoice_id) SELECT l.invoice_line_id, l.invoice_id, l.landed_at AS line_landed_at, "
    "f.invoice_landed_at, CAST(floor(date_diff('second', f.invoice_landed_at, l.landed_at) / 86400) AS BIGINT) AS lag_days "
    "FROM load_invoice_line l JOIN first f ON l.invoice_id = f.invoice_id WHERE l.landed_at > f.invoice_landed_at"
)
CUSTOMERS_WITHOUT_INVOICES = (
    f"WITH {_loads('customer', 'invoice')} SELECT DISTINCT customer_id FROM load_customer "
    "WHERE customer_id NOT IN (SELECT customer_id FROM load_invoice WHERE customer_id IS NOT NULL)"
)
TRACKS_NEVER_SOLD = (
    f"WITH {_loads('track', 'invoice_line')} SELECT DISTINCT track_id FROM load_track "
    "WHERE track_id NOT IN (SELECT track_id FROM load_invoice_line WHERE track_id IS NOT NULL)"
)
ARTISTS_WITHOUT_ALBUMS = (
    f"WITH {_loads('artist', 'album')} SELECT DISTINCT artist_id FROM load_artist "
    "WHERE artist_id NOT IN (SELECT artist_id FROM load_album WHERE artist_id IS NOT NULL)"
)

# ---------------------------------------------------------------- catalog
PLAYLIST_SUMMARY = (
    f"{_with_dims('dim_playlist')} SELECT playlist_id, count(*) AS memberships, count(DISTINCT track_id) AS tracks "
    "FROM dim_playlist GROUP BY playlist_id"
)
PLAYLISTS_SHARING_NAME = (
    f"WITH {_loads('playlist')} SELECT playlist_name, list_sort(list(DISTINCT playlist_id)) AS playlist_ids, "
    "count(DISTINCT playlist_id) AS n FROM load_playlist WHERE playlist_name IS NOT NULL GROUP BY playlist_name "
    "HAVING count(DISTINCT playlist_id) >= 2"
)
MERGE_PLAYLISTS_BY_NAME = (
    f"WITH {_loads('playlist', 'playlist_track')}, lowest AS (SELECT playlist_name, min(playlist_id) AS merged "
    "FROM load_playlist WHERE playlist_name IS NOT NULL GROUP BY playlist_name), mapping AS (SELECT p.playlist_id AS orig, "
    "coalesce(l.merged, p.playlist_id) AS merged, p.playlist_name AS name FROM load_playlist p "
    "LEFT JOIN lowest l ON p.playlist_name = l.playlist_name) SELECT DISTINCT m.merged AS playlist_id, m.name, t.track_id "
    "FROM load_playlist_track t JOIN mapping m ON t.playlist_id = m.orig"
)
TRACK_CATALOG = (
    f"{_with_dims('dim_track', 'dim_album_artist')} SELECT DISTINCT t.track_id, t.name AS track_name, a.title AS album_title, "
    "a.artist_name, t.genre_name, t.media_type_name, t.milliseconds, t.unit_price FROM dim_track t "
    "JOIN dim_album_artist a ON t.album_id = a.album_id"
)
TRACKS_BOUGHT_TOGETHER = (
    f"{_with_dims('dim_invoice_line')}, baskets AS (SELECT DISTINCT invoice_id, track_id FROM dim_invoice_line "
    "WHERE invoice_id IS NOT NULL AND track_id IS NOT NULL) SELECT a.track_id AS track_a, b.track_id AS track_b, "
    "count(*) AS invoices FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id "
    "GROUP BY 1, 2 HAVING count(*) >= 5"
)

# --------------------------------------------------------------- hierarchy
_CHAIN = (
    "edges AS (SELECT DISTINCT employee_id, reports_to FROM dim_employees WHERE reports_to IS NOT NULL), "
    "walk AS (SELECT * FROM (WITH RECURSIVE r(employee_id, manager_id, depth) AS ("
    "SELECT employee_id, reports_to, 1 FROM edges UNION SELECT r.employee_id, e.reports_to, r.depth + 1 "
    "FROM r JOIN edges e ON r.manager_id = e.employee_id WHERE r.depth < (SELECT count(*) FROM edges)) "
    "SELECT employee_id, manager_id, CAST(min(depth) AS BIGINT) AS depth FROM r GROUP BY employee_id, manager_id))"
)
EMPLOYEE_REPORTING_CHAIN = f"{_with_dims('dim_employees')}, {_CHAIN} SELECT * FROM walk"
MANAGER_SALES_ROLLUP = (
    f"{_with_dims('dim_invoice', 'dim_customer', 'dim_employees')}, {_EMPLOYEE_SALES}, {_CHAIN}, "
    "own AS (SELECT e.employee_id, coalesce((SELECT sum(CAST(s.total_sales AS DECIMAL(38,10))) FROM employee_sales s "
    "WHERE s.employee_id = e.employee_id), 0) AS own FROM (SELECT DISTINCT employee_id FROM dim_employees) e), "
    "below AS (SELECT w.manager_id, count(DISTINCT w.employee_id) AS reports, sum(coalesce(o.own, 0)) AS below "
    "FROM walk w LEFT JOIN own o ON w.employee_id = o.employee_id WHERE w.employee_id <> w.manager_id GROUP BY w.manager_id) "
    "SELECT o.employee_id, CAST(o.own AS DOUBLE) AS own_sales, coalesce(b.reports, 0) AS reports, "
    "CAST(o.own + coalesce(b.below, 0) AS DOUBLE) AS team_sales FROM own o LEFT JOIN below b ON o.employee_id = b.manager_id"
)

HEAVY_HITTER_TRACKS = (
    f"{_with_dims('dim_invoice_line')} SELECT track_id, CAST(count(*) AS DOUBLE) AS approx_lines FROM dim_invoice_line "
    "WHERE track_id IS NOT NULL GROUP BY track_id "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM dim_invoice_line)"
)

# ---------------------------------------------------------- change history
def _feed(entity: str) -> str:
    return (
        f"WITH {_loads(entity)} SELECT {_columns(entity)}, file_name, landed_at FROM load_{entity} "
        "WHERE landed_at > TIMESTAMP '2025-07-01 00:00:00'"
    )


CHANGE_FEED_INVOICE = _feed("invoice")
CHANGE_FEED_INVOICE_LINE = _feed("invoice_line")
CHANGE_FEED_CUSTOMER = _feed("customer")
CHANGE_FEED_TRACK = _feed("track")


def _current(entity: str, key: str) -> str:
    cols = [f[0] for f in ENTITY_FIELDS[entity]]
    return (
        f"WITH {_loads(entity)}, ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, "
        f"file_name DESC, file_row DESC) AS rn FROM load_{entity}) SELECT {', '.join(cols)}, landed_at AS updated_at "
        "FROM ranked WHERE rn = 1"
    )


CUSTOMER_CURRENT = _current("customer", "customer_id")
TRACK_CURRENT = _current("track", "track_id")

_CUSTOMER_COLS = _columns("customer")
CUSTOMER_VERSION_HISTORY = (
    f"WITH {_loads('customer')}, marked AS (SELECT *, lag(({_CUSTOMER_COLS})) OVER w AS prev, "
    f"({_CUSTOMER_COLS}) AS cur FROM load_customer WINDOW w AS (PARTITION BY customer_id "
    "ORDER BY landed_at, file_name, file_row)), kept AS (SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM cur) "
    f"SELECT {_CUSTOMER_COLS}, landed_at AS valid_from, lead(landed_at) OVER w2 AS valid_to, "
    "lead(landed_at) OVER w2 IS NULL AS is_current FROM kept "
    "WINDOW w2 AS (PARTITION BY customer_id ORDER BY landed_at, file_name, file_row)"
)

# ------------------------------------------------------- pipelines, streams
LOAD_PENDING_ALL = (
    "WITH "
    + ", ".join(f"{_text_cte(e)}, {_load_cte(e)}, {_reject_cte(e)}" for e in ALL_ENTITIES)
    + " "
    + " UNION ALL ".join(
        f"SELECT '{e}' AS entity, (SELECT count(DISTINCT file_name) FROM {e}_text) AS files, "
        f"(SELECT count(*) FROM load_{e}) AS loaded_rows, (SELECT count(*) FROM reject_{e}) AS rejected_rows"
        for e in ALL_ENTITIES
    )
)
STREAM_LOAD_ALL = LOAD_PENDING_ALL
STREAM_LOAD_INVOICE = LOAD_INVOICE
STREAM_LOAD_INVOICE_LINE = LOAD_INVOICE_LINE
INCREMENTAL_DIM_INVOICE_LINE = DIM_INVOICE_LINE
INCREMENTAL_DIM_CUSTOMER = DIM_CUSTOMER
INCREMENTAL_FACT_TRACK_SALES = FACT_TRACK_SALES
KEPT_FOREIGN_KEY_ORPHANS = AUDIT_FOREIGN_KEY
LANDING_TO_MONTHLY_TREND = MONTHLY_SALES_TREND

CONSUME_INVOICE_FEED = (
    f"WITH {_loads('invoice')} SELECT c.consumer, i.invoice_id, i.total, i.file_name, i.landed_at FROM load_invoice i "
    "JOIN (VALUES ('a', TIMESTAMP '2024-01-01 00:00:00'), ('b', TIMESTAMP '2025-01-01 00:00:00')) c(consumer, since) "
    "ON i.landed_at > c.since"
)

STREAM_MONTHLY_REVENUE = (
    f"WITH {_loads('invoice')}, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id "
    "ORDER BY landed_at, file_name, file_row) AS rn FROM load_invoice) WHERE rn = 1) "
    f"SELECT strftime(invoice_date, '%Y-%m') AS month, {_money_sum('total')} AS revenue, count(*) AS invoices "
    "FROM firsts GROUP BY 1"
)
STREAM_TRACK_LINE_COUNTS = (
    f"WITH {_loads('invoice_line')}, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_line_id "
    "ORDER BY landed_at, file_name, file_row) AS rn FROM load_invoice_line) WHERE rn = 1) "
    "SELECT track_id, count(*) AS lines, sum(quantity) AS units FROM firsts GROUP BY track_id"
)

REFRESH_ALL_LAYERS = (
    f"{_with_dims(*_DIM_SOURCES)}, {_TRACK_SALES}, {_PURCHASES}, {_GEO_SALES}, {_EMPLOYEE_SALES}, {_STREAMING} "
    + " UNION ALL ".join(
        [f"SELECT 'silver' AS layer, '{d}' AS table_name, count(*) AS row_count FROM {d}" for d in _DIM_SOURCES]
        + [
            f"SELECT 'gold', '{name}', count(*) FROM {cte}"
            for name, cte in (
                ("fact_track_sales", "track_sales"),
                ("fact_customer_purchase_behavior", "purchases"),
                ("fact_track_streaming", "streaming"),
                ("fact_geographic_sales", "geo_sales"),
                ("fact_employee_sales", "employee_sales"),
            )
        ]
    )
)

CUSTOMER_RFM_SCORES = (
    f"WITH ltv AS ({CUSTOMER_LIFETIME_VALUE}), c AS (SELECT customer_id, last_purchase, invoices, round(total_spent, 2) AS spent "
    "FROM ltv WHERE last_purchase IS NOT NULL AND total_spent IS NOT NULL) SELECT customer_id, "
    + ", ".join(
        f"1 + (5 * (rank() OVER (ORDER BY {m}) - 1)) // count(*) OVER () AS {s}"
        for m, s in (("last_purchase", "recency"), ("invoices", "frequency"), ("spent", "monetary"))
    )
    + " FROM c"
)
REVENUE_RESTATEMENTS = (
    f"WITH {_loads('invoice')}, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id "
    "ORDER BY landed_at, file_name, file_row) AS rn FROM load_invoice) WHERE rn = 1), "
    "labelled AS (SELECT strftime(invoice_date, '%Y-%m') AS month, strftime(landed_at, '%Y-%m') AS landed_month, total FROM firsts) "
    f"SELECT month, landed_month, count(*) AS new_invoices, {_money_sum('total')} AS new_revenue, "
    f"(SELECT {_money_sum('total')} FROM labelled e WHERE e.month IS NOT DISTINCT FROM l.month AND e.landed_month <= l.landed_month) "
    "AS revenue_to_date FROM labelled l GROUP BY month, landed_month"
)


def _version(entity: str, value: str) -> str:
    """The last version landed by the sale, else the first."""
    known = f"FROM load_{entity} v WHERE v.{entity}_id = s.{entity}_id"
    return (
        f"CASE WHEN EXISTS (SELECT 1 {known} AND v.landed_at <= s.invoice_date) "
        f"THEN (SELECT arg_max_null(v.{value}, row(v.landed_at, v.file_name, v.file_row)) {known} AND v.landed_at <= s.invoice_date) "
        f"ELSE (SELECT arg_min_null(v.{value}, row(v.landed_at, v.file_name, v.file_row)) {known}) END"
    )


TRACK_SALES_POINT_IN_TIME = (
    f"WITH {_loads('invoice_line', 'invoice', 'track', 'customer')}, "
    + ", ".join(
        f"last_{e} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {e}_id ORDER BY landed_at DESC, file_name DESC, "
        f"file_row DESC) AS rn FROM load_{e}) WHERE rn = 1)"
        for e in ("invoice_line", "invoice")
    )
    + ", s AS (SELECT l.invoice_line_id, l.invoice_id, l.track_id, i.customer_id, i.invoice_date, l.unit_price, l.quantity, "
    "l.unit_price * l.quantity AS revenue FROM last_invoice_line l JOIN last_invoice i ON l.invoice_id = i.invoice_id) "
    f"SELECT s.*, {_version('track', 'unit_price')} AS list_price, {_version('customer', 'country')} AS country FROM s"
)
