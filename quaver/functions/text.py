"""Column expressions for cleaning and converting landed text.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from quaver.specs import DEC, ID, INT, TEXT, TIME

# Characters stripped from both ends of every landed text field.
TRIM_CHARS = " \t\r\n"

# Field values that mean "no value" once trimmed.
NULL_TOKENS = ("", "NULL", "null")

# Exact text forms accepted by the conversions.  "(?s)" lets "." match line
# breaks, so the closing "(?!.)" means end of input (no trailing newline
# allowed).  The patterns hold no backslashes, so they read the same whatever
# the session's string-literal escaping.
INTEGER_PATTERN = "(?s)^-?[0-9]+(?!.)"
DECIMAL_PATTERN = "(?s)^-?[0-9]+([.][0-9]+)?(?!.)"
TIME_PATTERN = "(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?!.)"

# Whole raw field forms that pass without further work: optional surrounding
# whitespace, then a null token or a value of the kind.  Up to 18 digits always
# fits in a 64-bit integer; longer digit strings are checked with try_cast.
_WS = f"[{TRIM_CHARS}]*"
_TOKENS = "|NULL|null"
RAW_INTEGER_PATTERN = f"(?s)^{_WS}(?:{_TOKENS}|-?[0-9]{{1,18}}){_WS}(?!.)"
RAW_DECIMAL_PATTERN = f"(?s)^{_WS}(?:{_TOKENS}|-?[0-9]+(?:[.][0-9]+)?){_WS}(?!.)"
RAW_EMPTY_PATTERN = f"(?s)^{_WS}(?:{_TOKENS}){_WS}(?!.)"

_CAST_TYPES = {INT: "BIGINT", DEC: "DOUBLE", TIME: "TIMESTAMP_NTZ"}
_PATTERNS = {INT: INTEGER_PATTERN, DEC: DECIMAL_PATTERN, TIME: TIME_PATTERN}

# Expressions are written as Spark SQL text and turned into one Column each:
# a column with a dozen nested functions then costs one call into the JVM,
# not one per function.


def _literal(text: str) -> str:
    if "'" in text or "\\" in text:
        raise ValueError("literal must not hold quotes or backslashes")
    return f"'{text}'"


def column_sql(name: str) -> str:
    return f"CAST(`{name}` AS STRING)"


def trimmed_sql(expr: str) -> str:
    """Strip spaces, tabs and line breaks at both ends; inner text is kept."""
    return f"btrim({expr}, {_literal(TRIM_CHARS)})"


def clean_sql(expr: str) -> str:
    """Trim, then map the null tokens to NULL."""
    t = trimmed_sql(expr)
    tokens = ", ".join(_literal(x) for x in NULL_TOKENS)
    return f"CASE WHEN {t} IN ({tokens}) THEN NULL ELSE {t} END"


def convert_sql(cleaned: str, kind: str) -> str:
    """Convert cleaned text to the target kind; NULL when it does not convert."""
    if kind in (TEXT, ID):
        return cleaned
    if kind not in _CAST_TYPES:
        raise ValueError(f"unknown field kind {kind!r}")
    return f"CASE WHEN {cleaned} RLIKE {_literal(_PATTERNS[kind])} THEN TRY_CAST({cleaned} AS {_CAST_TYPES[kind]}) END"


def passes_sql(raw: str, kind: str, limit: int | None = None) -> str | None:
    """Whether a raw landed field converts to ``kind`` and fits ``limit``
    (None when every value passes).

    Equivalent to converting the cleaned text, but evaluated on the raw value
    with one pattern in the common case, so a load filter does not redo the
    trimming for every check.
    """
    if kind == ID or (kind == TEXT and limit is None):
        return None
    t = trimmed_sql(raw)
    if kind == TEXT:
        # every null token is shorter than any declared limit
        return f"({raw} IS NULL OR char_length({t}) <= {int(limit)})"
    if kind == INT:
        return (
            f"({raw} IS NULL OR {raw} RLIKE {_literal(RAW_INTEGER_PATTERN)} OR "
            f"({t} RLIKE {_literal(INTEGER_PATTERN)} AND TRY_CAST({t} AS BIGINT) IS NOT NULL))"
        )
    if kind == DEC:
        return f"({raw} IS NULL OR {raw} RLIKE {_literal(RAW_DECIMAL_PATTERN)})"
    if kind == TIME:
        return (
            f"({raw} IS NULL OR {raw} RLIKE {_literal(RAW_EMPTY_PATTERN)} OR "
            f"({t} RLIKE {_literal(TIME_PATTERN)} AND TRY_CAST({t} AS TIMESTAMP_NTZ) IS NOT NULL))"
        )
    raise ValueError(f"unknown field kind {kind!r}")


def clean_text(name: str) -> Column:
    """The named text column trimmed, with null tokens as NULL."""
    return F.expr(clean_sql(column_sql(name)))


def convert(name: str, kind: str) -> Column:
    """The named raw column cleaned and converted to ``kind``."""
    return F.expr(convert_sql(clean_sql(column_sql(name)), kind))


def ntz_literal(value) -> Column:
    """A wall-clock time literal (TIMESTAMP_NTZ), independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def full_name(first: Column, last: Column) -> Column:
    """'first last'; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(first, F.lit(" "), last)


def month_label(d: Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")


#: Amounts from here on are summed as doubles: they hold no exact cents.
LARGE_AMOUNT = 1e15


def money(c: Column) -> Column:
    """Exact decimal form of a money value; NULL for amounts too large for one."""
    return F.when(F.abs(c) < LARGE_AMOUNT, c.cast("decimal(38,10)"))


def money_sum(c: Column, over: WindowSpec | None = None) -> Column:
    """Sum of a double money column as a double, in groups or over a window: exact, and so
    the same in any row order, but for amounts from :data:`LARGE_AMOUNT` on, which are
    added as doubles."""
    exact, large = F.sum(money(c)), F.sum(F.when(F.abs(c) >= LARGE_AMOUNT, c))
    if over is not None:
        exact, large = exact.over(over), large.over(over)
    exact = exact.cast("double")
    return F.when(large.isNull(), exact).otherwise(large + F.coalesce(exact, F.lit(0.0)))
