"""Column expressions that clean and type the raw text of the export files.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the work stays inside whole-stage code generation; nothing runs
in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing": the default missing-value markers of the
# pandas CSV reader, which the export files' consumers rely on. Any value
# exactly equal to one of them is treated as NULL.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters Python's str.strip() removes: ASCII white space, the four
# information separators and the Unicode space characters (no-break space
# included). Written as a regex class usable by both Java and RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# An ISP timestamp must be written exactly like this before it is parsed.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# A price is a plain decimal number: optional sign, digits, an optional
# fraction (a point and digits) and an optional exponent.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def digest_sql(values) -> str:
    """SQL: the SHA-256 of several values together, as 32 bytes.

    Every text is led by its length and a NULL is a mark of its own, so only
    equal lists of values give equal bytes. It is a short key for wide rows.
    """
    texts = [f"CAST({v} AS STRING)" for v in values]
    parts = ", ".join(f"coalesce(concat(CAST(octet_length({t}) AS STRING), ':', {t}), '-')" for t in texts)
    return f"unhex(sha2(CAST(concat({parts}) AS BINARY), 256))"


# Every conversion below exists twice: as SQL expression text (``*_sql``,
# taking SQL text) and as a Column. The jobs build their wide projections
# from the SQL text, parsed once per column on the JVM side; building the
# same expressions from Column objects costs one JVM round trip per literal,
# function and operator, which dominates planning time for these jobs.
_TOKENS_SQL = "(" + ", ".join(sql_string(t) for t in NULL_TOKENS) + ")"


def in_list_sql(values) -> str:
    """SQL text ``(v1, v2, ...)`` of string literals."""
    return "(" + ", ".join(sql_string(v) for v in values) + ")"


def isin_sql(name: str, values) -> Column:
    """``name IN (values)`` for a column name, built as one parsed expression."""
    return F.expr(f"{quote(name)} IN {in_list_sql(values)}")


def null_if_token_sql(e: str) -> str:
    """SQL: NULL when ``e`` is NULL or exactly one of ``NULL_TOKENS``.

    ``e`` is SQL text; a bare identifier is taken as a column name.
    """
    e = quote(e) if e.isidentifier() else e
    return f"(CASE WHEN {e} IN {_TOKENS_SQL} THEN NULL ELSE {e} END)"


def is_null_token_sql(e: str) -> str:
    e = quote(e) if e.isidentifier() else e
    return f"coalesce({e} IN {_TOKENS_SQL}, false)"


def strip_sql(e: str) -> str:
    pattern = sql_string(f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$")
    return f"regexp_replace({e}, {pattern}, '')"


def parse_timestamp_sql(e: str) -> str:
    return f"(CASE WHEN {e} RLIKE {sql_string(TIMESTAMP_PATTERN)} THEN try_cast({e} AS TIMESTAMP_NTZ) END)"


def parse_number_sql(e: str) -> str:
    return f"(CASE WHEN {e} RLIKE {sql_string(NUMBER_PATTERN)} THEN try_cast({e} AS DOUBLE) END)"


def floor_hour_sql(e: str) -> str:
    return f"timestampadd(HOUR, hour({e}), CAST(CAST({e} AS DATE) AS TIMESTAMP_NTZ))"


def file_month_sql(e: str) -> str:
    return (
        f"(CASE WHEN {e} RLIKE {sql_string(r'^\d{4}_\d{2}')} THEN "
        f"try_cast(concat(substring({e}, 1, 4), '-', substring({e}, 6, 2), '-01') AS DATE) END)"
    )


def normalize_direction_sql(e: str) -> str:
    d = f"lower({strip_sql(e)})"
    return (
        f"(CASE WHEN {d} IN {in_list_sql(UP_SPELLINGS)} THEN 'Up' "
        f"WHEN {d} IN {in_list_sql(DOWN_SPELLINGS)} THEN 'Down' END)"
    )


def resolution_multiplier_sql(e: str) -> str:
    return f"(CASE WHEN {e} = 'PT15M' THEN 4 WHEN {e} = 'PT30M' THEN 2 ELSE 1 END)"


def null_if_token(c: Column | str) -> Column:
    """NULL when the text is NULL or exactly one of ``NULL_TOKENS``."""
    if isinstance(c, str):
        return F.expr(null_if_token_sql(quote(c)))
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_null_token(c: Column | str) -> Column:
    """True when the text is present and is one of ``NULL_TOKENS``."""
    if isinstance(c, str):
        return F.expr(is_null_token_sql(quote(c)))
    return F.coalesce(c.isin(*NULL_TOKENS), F.lit(False))


def strip_text(c: Column | str) -> Column:
    """Removes leading and trailing white space, tabs and no-break spaces too."""
    if isinstance(c, str):
        return F.expr(strip_sql(quote(c)))
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real calendar time, else NULL.

    Plain (zone-less) time: the result is ``timestamp_ntz`` and never moves
    with the session time zone.
    """
    if isinstance(c, str):
        return F.expr(parse_timestamp_sql(quote(c)))
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_number(c: Column | str) -> Column:
    """The number a text spells by ``NUMBER_PATTERN``, else NULL.

    Texts such as ``1,5``, ``abc``, ``-``, ``NaN`` or ``Infinity`` are NULL,
    so no NaN ever reaches an average.
    """
    if isinstance(c, str):
        return F.expr(parse_number_sql(quote(c)))
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def floor_hour(ts: Column | str) -> Column:
    """Floors a ``timestamp_ntz`` to its hour without any time-zone shift."""
    if isinstance(ts, str):
        return F.expr(floor_hour_sql(quote(ts)))
    midnight = ts.cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(ts), midnight)


def month_start(month: str) -> str:
    """``'2025-03'`` -> ``'2025-03-01 00:00:00'``; validates the text."""
    year, mon = (int(p) for p in month.split("-"))
    if not 1 <= mon <= 12:
        raise ValueError(f"not a month: {month!r}")
    return f"{year:04d}-{mon:02d}-01 00:00:00"


def month_after(month: str) -> str:
    """First instant after ``month`` (``'2025-12'`` -> ``'2026-01-01 00:00:00'``)."""
    year, mon = (int(p) for p in month.split("-"))
    if not 1 <= mon <= 12:
        raise ValueError(f"not a month: {month!r}")
    year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01 00:00:00"


def month_bounds(
    start_month: str | None, end_month: str | None
) -> tuple[str, str] | None:
    """Half-open bounds ``[first of start, first after end)`` as text.

    ``None`` when either month is absent, which means "no period filter".
    A reversed range gives an empty interval, so it selects nothing.
    """
    if not start_month or not end_month:
        return None
    return month_start(start_month), month_after(end_month)


def in_period_sql(e: str, bounds: tuple[str, str] | None) -> str:
    if bounds is None:
        return f"({e} IS NOT NULL)"
    lo, hi = bounds
    return f"({e} >= TIMESTAMP_NTZ {sql_string(lo)} AND {e} < TIMESTAMP_NTZ {sql_string(hi)})"


def in_period(ts: Column | str, bounds: tuple[str, str] | None) -> Column:
    """``lo <= ts < hi``; always true (for present times) without bounds."""
    if isinstance(ts, str):
        return F.expr(in_period_sql(quote(ts), bounds))
    if bounds is None:
        return ts.isNotNull()
    lo, hi = bounds
    return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))


def file_month(file_name: Column | str) -> Column:
    """First day of the month named by the leading ``yyyy_MM`` of a file name."""
    if isinstance(file_name, str):
        return F.expr(file_month_sql(quote(file_name)))
    name = file_name
    return F.when(
        name.rlike(r"^\d{4}_\d{2}"),
        F.concat(F.substring(name, 1, 4), F.lit("-"), F.substring(name, 6, 2), F.lit("-01"))
        .try_cast("date"),
    )


# Direction spellings, compared after strip and lower-case.
UP_SPELLINGS = ("up", "upward", "upwards", "+")
DOWN_SPELLINGS = ("down", "downward", "downwards", "-")


def normalize_direction(c: Column | str) -> Column:
    """``Up`` / ``Down`` for the known spellings after strip and lower-case, else NULL."""
    if isinstance(c, str):
        return F.expr(normalize_direction_sql(quote(c)))
    d = F.lower(strip_text(c))
    return F.when(d.isin(*UP_SPELLINGS), F.lit("Up")).when(d.isin(*DOWN_SPELLINGS), F.lit("Down"))


def resolution_multiplier(c: Column | str) -> Column:
    """Converts a per-ISP price to per hour: 4 for PT15M, 2 for PT30M, else 1."""
    if isinstance(c, str):
        return F.expr(resolution_multiplier_sql(quote(c)))
    return F.when(c == "PT15M", F.lit(4)).when(c == "PT30M", F.lit(2)).otherwise(F.lit(1))
