"""Column expressions that turn raw form text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tintlab.schemas import STATUS_FAIL, STATUS_PASS

# Cell texts a spreadsheet reader treats as missing, compared exactly on the raw cell.
READER_NULL_TOKENS = [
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
]

# Texts that still mean "missing" once a cell has been trimmed.
TRIMMED_NULL_TOKENS = ["", "nan", "None"]

# Characters trimmed from both ends of a cell: Unicode white space plus the
# information separators U+001C..U+001F (the set Python's str.strip removes).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# An ISO date, optionally followed by a time of day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Literal sets are built once and shared by every expression that tests against
# them: a form has dozens of columns, and a literal per list item per column
# would make building the plan itself slow.
@lru_cache(maxsize=None)
def _text_array(values: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values])


@lru_cache(maxsize=None)
def _text_literal(value: str) -> Column:
    return F.lit(value)


def _sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly (every character \\u-escaped)."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in value) + "'"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def reader_nulls_sql(x: str) -> str:
    """SQL text of :func:`reader_nulls` applied to the SQL expression ``x``."""
    tokens = ", ".join(_sql_text(t) for t in READER_NULL_TOKENS)
    return f"CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END"


def has_value_sql(x: str) -> str:
    """SQL text: the raw cell ``x`` is present and not a reader null token."""
    tokens = ", ".join(_sql_text(t) for t in READER_NULL_TOKENS)
    return f"({x} IS NOT NULL AND NOT {x} IN ({tokens}))"


def trim_unicode_sql(x: str) -> str:
    """SQL text of :func:`trim_unicode` applied to the SQL expression ``x``."""
    ws = _sql_text(WHITESPACE_CHARS)
    return (
        f"CASE WHEN instr({ws}, substring({x}, 1, 1)) > 0 OR instr({ws}, substring({x}, -1, 1)) > 0 "
        f"THEN btrim({x}, {ws}) ELSE {x} END"
    )


def null_if_missing_sql(x: str) -> str:
    """SQL text of :func:`null_if_missing` applied to the SQL expression ``x``."""
    tokens = ", ".join(_sql_text(t) for t in TRIMMED_NULL_TOKENS)
    return f"CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END"


def reader_nulls(c: Column | str) -> Column:
    """NULL when the whole raw cell is one of the reader's null tokens, else the cell unchanged."""
    c = _col(c)
    return F.when(~F.array_contains(_text_array(tuple(READER_NULL_TOKENS)), c), c)


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (Spark's one-argument ``trim`` only strips U+0020).

    ``btrim`` with an explicit character set does the trimming; it runs only for
    cells whose first or last character is white space, which most cells are not,
    so the common case costs two one-character lookups.
    """
    c = _col(c)
    ws = _text_literal(WHITESPACE_CHARS)
    edge = (F.instr(ws, F.substring(c, 1, 1)) > 0) | (F.instr(ws, F.substring(c, -1, 1)) > 0)
    return F.when(edge, F.btrim(c, ws)).otherwise(c)


def null_if_missing(trimmed: Column | str) -> Column:
    """NULL for the trimmed texts that mean "missing", else the text."""
    t = _col(trimmed)
    return F.when(~F.array_contains(_text_array(tuple(TRIMMED_NULL_TOKENS)), t), t)


def clean_text(c: Column | str) -> Column:
    """Trim, then map the texts that mean "missing" to NULL. Idempotent."""
    return null_if_missing(trim_unicode(c))


def form_cell(c: Column | str) -> Column:
    """Full clean-up of one raw form cell: reader null tokens first, then :func:`clean_text`."""
    return clean_text(reader_nulls(c))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text to DATE (time of day dropped); anything else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(ISO_DATE_PATTERN),
        F.coalesce(
            F.try_to_date(c, "yyyy-MM-dd"),
            F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))),
        ),
    )


def parse_double(c: Column | str) -> Column:
    """Plain decimal text to DOUBLE; thousands separators, units, ``inf`` and the like give NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_integral(c: Column | str) -> Column:
    """Decimal text with an integral value (``3``, ``3.0``, ``3e0``) to BIGINT; fractions give NULL."""
    d = parse_double(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def pass_fail(c: Column | str) -> Column:
    """Pass text to true, fail text to false, anything else NULL."""
    c = _col(c)
    return F.when(c == STATUS_PASS, F.lit(True)).when(c == STATUS_FAIL, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def key_part(c: Column | str, null_as: str = "") -> Column:
    """Text of one record-key part, with NULL shown as ``null_as``."""
    return F.coalesce(_col(c).cast("string"), F.lit(null_as))


def record_key(*parts: Column) -> Column:
    """Join key parts with ``_``; unlike ``concat_ws`` an empty part still leaves its separator."""
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit("_"))
        out.append(p)
    return F.concat(*out)


def month_start(c: Column | str) -> Column:
    """First day of the month of a DATE, as DATE (NULL stays NULL)."""
    return F.trunc(_col(c), "MM")


def is_filled(c: Column | str) -> Column:
    """1 when the text is non-NULL and not empty after trimming Unicode white space, else 0."""
    return F.when(F.coalesce(trim_unicode(c), F.lit("")) != "", F.lit(1)).otherwise(F.lit(0))
