"""Column expressions that turn raw extract text into typed values.

Every extract column arrives as text.  These helpers decide what counts as a
missing value and how text becomes dates, integers and floats.  They are
plain Catalyst expressions, so they run inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that bulk tab-separated readers treat as a missing value
# (compared case-sensitively, after no trimming).  The empty string is one.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Calendar years a grant or filing date may carry; dates outside are unknown.
MIN_DATE_YEAR = 1678
MAX_DATE_YEAR = 2261

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"
_EDGE_BLANKS = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKEN_LIST = ", ".join(_sql_string(t) for t in MISSING_TOKENS)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or one of ``MISSING_TOKENS``."""
    if isinstance(c, str):
        return F.expr(f"({_quoted(c)} IS NULL OR {_quoted(c)} IN ({_TOKEN_LIST}))")
    return c.isNull() | c.isin(*MISSING_TOKENS)


def nullify_missing(c: str | Column) -> Column:
    """The value itself, or NULL when it is missing.

    For a column given by name the expression is built from SQL text in one
    call, which keeps plan construction cheap for wide extracts.
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_quoted(c)} IN ({_TOKEN_LIST}) THEN NULL ELSE {_quoted(c)} END")
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_whitespace(c: str | Column) -> Column:
    """Remove Unicode whitespace (tabs and newlines included) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def strip_blanks(c: str | Column) -> Column:
    """Remove spaces, tabs and line breaks at both ends of an identifier."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def parse_iso_date(c: str | Column) -> Column:
    """Date of exact ``yyyy-MM-dd`` text naming a real calendar day.

    Anything else (other layouts, impossible days such as Feb 30, years
    outside 1678-2261) gives NULL instead of an error.  The year bound is a
    check on the leading digits, so the text is parsed once.
    """
    c = _col(c)
    well_formed = c.rlike(_ISO_DATE) & F.substring(c, 1, 4).between(f"{MIN_DATE_YEAR:04d}", f"{MAX_DATE_YEAR:04d}")
    return F.when(well_formed, F.try_to_date(c, "yyyy-MM-dd"))


def is_integer_text(c: str | Column) -> Column:
    """True for an optional minus sign followed by decimal digits."""
    return _col(c).rlike(_INTEGER_TEXT)


def parse_integer_text(c: str | Column) -> Column:
    """Integer value of integer text; NULL for anything else or on overflow."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def is_number_text(c: str | Column) -> Column:
    """True for decimal or scientific text, with or without a sign."""
    return _col(c).rlike(_NUMBER_TEXT)


def parse_number(c: str | Column) -> Column:
    """Double value of decimal or scientific text; NULL for anything else."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_integral_number(c: str | Column) -> Column:
    """Integer value of numeric text without a fraction (``'2.0'`` gives 2)."""
    d = parse_number(c)
    return F.when((d == F.floor(d)) & d.between(-(2**31), 2**31 - 1), d.cast("int"))


def parse_flag(c: str | Column) -> Column:
    """0 or 1 from exactly ``'0'`` or ``'1'``; NULL for anything else."""
    c = _col(c)
    return F.when(c.isin("0", "1"), c.cast("tinyint"))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by a space, stripped; NULL when empty."""
    joined = strip_whitespace(
        F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))
    )
    return F.when(joined != "", joined)
