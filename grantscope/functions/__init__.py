"""Column expressions shared by the cleaning jobs and the reports."""

from grantscope.functions.numeric import growth_percent, percent_half_up, truncate_rounded
from grantscope.functions.text import (
    MISSING_TOKENS,
    full_name,
    is_integer_text,
    is_missing,
    is_number_text,
    nullify_missing,
    parse_flag,
    parse_integer_text,
    parse_integral_number,
    parse_iso_date,
    parse_number,
    strip_blanks,
    strip_whitespace,
)

__all__ = [
    "MISSING_TOKENS",
    "full_name",
    "growth_percent",
    "is_integer_text",
    "is_missing",
    "is_number_text",
    "nullify_missing",
    "parse_flag",
    "parse_integer_text",
    "parse_integral_number",
    "parse_iso_date",
    "parse_number",
    "percent_half_up",
    "strip_blanks",
    "strip_whitespace",
    "truncate_rounded",
]
