"""Parsing the raw strings the crawler stores (ratings, scores, counts).

All parsing is by pattern plus ``try_cast``, so junk such as ``-``, ``?`` or ``4.5/5``
gives null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped as white space at both ends of a value: ASCII white space, the
# information separators, NEL, no-break space and the Unicode space separators.
STRIP_CLASS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

# A plain decimal number: optional sign, digits, optional fraction (or a bare fraction).
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# The stricter form shown in page summary blocks: sign, digits, optional fraction digits.
PLAIN_NUMBER_PATTERN = "^[+-]?[0-9]+([.][0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Removes leading and trailing white space (not just the space character)."""
    return F.regexp_replace(col, F.lit(f"^{STRIP_CLASS}+|{STRIP_CLASS}+$"), F.lit(""))


def decimal_or_null(col: Column) -> Column:
    """The value as a double when, trimmed, it reads as a decimal number; else null."""
    trimmed = strip_ws(col)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def reads_as_decimal(col: Column) -> Column:
    return F.coalesce(strip_ws(col).rlike(DECIMAL_PATTERN), F.lit(False))
