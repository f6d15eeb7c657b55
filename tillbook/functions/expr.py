"""Scalar expressions: trimming, guarded division, rounding, dates.

All helpers return ``Column`` objects made of built-in functions, so they stay
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts in the Basic Multilingual
# Plane: ASCII white space, the information separators, NEL, no-break space and
# the Unicode space separators.  Form text is trimmed of exactly these.
WHITESPACE = "".join(ch for ch in map(chr, range(0x10000)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space, Unicode spaces included; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_or_null(c) -> Column:
    """True when the text is null or empty after trimming white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def when_blank(c, default) -> Column:
    """``c`` unless it is null or exactly empty, else ``default``."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), default).otherwise(c)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def trunc_to_long(c) -> Column:
    """Drop the fraction toward zero (1.9 -> 1, -2.9 -> -2) as BIGINT."""
    return _col(c).cast("long")


def py_round2(c) -> Column:
    """Round a double to 2 places from its exact binary value, ties to even.

    This matches Python's ``round(x, 2)``: DecimalFormat with pattern ``0.00``
    rounds the exact value of the double half-even, where ``round``/``bround``
    first scale by 100 and so round a value that is no longer exact.
    """
    text = F.call_function("format_number", _col(c).cast("double"), F.lit("0.00"))
    return text.cast("double")


def safe_div(num, den) -> Column:
    """``py_round2(num / den)`` in doubles, or 0.0 when ``den`` is 0 or null."""
    num = F.coalesce(_col(num).cast("double"), F.lit(0.0))
    # try_divide gives null for both; naming the divisor once keeps nested ratios small.
    return py_round2(F.coalesce(F.try_divide(num, _col(den).cast("double")), F.lit(0.0)))
