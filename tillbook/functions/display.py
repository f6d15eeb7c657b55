"""Text forms of KPI values as shown to shop owners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fmt(c: Column, pattern: str) -> Column:
    return F.call_function("format_number", c.cast("double"), F.lit(pattern))


def percent_text(c: Column) -> Column:
    """A fraction as a percent with one decimal, ties to even: 0.153 -> '15.3%'."""
    return F.concat(_fmt(F.coalesce(c, F.lit(0.0)) * F.lit(100.0), "0.0"), F.lit("%"))


def number_text(c: Column) -> Column:
    """At least one and at most two decimals: 3.33 -> '3.33', 7 -> '7.0'."""
    return _fmt(F.coalesce(c, F.lit(0.0)), "0.0#")


def money_text(c: Column, guarded: Column) -> Column:
    """'ETB ' and the amount ('ETB 500.0'); 'ETB 0' when a guard produced the zero."""
    return F.when(guarded, F.lit("ETB 0")).otherwise(F.concat(F.lit("ETB "), number_text(c)))


def whole_money_text(c: Column) -> Column:
    """'ETB ' and a whole amount with thousands separators: 'ETB 20,000'."""
    return F.concat(F.lit("ETB "), F.format_number(F.coalesce(c, F.lit(0)).cast("long"), 0))
