"""Column expressions shared by the operators (all built-in Spark SQL)."""

from tillbook.functions.expr import (
    WHITESPACE, blank_or_null, py_round2, safe_div, strip_ws, trunc_to_long, utc_date,
    when_blank,
)
from tillbook.functions.display import money_text, number_text, percent_text, whole_money_text

__all__ = [
    "WHITESPACE", "blank_or_null", "py_round2", "safe_div", "strip_ws", "trunc_to_long",
    "utc_date", "when_blank", "money_text", "number_text", "percent_text", "whole_money_text",
]
