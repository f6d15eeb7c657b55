"""Reporting periods and sums of daily measures over them.

Facts are first reduced to one row per company and day; a period total is the
difference of the running totals at its inclusive bounds.  Periods may overlap
and have any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_KEYS = ("company", "from_date", "to_date")

# Order of events within one day of a running total.
BEFORE_DAY, ON_DAY, AFTER_DAY = 0, 1, 2


def month_periods(companies: DataFrame, first_month, last_month) -> DataFrame:
    """Every company with every calendar month from ``first_month`` to ``last_month``."""
    months = F.sequence(F.trunc(F.lit(first_month), "month"),
                        F.trunc(F.lit(last_month), "month"), F.expr("INTERVAL 1 MONTH"))
    return companies.select(F.col("name").alias("company"),
                            F.explode(months).alias("from_date")).select(
        "company", "from_date", F.last_day("from_date").alias("to_date"))


def totals_at_bounds(periods: DataFrame, daily: DataFrame, date_col: str, sums: dict[str, str],
                     balances: dict[str, str] | None = None) -> DataFrame:
    """Running totals of daily columns at both ends of each period.

    ``daily`` has one row per company and ``date_col``.  Per output name in ``sums``
    the result has a struct of the company's totals ``before`` the period's first day and
    ``after`` its last one; ``balances`` are sums over all days.  A company's days and its
    periods' bounds are ordered together, so a period meets two rows, not all days.
    """
    balances = balances or {}
    columns = {*sums.values(), *balances.values()}
    days = daily.where(F.col("company").isNotNull()).select(
        "company", F.col(date_col).alias("day"), F.lit(ON_DAY).alias("turn"), *columns)
    bounds = periods.select(*PERIOD_KEYS, F.inline(F.array(
        F.struct(F.col("from_date").alias("day"), F.lit(BEFORE_DAY).alias("turn")),
        F.struct(F.col("to_date").alias("day"), F.lit(AFTER_DAY).alias("turn")))))
    company = Window.partitionBy("company")
    so_far = company.orderBy("day", "turn")
    read = bounds.unionByName(days, allowMissingColumns=True).select(
        *PERIOD_KEYS, "turn",
        *[F.coalesce(F.sum(src).over(so_far), F.lit(0)).alias(out) for out, src in sums.items()],
        *[F.sum(src).over(company).alias(out) for out, src in balances.items()],
    ).where(F.col("turn") != ON_DAY)

    def at(turn: int, name: str) -> Column:
        return F.max(F.when(F.col("turn") == turn, F.col(name)))

    return read.groupBy(*PERIOD_KEYS).agg(
        *[F.struct(at(BEFORE_DAY, out).alias("before"), at(AFTER_DAY, out).alias("after")).alias(out) for out in sums],
        *[F.max(out).alias(out) for out in balances])


def sum_over_periods(periods: DataFrame, daily: DataFrame, date_col: str, sums: dict[str, str],
                     balances: dict[str, str] | None = None) -> DataFrame:
    """For each period, the sum of daily columns whose day falls in the period.

    ``sums`` maps an output name to a daily column; ``balances`` does so for sums over all
    days.  Periods without data, or that end before they start, get 0.
    """
    totals = totals_at_bounds(periods, daily, date_col, sums, balances)
    inside = F.col("from_date") <= F.col("to_date")
    return totals.select(*PERIOD_KEYS, *[
        F.when(inside, F.col(out)["after"] - F.col(out)["before"]).otherwise(F.lit(0)).alias(out) for out in sums],
        *[F.coalesce(out, F.lit(0)).alias(out) for out in balances or {}])
