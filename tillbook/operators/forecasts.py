"""Forecasts of what each warehouse will sell of an item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sales import attach_lines, submitted_invoices

SPAN_DAYS = 30
#: Spans that make up the long-run average, and past spans that the weights are fitted to.
AVERAGED, FITTED = 12, 6

QUANTITY = "decimal(28,3)"
PLACE = ("item_code", "warehouse")


def sold_quantities(invoices: DataFrame, lines: DataFrame, first=None, last=None) -> DataFrame:
    """Lines of submitted invoices posted from ``first`` to ``last``, None where open."""
    day = F.col("posting_date")
    condition = reduce(Column.__and__, [day >= first] * (first is not None) + [day <= last] * (last is not None), F.lit(True))
    heads = submitted_invoices(invoices, ("name", "posting_date"), condition)
    return attach_lines(heads, lines, (*PLACE, "qty"), selective=first is not None, months=(first, last))


def demand_forecast(sold: DataFrame, cut_off) -> DataFrame:
    """The quantity each warehouse is expected to sell of an item in the 30 days after ``cut_off``.

    A forecast is a weighted sum of the sales of the last 30 days and the average of the last twelve such
    spans.  The two weights are those that would have forecast the last six spans best, by least squares
    over all items and warehouses, so growth and noise are taken as they were.  ``sold`` must end at the cut-off.
    """
    span = F.floor(F.datediff(F.lit(cut_off), "posting_date") / SPAN_DAYS)
    spans = [F.coalesce(F.sum(F.when(span == k, F.col("qty"))), F.lit(0)).cast(QUANTITY).alias(f"span_{k}")
             for k in range(AVERAGED + FITTED)]
    history = sold.groupBy(*PLACE).agg(*spans)

    def recent(k: int) -> Column:
        return F.col(f"span_{k}").cast("double")

    def average(k: int) -> Column:
        return reduce(Column.__add__, [recent(i) for i in range(k, k + AVERAGED)]) / AVERAGED

    past = history.select(F.inline(F.array(*[
        F.struct(recent(k).alias("r"), average(k).alias("a"), recent(k - 1).alias("next")) for k in range(1, FITTED + 1)])))
    sums = past.agg(*[F.sum(F.col(x) * F.col(y)).alias(x + y) for x, y in (("r", "r"), ("r", "a"), ("a", "a"), ("r", "next"), ("a", "next"))])
    # The normal equations of two weights; where they have no single solution, the average stands alone.
    det = F.col("rr") * F.col("aa") - F.col("ra") * F.col("ra")
    solvable = det > 1e-9 * F.col("rr") * F.col("aa")
    weights = sums.select(
        F.when(solvable, (F.col("rnext") * F.col("aa") - F.col("anext") * F.col("ra")) / det).otherwise(0.0).alias("of_recent"),
        F.when(solvable, (F.col("anext") * F.col("rr") - F.col("rnext") * F.col("ra")) / det).otherwise(1.0).alias("of_average"))
    expected = F.col("of_recent") * recent(0) + F.col("of_average") * average(0)
    return history.crossJoin(F.broadcast(weights)).select(
        *PLACE, F.col("span_0").alias("sold_last_30_days"), F.greatest(expected, F.lit(0.0)).alias("forecast_30_days"))


def forecast_error(forecast: DataFrame, sold_after: DataFrame) -> DataFrame:
    """One row: squared errors of the forecast and of repeating the last 30 days, and their ratio.

    ``sold_after`` holds the lines of the 30 days after the cut-off.
    """
    really = sold_after.groupBy(*PLACE).agg(F.sum("qty").alias("really"))
    rows = forecast.join(really, list(PLACE), "left")
    sold = F.coalesce(F.col("really").cast("double"), F.lit(0.0))

    def squared(guess: str) -> Column:
        return F.coalesce(F.sum(F.pow(F.col(guess).cast("double") - sold, 2)), F.lit(0.0))

    errors = rows.agg(F.count(F.lit(1)).alias("forecasts"), squared("forecast_30_days").alias("squared_error"),
                      squared("sold_last_30_days").alias("squared_error_of_repeating"))
    return errors.withColumn("ratio", F.try_divide("squared_error", "squared_error_of_repeating"))
