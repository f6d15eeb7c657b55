"""Period totals equal sums over the single days, for periods of any length and order."""

import datetime as dt

from tillbook.operators.customers import customer_growth_of
from tillbook.operators.periods import sum_over_periods

D = dt.date
PERIODS = [
    ("A", D(2024, 1, 1), D(2024, 1, 31)), ("A", D(2024, 1, 15), D(2024, 2, 15)),  # overlapping
    ("A", D(2024, 1, 10), D(2024, 1, 10)),  # one day
    ("A", D(2022, 6, 1), D(2025, 6, 30)),  # several years
    ("A", D(2024, 2, 1), D(2024, 1, 1)),  # ends before it starts
    ("B", D(2024, 1, 1), D(2024, 1, 31)), ("C", D(2024, 1, 1), D(2024, 1, 31)),
]
DAYS = [("A", D(2021, 1, 1), 1), ("A", D(2023, 12, 31), 2), ("A", D(2024, 1, 1), 4), ("A", D(2024, 1, 10), 8),
        ("A", D(2024, 1, 31), 16), ("A", D(2024, 2, 15), 32), ("A", D(2026, 1, 1), 64), ("A", None, 128),
        ("B", D(2024, 1, 31), 256), (None, D(2024, 1, 5), 512)]


def test_sums_and_balances_equal_brute_force(spark):
    periods = spark.createDataFrame(PERIODS, "company string, from_date date, to_date date")
    daily = spark.createDataFrame(DAYS, "company string, day date, n bigint")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sum_over_periods(periods, daily, "day", {"inside": "n"}, {"ever": "n"}).collect()}
    assert got == {(c, a, b): (sum(n for x, d, n in DAYS if x == c and d and a <= d <= b), sum(n for x, _, n in DAYS if x == c))
                   for c, a, b in PERIODS}


def test_buyer_counts_equal_brute_force(spark):
    periods = spark.createDataFrame(PERIODS, "company string, from_date date, to_date date")
    firsts = spark.createDataFrame(DAYS, "company string, first_date date, customer bigint")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in customer_growth_of(periods, firsts).collect()}
    for c, a, b in PERIODS:
        until = sum(x == c and d is not None and d <= b for x, d, _ in DAYS)
        before = sum(x == c and d is not None and d < a for x, d, _ in DAYS)  # counted on its own, even if b is earlier
        assert got[c, a, b] == (before, until, max(0, until - before))
