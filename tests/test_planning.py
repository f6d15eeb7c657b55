"""Collection lists, tax returns, retention, baskets and forecasts on rows built for each case."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tillbook.operators import baskets, customers, forecasts, tax_returns
from tillbook.plans import jobs
from tillbook.plans.stores import PublishedStore
from tests.builders import DAY, company, customer, invoice, line, table


def days_ago(n):
    return DAY - dt.timedelta(days=n)


def test_unpaid_invoices_fall_into_their_age(spark):
    unpaid = [invoice(f"I{age}", "S", 1, customer="C", outstanding=2 ** n, day=days_ago(age))
              for n, age in enumerate((-3, 0, 30, 31, 60, 61, 90, 91))]
    others = [invoice("I0", "S", 1, customer="C", outstanding=2, day=DAY), invoice("N", "S", 1, customer=None, outstanding=5),
              invoice("M", "S", 1, customer=None, outstanding=6), invoice("R", "S", 1, customer="C", outstanding=-9),
              invoice("D", "S", 1, customer="C", outstanding=9, docstatus=0)]
    rows = customers.credit_ageing(table(spark, "customers", [customer("C", mobile="09")]), table(spark, "sales_invoices", unpaid + others), DAY)
    got = {r["customer"]: r for r in rows.collect()}
    assert [int(got["C"][c]) for c in customers.AGE_LIMITS] == [1 + 2 + 4, 8 + 16, 32 + 64, 128]
    assert (got["C"]["phone"], got["C"]["unpaid_invoices"], got["C"]["oldest_invoice"]) == ("09", 8, days_ago(91))
    assert (int(got[None]["total_due"]), got[None]["customer_name"]) == (11, None)


def test_buyers_come_back_or_not(spark):
    def sale(name, who, month, amount, shop="S"):
        return invoice(name, shop, amount, customer=who, day=dt.date(2025, month, 28))

    rows = [sale("1", "A", 4, 10), sale("2", "B", 4, 5), sale("3", "A", 6, 7), sale("4", "A", 6, -2), sale("5", "A", 5, 3, "T"),
            sale("6", "Walk-in Customer", 4, 99), sale("7", None, 4, 99), sale("8", "C", 7, 99)]
    got = customers.customer_retention(table(spark, "sales_invoices", rows), dt.date(2025, 4, 1), dt.date(2025, 6, 1)).collect()
    assert sorted((r["company"], r["cohort"].month, r["months_since"], r["cohort_size"], r["active_customers"], r["retention"], int(r["sales"])) for r in got) == [
        ("S", 4, 0, 2, 2, 1.0, 15), ("S", 4, 1, 2, 0, 0.0, 0), ("S", 4, 2, 2, 1, 0.5, 5), ("T", 5, 0, 1, 1, 1.0, 3), ("T", 5, 1, 1, 0, 0.0, 0)]


def test_pairs_of_a_basket(spark):
    heads = [invoice(n, "S", 1) for n in "ABCC"] + [invoice("E", "S", 1), invoice("R", "S", 1) | {"is_return": True}]
    lines = [line("1", "A", "x", 1), line("2", "A", "y", 1), line("3", "A", "x", 2), line("4", "B", "y", 1), line("4", "B", "y", 1),
             line("5", "B", "x", 1), line("6", "B", "é", 1), line("7", "C", "X", 1), line("8", "R", "x", 1), line("9", "R", "z", 1)]
    sets = baskets.item_sets(table(spark, "sales_invoices", heads), table(spark, "sales_invoice_items", lines))
    got = baskets.items_bought_together(sets).collect()
    assert sorted(tuple(r)[1:] for r in got) == [("x", "y", 2, 2, 2, 1.5), ("x", "é", 1, 2, 1, 1.5), ("y", "é", 1, 2, 1, 1.5)]


def test_tax_due_and_untaxed_invoices(spark):
    def tax(*amounts):
        return [{"description": "t", "rate": None, "tax_amount": a and Decimal(a)} for a in amounts]

    shops = [company("V", "V", tax_type="VAT", vat_tin="  12\t"), company("O", "O", tax_type="vat", vat_tin=" "), company("N", "N", tax_type="None")]
    sales = [invoice("1", "V", 100, taxes=tax("15", None)), invoice("2", "V", 40, taxes=tax("3", "-3")), invoice("3", "V", -10, taxes=tax("-1.5")),
             invoice("4", "O", 50) | {"taxes": None}, invoice("5", "N", 50), invoice("6", "unknown", 50)]
    shops, sales = table(spark, "companies", shops), table(spark, "sales_invoices", sales)
    got = {r["company"]: (r["tin"], *(float(r[c]) for c in ("taxed_sales", "untaxed_sales", "tax_charged", "expected_tax", "difference")))
           for r in tax_returns.sales_tax_return(shops, sales).collect()}
    assert got == {"V": ("12", 90, 40, 13.5, 19.5, -6), "O": (None, 0, 50, 0, 1, -1), "N": (None, 0, 50, 0, 0, 0), "unknown": (None, 0, 50, 0, 0, 0)}
    assert {r["name"] for r in tax_returns.untaxed_invoices(shops, sales).collect()} == {"2", "4"}


def test_forecast_beats_repeating_the_last_days(spark, mid_dir):
    store = tempfile.mkdtemp(prefix="forecast-")
    rows = jobs.demand_forecast_job(spark, mid_dir, store=store).collect()
    assert all(0 <= r["forecast_30_days"] < float("inf") for r in rows)
    error = PublishedStore(spark, store).latest("errors").first()
    assert error["forecasts"] == len(rows) and error["ratio"] < 0.9


def exported(spark, sales, lines):
    folder = tempfile.mkdtemp(prefix="demand-")
    for name, rows in {"sales_invoices": sales, "sales_invoice_items": lines}.items():
        table(spark, name, rows).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_forecast_ignores_what_comes_after_the_cut_off(spark):
    def sold(n, age, qty, item="x"):
        return invoice(f"I{n}", "S", 1, day=days_ago(age)), line(f"L{n}", f"I{n}", item, qty)

    past = [sold(1, 0, 4), sold(2, 29, 3), sold(3, 30, 5), sold(4, 700, 1, "old"), sold(5, 3, -2, "back")]
    results = []
    for rows in (past, past + [sold(6, -1, 50), sold(7, -2, 50, "new")]):
        heads, lines = zip(*rows)
        got = jobs.demand_forecast_job(spark, exported(spark, list(heads), list(lines)), DAY).collect()
        results.append({r["item_code"]: (int(r["sold_last_30_days"]), r["forecast_30_days"]) for r in got})
    assert results[0] == results[1]
    assert {k: v[0] for k, v in results[0].items()} == {"x": 7, "old": 0, "back": -2}
    assert results[0]["old"][1] == results[0]["back"][1] == 0


@pytest.mark.parametrize("sales", [[], [invoice("I", "S", 1)]])
def test_forecast_without_sales_is_empty(spark, sales):
    store = tempfile.mkdtemp(prefix="forecast-")
    assert jobs.demand_forecast_job(spark, exported(spark, sales, []), DAY, store).count() == 0
    assert PublishedStore(spark, store).latest("errors").first()["ratio"] is None


def test_weights_follow_steady_sales(spark):
    rows = [(f"{i}", "W", dt.date(2025, 7, 7) - dt.timedelta(days=30 * k), Decimal(i + 1)) for i in range(5) for k in range(18)]
    sold = spark.createDataFrame(rows, "item_code string, warehouse string, posting_date date, qty decimal(18,3)")
    got = {r["item_code"]: r["forecast_30_days"] for r in forecasts.demand_forecast(sold, DAY).collect()}
    assert got == pytest.approx({f"{i}": i + 1 for i in range(5)})
