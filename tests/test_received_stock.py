"""Receipts booked into stock: completed fields, entries set aside, reruns and runs that stopped half-way."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tillbook.operators import inventory
from tillbook.plans import jobs
from tillbook.plans.stores import PublishedStore
from tests.builders import DAY, TS, company, table, tables


def warehouse(name, owner, is_group=False, kind="Stores"):
    return {"name": name, "warehouse_name": kind, "company": owner, "is_group": is_group, "disabled": False}


def receipt(name, items, owner=None, place=None, docstatus=1):
    return {"name": name, "company": owner, "warehouse": place, "docstatus": docstatus, "is_return": False, "supplier": "V",
            "posting_date": DAY, "creation": TS, "items": [(code, None if qty is None else Decimal(qty), Decimal(1)) for code, qty in items]}


def item(name, stocked=True, **more):
    return {"name": name, "item_name": name, "is_stock_item": stocked, "disabled": False} | more


def bin_of(code, place, qty):
    return {"item_code": code, "warehouse": place, "actual_qty": Decimal(qty), "reserved_qty": Decimal(2), "modified": TS}


EXPORT = {
    "companies": [company("A", "A"), company("B", "B")],
    "warehouses": [warehouse("Stores - A", "A"), warehouse("Main - A", "A", kind="Main"), warehouse("All - A", "A", True), warehouse("Shop - B", "B", kind="Shop")],
    "item_catalog": [item("rice"), item("oil"), item("visit", False)],
    "bins": [bin_of("rice", "Stores - A", 5), bin_of("oil", "Shop - B", 1)],
    "purchase_receipts": [
        receipt("1", [("rice", 3), ("rice", "0.5"), ("visit", 1), ("none", 1), (None, 1)], " ", "Stores - A"),
        receipt("2", [("rice", 7)], "A", " "),  # goes to the company's default warehouse
        receipt("3", [("oil", -4), ("rice", None)], None, "Shop - B"),
        receipt("4", [("rice", 1)], "B"),  # the company has no default warehouse
        receipt("5", [("rice", 1)], "A", "All - A"), receipt("6", [("rice", 1)], "A", "Elsewhere"), receipt("7", []),
        receipt("8", [("rice", 100)], "A", "Stores - A", 0)]}


def export(spark, **changes):
    """A data folder with these tables."""
    folder = tempfile.mkdtemp(prefix="export-")
    for name, rows in (EXPORT | changes).items():
        table(spark, name, rows).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def amounts(rows):
    return {(r["item_code"], r["warehouse"]): tuple(float(r[c]) for c in ("previous_qty", "received_qty", "actual_qty")) for r in rows.collect()}


BOOKED = {("rice", "Stores - A"): (5, 3.5, 8.5), ("rice", "Main - A"): (0, 7, 7), ("oil", "Shop - B"): (1, -4, -3), ("rice", "Shop - B"): (0, 0, 0)}


def test_receipts_are_booked_completed_and_set_aside(spark):
    store = tempfile.mkdtemp(prefix="stock-")
    assert amounts(jobs.receive_stock_job(spark, export(spark), store)) == BOOKED
    kept = PublishedStore(spark, store)
    assert {r["name"]: (r["company"], r["warehouse"]) for r in kept.every("receipts").collect()} == {
        "1": ("A", "Stores - A"), "2": ("A", "Main - A"), "3": ("B", "Shop - B"), "4": ("B", None),
        "5": ("A", "All - A"), "6": ("A", "Elsewhere"), "7": (None, None)}
    assert sorted((r["receipt"], r["reason"]) for r in kept.every("set_aside").collect()) == [
        ("1", "not a stock item"), ("1", "unknown item"), ("1", "unknown item"), ("4", "no warehouse"),
        ("5", "group warehouse"), ("6", "unknown warehouse")]


def test_later_runs_book_only_new_receipts(spark):
    store = tempfile.mkdtemp(prefix="stock-")
    jobs.receive_stock_job(spark, export(spark), store)
    again = amounts(jobs.receive_stock_job(spark, export(spark), store))
    assert again == {key: (after, 0, after) for key, (_, _, after) in BOOKED.items()}
    more = export(spark, purchase_receipts=[*EXPORT["purchase_receipts"], receipt("9", [("rice", 1)], "A", "Stores - A")])
    assert amounts(jobs.receive_stock_job(spark, more, store))["rice", "Stores - A"] == (8.5, 1, 9.5)
    bins = PublishedStore(spark, store).latest("bins")
    assert bins.columns == tables(spark).bins.columns and bins.count() == len(BOOKED)


@pytest.mark.parametrize("step", ["bins", "receipts", "set_aside", "publish"])
def test_a_stop_at_any_step_books_nothing_twice(spark, monkeypatch, step):
    store, folder = tempfile.mkdtemp(prefix="stock-"), export(spark)
    write, publish = PublishedStore.write, PublishedStore.publish

    def stop_after(self, name, rows, run_id):
        write(self, name, rows, run_id)
        if name == step:
            raise KeyboardInterrupt

    def stop_before(self, run_id):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(PublishedStore, "write", stop_after)
        broken.setattr(PublishedStore, "publish", stop_before)
        jobs.receive_stock_job(spark, folder, store)
    assert PublishedStore.publish is publish and PublishedStore(spark, store).latest("bins") is None
    assert amounts(jobs.receive_stock_job(spark, folder, store)) == BOOKED
    assert PublishedStore(spark, store).every("receipts").count() == 7


def test_untouched_bins_keep_their_time(spark):
    bins = table(spark, "bins", EXPORT["bins"])
    entries = spark.createDataFrame([("oil", "Shop - B", Decimal(1), None)], "item_code string, warehouse string, qty decimal(18,3), reason string")
    later = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    from pyspark.sql import functions as F
    rows = inventory.updated_bins(bins, inventory.received_stock(bins, entries), F.lit(later))
    times = {r["item_code"]: (r["modified"], r["reserved_qty"]) for r in rows.collect()}
    assert times["oil"][0] > times["rice"][0] and times["rice"] == (bins.first()["modified"], 2)


def test_last_purchase_ties_within_one_invoice(spark):
    def bought(name, items, day=DAY, is_return=False):
        return {"name": name, "company": "A", "supplier": f"of {name}", "posting_date": day, "docstatus": 1, "is_return": is_return,
                "items": [(code, Decimal(1), Decimal(rate)) for code, rate in items]}

    rows = inventory.last_purchases(table(spark, "purchase_invoices", [
        bought("P1", [("rice", 9)]), bought("P2", [("rice", 1), ("rice", 3), ("oil", 4)]), bought("P9", [("oil", 5)], DAY - dt.timedelta(days=1)),
        bought("P8", [("rice", 7)], is_return=True)])).collect()
    assert {r["item_code"]: (r["last_supplier"], int(r["last_rate"])) for r in rows} == {"rice": ("of P2", 3), "oil": ("of P2", 4)}


def test_restock_list_keeps_bins_of_unknown_warehouses(spark):
    t = tables(spark, item_catalog=[item("rice", reorder_point=9)], bins=[bin_of("rice", "Nowhere", "2.5")])
    row = inventory.restock_list(t.bins, t.item_catalog, t.warehouses, t.sales_invoices, t.sales_invoice_items, t.purchase_invoices, DAY, DAY).first()
    assert (row["company"], float(row["shortage"]), row["sold_30_days"], row["last_supplier"]) == (None, 6.5, 0, None)
