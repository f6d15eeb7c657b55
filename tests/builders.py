"""Small typed tables built row by row for tests (missing columns are null)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from tillbook.schemas import TABLE_DDL
from tillbook.sources import Tables

D = Decimal
DAY = dt.date(2025, 7, 7)
TS = dt.datetime(2025, 7, 7, 9, 0, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]):
    ddl = TABLE_DDL[name]
    schema = spark.createDataFrame([], ddl).schema
    cols = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def company(name, abbr, is_group=False, **form):
    row = {"name": name, "abbr": abbr, "is_group": is_group, "default_currency": "ETB",
           "country": "Ethiopia", "creation": TS}
    row.update(form)
    return row


def invoice(name, company_name, amount, *, docstatus=1, day=DAY, customer="CUST-1",
            method="Cash", outstanding=0, net=None, created=None, taxes=None):
    return {"name": name, "company": company_name, "customer": customer, "posting_date": day,
            "creation": created or dt.datetime.combine(day, dt.time(10), dt.timezone.utc),
            "docstatus": docstatus, "status": "Paid", "is_return": False, "currency": "ETB",
            "net_total": D(str(net if net is not None else amount)),
            "total_taxes_and_charges": D("0"), "grand_total": D(str(amount)),
            "outstanding_amount": D(str(outstanding)), "payment_method": method,
            "taxes": taxes or []}


def line(name, parent, item_code, qty, *, item_name=None, amount=0, rate=0, cost=None, idx=1):
    return {"name": name, "parent": parent, "idx": idx, "item_code": item_code,
            "item_name": item_name or f"Item {item_code}", "qty": D(str(qty)), "uom": "Nos",
            "rate": D(str(rate)), "amount": D(str(amount)),
            "valuation_rate": None if cost is None else D(str(cost)), "warehouse": "Stores - A"}


def customer(name, *, disabled=False, created=TS, mobile=None, customer_name=None):
    return {"name": name, "customer_name": customer_name or name, "customer_group": "Individual",
            "territory": "All Territories", "mobile_no": mobile, "disabled": disabled,
            "creation": created}


def tables(spark: SparkSession, **frames) -> Tables:
    """A Tables object from row lists; tables not given are empty."""
    built = {name: table(spark, name, frames.get(name, [])) for name in TABLE_DDL}
    return Tables(spark, frames=built)
