"""Jobs without a SQL statement, checked against brute-force Python versions
and round trips between each other."""

import json
import os
import tempfile

from tillbook.operators import kpis
from tillbook.plans import jobs

from tests.oracle import duckdb_result


def _records(sql, base):
    cols, rows = duckdb_result(sql, base)
    return {(r[0], r[1], r[2]): dict(zip(cols, r)) for r in rows}


def _number(v):
    return str(float(v))


def _percent(v):
    return f"{round(float(v) * 100, 1)}%"


def python_display(fin, mkt_kpi, mkt_snap, ops):
    """Display texts computed in plain Python from KPI values."""
    out = {}
    for metric in kpis.metrics("financial"):
        v = fin[metric]
        out[metric] = _percent(v) if metric in kpis.PERCENT_METRICS else _number(v)
    for metric in kpis.metrics("marketing"):
        v = mkt_kpi[metric]
        if metric == "Status":
            out[metric] = v
        elif metric == "CAC":
            out[metric] = "ETB 0" if not mkt_snap["new_customers"] else f"ETB {float(v)}"
        elif metric == "LTV":
            out[metric] = f"ETB {float(v)}" if mkt_kpi["Churn_Rate"] > 0 else "ETB 0"
        elif metric in kpis.PERCENT_METRICS:
            out[metric] = _percent(v)
        else:
            out[metric] = _number(v)
    for metric in kpis.metrics("operating"):
        v = ops[metric]
        if metric in kpis.WHOLE_MONEY_METRICS:
            out[metric] = f"ETB {int(v):,}"
        elif metric in kpis.PERCENT_METRICS:
            out[metric] = _percent(v)
        else:
            out[metric] = _number(v)
    return out


def test_stored_reports_flatten_to_the_display_texts(spark, mid_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="reports-"), "health_reports")
    stored = jobs.health_reports_job(spark, mid_dir, store=store)
    assert {r["status"] for r in stored.select("status").distinct().collect()} == {"Complete"}
    from tillbook.operators import reports
    long_rows = {(r["company"], r["from_date"], r["metric"]): r["value"]
                 for r in reports.kpi_long(stored).collect()}
    display = {(r["company"], r["from_date"], r["metric"].replace("_", " ")): r["display"]
               for r in jobs.kpi_display_job(spark, mid_dir).collect()}
    assert long_rows == display
    name = stored.orderBy("company", "from_date").first()["name"]
    one = reports.report_lookup(stored, name).collect()
    assert len(one) == 1 and one[0]["name"] == name
    assert reports.report_lookup(stored, "PC-1900-00001").count() == 0


def test_briefing_payloads_carry_the_stored_kpi_sets(spark, mid_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="reports-"), "health_reports")
    stored = {(r["company"], r["from_date"]): r
              for r in jobs.health_reports_job(spark, mid_dir, store=store).collect()}
    roles = {"CFO": ["financial"], "CMO": ["marketing"], "COO": ["operating"],
             "Consultant": ["financial", "marketing", "operating"]}
    rows = jobs.briefing_inputs_job(spark, mid_dir).collect()
    assert len(rows) == 4 * len(stored)
    for r in rows:
        payload = json.loads(r["payload"])
        report = stored[(r["company"], r["from_date"])]
        assert sorted(payload["kpis"]) == sorted(roles[r["role"]])
        for domain in roles[r["role"]]:
            assert payload["kpis"][domain] == json.loads(report[f"{domain}_kpis"])
        assert payload["profile"] == json.loads(report["profile"])
        assert payload["profile"]["businessModel"] == "Retail"


def test_shop_setup_counts_equal_the_step_outputs(spark, mid_dir):
    folder = tempfile.mkdtemp(prefix="setup-")
    setup = {r["company"]: r for r in jobs.shop_setup_job(spark, mid_dir, store=folder).collect()}
    from tillbook.sources import Tables
    from tillbook.operators import onboarding
    t = Tables(spark, mid_dir)

    def per_shop(df):
        return {r["company"]: r["n"] for r in df.groupBy("company").count()
                .withColumnRenamed("count", "n").collect()}

    items = per_shop(onboarding.onboard_items(t.companies))
    prices = per_shop(onboarding.onboard_prices(t.companies))
    stock = per_shop(onboarding.opening_stock(t.companies, t.warehouses))
    templates = {r["company"]: r["title"]
                 for r in onboarding.tax_templates(t.companies, t.accounts).collect()}
    for company, row in setup.items():
        assert row["items_created"] == items.get(company, 0)
        assert row["prices_created"] == prices.get(company, 0)
        assert row["stock_entries_created"] == stock.get(company, 0)
        assert row["tax_template"] == templates.get(company)
