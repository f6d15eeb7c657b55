"""KPI calculators: golden values of three worked example records, empty records,
guarded division, percent text and the rounding rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillbook.functions import percent_text, py_round2, safe_div
from tillbook.operators import kpis
from tillbook.operators.periods import PERIOD_KEYS

PERIOD = {"company": "Shop", "from_date": dt.date(2025, 1, 1), "to_date": dt.date(2025, 1, 31)}

FINANCIAL = dict(cash_equivalents=50000, accounts_receivable=30000, inventory=20000,
                 fixed_assets_ppe=100000, intangible_assets=0, accounts_payable=25000,
                 accrued_expenses=5000, shareholders_equity=150000, Revenue=200000,
                 Gross_Profit=80000, Net_Income=30000, EBIT=35000, EBITDA=40000,
                 Interest_Expense=5000, long_term_debt=0, stock_price=0, shares_outstanding=0)
MARKETING = dict(revenue=100000, gross_profit=40000, gross_margin=0.4, marketing_spend=10000,
                 customers_start=100, customers_end=110, new_customers=20, arpu=1000,
                 expansion_revenue=0)
OPERATING = dict(Revenue=200000, COGS=120000, Net_Income=30000, inventory=40000,
                 accounts_receivable=20000, accounts_payable=15000, employees=10,
                 units_produced=500, total_capacity=500, defective_units=0, orders_on_time=490,
                 orders_total=500)


def snapshot(spark, fields: dict):
    row = {**PERIOD, **{k: float(v) for k, v in fields.items()}}
    return spark.createDataFrame([row])


def texts(spark, domain, fields):
    snap = snapshot(spark, fields)
    t = kpis.display_texts(domain, lambda f: F.col(f) if f in snap.columns else F.lit(None))
    return snap.select(*[c.alias(m) for m, c in t.items()]).first().asDict()


def test_financial_golden_values(spark):
    row = kpis.financial_kpis(snapshot(spark, FINANCIAL)).first()
    assert row["Current_Ratio"] == 3.33 and row["Quick_Ratio"] == 2.67
    assert row["Cash_Ratio"] == 1.67 and row["Debt_Ratio"] == 0.25
    assert row["Equity_Multiplier"] == 1.33 and row["TIE"] == 7.0
    assert row["Cash_Coverage"] == 8.0 and row["Gross_Margin"] == 0.4
    assert row["ROA"] == 0.15 and row["ROE"] == 0.2 and row["Asset_Turnover"] == 1.0
    assert row["Leverage"] == 1.33 and row["PE_Ratio"] == 0 and row["EV_EBITDA"] == -1.25
    shown = texts(spark, "financial", FINANCIAL)
    assert shown["Gross_Margin"] == "40.0%" and shown["ROE"] == "20.0%"
    assert shown["Current_Ratio"] == "3.33" and shown["TIE"] == "7.0"
    assert shown["Net_Profit_Margin"] == "15.0%" and shown["Market_to_Book"] == "0.0"


def test_marketing_golden_values(spark):
    row = kpis.marketing_kpis(snapshot(spark, MARKETING)).first()
    assert row["CAC"] == 500.0 and row["Churn_Rate"] == 0.1
    assert row["LTV"] == 4000.0 and row["LTV_CAC_Ratio"] == 8.0
    assert row["Payback_Period_Months"] == 1.25 and row["Status"] == "Healthy"
    shown = texts(spark, "marketing", MARKETING)
    assert shown["CAC"] == "ETB 500.0" and shown["Retention_Rate"] == "90.0%"
    assert shown["Churn_Rate"] == "10.0%" and shown["Marketing_Spend_Pct"] == "10.0%"
    assert shown["Marketing_Efficiency"] == "10.0" and shown["Net_Revenue_Retention"] == "90.0%"
    assert shown["LTV"] == "ETB 4000.0"


def test_operating_golden_values(spark):
    row = kpis.operating_kpis(snapshot(spark, OPERATING)).first()
    assert row["Inventory_Turnover"] == 3.0 and row["Days_Sales_Inventory"] == 121.67
    assert row["Days_Sales_Outstanding"] == 36.5
    # 365 / 8 = 45.625 is an exact tie: half-even gives 45.62.
    assert row["Days_Payable_Outstanding"] == 45.62
    assert row["Cash_Conversion_Cycle"] == 112.55
    assert row["Revenue_Per_Employee"] == 20000 and row["Profit_Per_Employee"] == 3000
    shown = texts(spark, "operating", OPERATING)
    assert shown["Revenue_Per_Employee"] == "ETB 20,000"
    assert shown["Profit_Per_Employee"] == "ETB 3,000"
    assert shown["Capacity_Utilization"] == "100.0%" and shown["On_Time_Delivery"] == "98.0%"
    assert shown["Defect_Rate"] == "0.0%"


def test_empty_records_give_zeros_and_guarded_text(spark):
    fin = texts(spark, "financial", {})
    assert fin["Current_Ratio"] == "0.0" and fin["Gross_Margin"] == "0.0%"
    mkt = texts(spark, "marketing", {})
    assert mkt["CAC"] == "ETB 0" and mkt["LTV"] == "ETB 0" and mkt["Churn_Rate"] == "0.0%"
    assert mkt["Status"] == "Needs Optimization"
    ops = texts(spark, "operating", {})
    assert ops["Cash_Conversion_Cycle"] == "0.0" and ops["Capacity_Utilization"] == "0.0%"
    assert ops["Revenue_Per_Employee"] == "ETB 0"


def test_computed_zero_money_keeps_its_decimal(spark):
    shown = texts(spark, "marketing", {"marketing_spend": 0, "new_customers": 5})
    assert shown["CAC"] == "ETB 0.0"


def test_guarded_division_and_percent_text(spark):
    cases = [(10, 4, 2.5), (-50, 10, -5.0), (1, 3, 0.33), (100, 0, 0.0), (100, None, 0.0),
             (0, 0, 0.0)]
    df = spark.createDataFrame([(float(a), None if b is None else float(b)) for a, b, _ in cases],
                               "a double, b double")
    got = [r[0] for r in df.select(safe_div("a", "b")).collect()]
    assert got == [c for _, _, c in cases]
    pcts = spark.createDataFrame([(0.0,), (0.153,), (1.0,), (None,), (0.3333,)], "v double")
    assert [r[0] for r in pcts.select(percent_text(F.col("v"))).collect()] == \
        ["0.0%", "15.3%", "100.0%", "0.0%", "33.3%"]


@pytest.mark.parametrize("num,den,want", [(1, 40, 0.03), (3, 40, 0.07), (1, 8, 0.12),
                                          (107, 40, 2.67), (203, 200, 1.01)])
def test_ratios_round_like_python(spark, num, den, want):
    row = spark.createDataFrame([(float(num), float(den))], "a double, b double").select(
        safe_div("a", "b").alias("r")).first()
    assert row["r"] == want == round(num / den, 2)


def test_rounding_matches_python_round_on_a_grid(spark):
    values = spark.range(-600, 601).crossJoin(spark.range(1, 121).withColumnRenamed("id", "d"))
    got = values.select("id", "d", py_round2(F.col("id") / F.col("d")).alias("r")).collect()
    wrong = [(r["id"], r["d"]) for r in got if r["r"] != round(r["id"] / r["d"], 2)]
    assert not wrong, wrong[:10]


def test_kpi_frames_keep_period_keys(spark):
    for frame in (kpis.financial_kpis(snapshot(spark, {})), kpis.marketing_kpis(snapshot(spark, {})),
                  kpis.operating_kpis(snapshot(spark, {}))):
        assert tuple(frame.columns[:3]) == PERIOD_KEYS


def test_rounding_matches_python_round_on_random_doubles(spark):
    import random
    rng = random.Random(7)
    values = [rng.uniform(-1e6, 1e6) for _ in range(3000)]
    values += [rng.randint(-10 ** 7, 10 ** 7) / 1000 for _ in range(3000)]  # near ties
    values += [k / 200 for k in range(-2000, 2001)]  # exact and inexact half cents
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["r"] for r in df.select(py_round2(F.col("v")).alias("r")).collect()]
    wrong = [(v, g) for v, g in zip(values, got) if g != round(v, 2)]
    assert not wrong, wrong[:10]


def test_display_texts_match_python_on_random_ratios(spark):
    import random
    from tillbook.functions import number_text
    rng = random.Random(11)
    # Plain-number texts only ever receive values already rounded to 2 places.
    ratios = [round(rng.uniform(-50, 50), 2) for _ in range(3000)] + [0.0, 1.0, -0.01]
    df = spark.createDataFrame([(v,) for v in ratios], "v double")
    rows = df.select(percent_text(F.col("v")).alias("p"), number_text(F.col("v")).alias("n")).collect()
    for v, r in zip(ratios, rows):
        assert r["p"] == f"{round(v * 100, 1)}%", (v, r["p"])
        assert r["n"] == str(v), (v, r["n"])
