"""The 37 health KPIs (17 financial, 10 marketing, 10 operating) and their text.

Calculators take an accessor ``get(field) -> Column`` so they run on a flat
snapshot table or on the fields of a snapshot struct.  Missing and null inputs
count as 0.  Every ratio is a guarded division rounded to 2 places from the
exact double value, ties to even, and rounded ratios are reused as rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import (
    money_text, number_text, percent_text, py_round2, safe_div, whole_money_text,
)
from tillbook.operators.periods import PERIOD_KEYS

Getter = Callable[[str], Column]

# Category and metric layout of each KPI set, in display order.
FINANCIAL_LAYOUT = (
    ("Liquidity", ("Current_Ratio", "Quick_Ratio", "Cash_Ratio")),
    ("Solvency", ("Debt_Ratio", "Equity_Multiplier", "TIE", "Cash_Coverage")),
    ("Profitability", ("Gross_Margin", "Net_Profit_Margin", "ROA", "ROE")),
    ("DuPont", ("Profit_Margin", "Asset_Turnover", "Leverage")),
    ("Market", ("PE_Ratio", "Market_to_Book", "EV_EBITDA")),
)
MARKETING_LAYOUT = (
    ("Acquisition", ("CAC", "Marketing_Spend_Pct", "Marketing_Efficiency")),
    ("Retention", ("Retention_Rate", "Churn_Rate", "Net_Revenue_Retention")),
    ("Unit_Economics", ("LTV", "LTV_CAC_Ratio", "Payback_Period_Months", "Status")),
)
OPERATING_LAYOUT = (
    ("Cash_Conversion", ("Inventory_Turnover", "Days_Sales_Inventory", "Days_Sales_Outstanding",
                         "Days_Payable_Outstanding", "Cash_Conversion_Cycle")),
    ("Workforce", ("Revenue_Per_Employee", "Profit_Per_Employee")),
    ("Quality", ("Capacity_Utilization", "Defect_Rate", "On_Time_Delivery")),
)
LAYOUTS = {"financial": FINANCIAL_LAYOUT, "marketing": MARKETING_LAYOUT,
           "operating": OPERATING_LAYOUT}

# How each metric is shown: percent, money (guarded zero shows as 'ETB 0'),
# whole money with separators, plain text; all others are plain numbers.
PERCENT_METRICS = frozenset({
    "Gross_Margin", "Net_Profit_Margin", "ROA", "ROE", "Profit_Margin", "Marketing_Spend_Pct",
    "Retention_Rate", "Churn_Rate", "Net_Revenue_Retention", "Capacity_Utilization",
    "Defect_Rate", "On_Time_Delivery"})
MONEY_METRICS = frozenset({"CAC", "LTV"})
WHOLE_MONEY_METRICS = frozenset({"Revenue_Per_Employee", "Profit_Per_Employee"})
TEXT_METRICS = frozenset({"Status"})

DAYS_IN_YEAR = 365


def metrics(domain: str) -> list[str]:
    return [m for _, names in LAYOUTS[domain] for m in names]


def _zero(get: Getter) -> Getter:
    return lambda name: F.coalesce(get(name).cast("double"), F.lit(0.0))


def financial_values(get: Getter) -> dict[str, Column]:
    g = _zero(get)
    cash, stock, equity = g("cash_equivalents"), g("inventory"), g("shareholders_equity")
    revenue, income = g("Revenue"), g("Net_Income")
    price, shares = g("stock_price"), g("shares_outstanding")
    ca = cash + g("accounts_receivable") + stock
    ta = ca + g("fixed_assets_ppe") + g("intangible_assets")
    cl = g("accounts_payable") + g("accrued_expenses")
    eps = safe_div(income, shares)
    cap = price * shares
    return {
        "Current_Ratio": safe_div(ca, cl),
        "Quick_Ratio": safe_div(ca - stock, cl),
        "Cash_Ratio": safe_div(cash, cl),
        "Debt_Ratio": safe_div(ta - equity, ta),
        "Equity_Multiplier": safe_div(ta, equity),
        "TIE": safe_div(g("EBIT"), g("Interest_Expense")),
        "Cash_Coverage": safe_div(g("EBITDA"), g("Interest_Expense")),
        "Gross_Margin": safe_div(g("Gross_Profit"), revenue),
        "Net_Profit_Margin": safe_div(income, revenue),
        "ROA": safe_div(income, ta),
        "ROE": safe_div(income, equity),
        "Profit_Margin": safe_div(income, revenue),
        "Asset_Turnover": safe_div(revenue, ta),
        "Leverage": safe_div(ta, equity),
        "PE_Ratio": safe_div(price, eps),
        "Market_to_Book": safe_div(cap, equity),
        "EV_EBITDA": safe_div(cap + g("long_term_debt") - cash, g("EBITDA")),
    }


def marketing_values(get: Getter) -> dict[str, Column]:
    """Marketing KPIs plus ``_CAC_guard`` / ``_LTV_guard``: true where the zero
    came from a guard rather than from a computation."""
    g = _zero(get)
    spend, revenue, arpu, margin = (g("marketing_spend"), g("revenue"), g("arpu"),
                                    g("gross_margin"))
    start, end, new = g("customers_start"), g("customers_end"), g("new_customers")
    cac = safe_div(spend, new)
    lost = start + new - end
    churn = safe_div(lost, start)
    base = start * arpu
    unit = arpu * margin
    ltv = F.when(churn > 0, safe_div(unit, churn)).otherwise(F.lit(0.0))
    ltv_cac = safe_div(ltv, cac)
    return {
        "CAC": cac,
        "Marketing_Spend_Pct": safe_div(spend, revenue),
        "Marketing_Efficiency": safe_div(revenue, spend),
        "Retention_Rate": F.lit(1.0) - churn,
        "Churn_Rate": churn,
        "Net_Revenue_Retention": safe_div(base + g("expansion_revenue") - lost * arpu, base),
        "LTV": ltv,
        "LTV_CAC_Ratio": ltv_cac,
        "Payback_Period_Months": F.when(unit > 0, safe_div(cac, unit)).otherwise(F.lit(0.0)),
        "Status": F.when(ltv_cac >= 3, F.lit("Healthy")).otherwise(F.lit("Needs Optimization")),
        "_CAC_guard": new == F.lit(0.0),
        "_LTV_guard": ~(churn > 0),
    }


def operating_values(get: Getter, days: int = DAYS_IN_YEAR) -> dict[str, Column]:
    g = _zero(get)
    revenue, cogs, produced = g("Revenue"), g("COGS"), g("units_produced")
    turnover = safe_div(cogs, g("inventory"))
    dsi = safe_div(F.lit(float(days)), turnover)
    dso = safe_div(F.lit(float(days)), safe_div(revenue, g("accounts_receivable")))
    dpo = safe_div(F.lit(float(days)), safe_div(cogs, g("accounts_payable")))
    return {
        "Inventory_Turnover": turnover,
        "Days_Sales_Inventory": dsi,
        "Days_Sales_Outstanding": dso,
        "Days_Payable_Outstanding": dpo,
        "Cash_Conversion_Cycle": py_round2(dsi + dso - dpo),
        "Revenue_Per_Employee": F.rint(safe_div(revenue, g("employees"))).cast("long"),
        "Profit_Per_Employee": F.rint(safe_div(g("Net_Income"), g("employees"))).cast("long"),
        "Capacity_Utilization": safe_div(produced, g("total_capacity")),
        "Defect_Rate": safe_div(g("defective_units"), produced),
        "On_Time_Delivery": safe_div(g("orders_on_time"), g("orders_total")),
    }


def kpi_values(domain: str, get: Getter, days: int = DAYS_IN_YEAR) -> dict[str, Column]:
    if domain == "financial":
        return financial_values(get)
    if domain == "marketing":
        return marketing_values(get)
    return operating_values(get, days)


def display_texts(domain: str, get: Getter, days: int = DAYS_IN_YEAR) -> dict[str, Column]:
    """Each metric of a domain as the text shown to users."""
    return texts_of(domain, kpi_values(domain, get, days))


def with_kpi_values(rows: DataFrame, days: int = DAYS_IN_YEAR) -> DataFrame:
    """The rows plus a column for every value of the three KPI sets.

    Texts built from these columns don't repeat the calculation of a ratio.
    """
    return rows.select("*", *[value.alias(name) for domain in LAYOUTS
                              for name, value in kpi_values(domain, lambda f, d=domain: F.col(d)[f], days).items()])


def texts_of(domain: str, values: Mapping[str, Column]) -> dict[str, Column]:
    """The display text of each metric of a domain from its value."""
    texts = {}
    for metric in metrics(domain):
        v = values[metric]
        if metric in PERCENT_METRICS:
            texts[metric] = percent_text(v)
        elif metric in MONEY_METRICS:
            texts[metric] = money_text(v, values[f"_{metric}_guard"])
        elif metric in WHOLE_MONEY_METRICS:
            texts[metric] = whole_money_text(v)
        elif metric in TEXT_METRICS:
            texts[metric] = v
        else:
            texts[metric] = number_text(v)
    return texts


def value_columns(domain: str) -> dict[str, Column]:
    """The columns that ``with_kpi_values`` added for a domain."""
    guards = [f"_{m}_guard" for m in metrics(domain) if m in MONEY_METRICS]
    return {name: F.col(name) for name in metrics(domain) + guards}


def kpi_set_struct(domain: str) -> Column:
    """A domain's KPI set: struct of category -> struct of metric -> display text."""
    texts = texts_of(domain, value_columns(domain))
    return F.struct(*[F.struct(*[texts[m].alias(m) for m in names]).alias(category)
                      for category, names in LAYOUTS[domain]])


def _kpi_frame(domain: str, snapshot: DataFrame, days: int = DAYS_IN_YEAR) -> DataFrame:
    present = set(snapshot.columns)

    def get(name: str) -> Column:
        # A field the snapshot lacks counts as 0, like a null.
        return F.col(name) if name in present else F.lit(None).cast("double")

    values = kpi_values(domain, get, days)
    return snapshot.select(*PERIOD_KEYS, *[values[m].alias(m) for m in metrics(domain)])


def financial_kpis(snapshot: DataFrame) -> DataFrame:
    """Seventeen financial ratios per period from a financial snapshot table."""
    return _kpi_frame("financial", snapshot)


def marketing_kpis(snapshot: DataFrame) -> DataFrame:
    """Ten marketing indicators per period from a marketing snapshot table."""
    return _kpi_frame("marketing", snapshot)


def operating_kpis(snapshot: DataFrame, days: int = DAYS_IN_YEAR) -> DataFrame:
    """Ten operating indicators per period from an operating snapshot table."""
    return _kpi_frame("operating", snapshot, days)


def kpi_display(snapshots: DataFrame, days: int = DAYS_IN_YEAR) -> DataFrame:
    """One row per period and metric with its display text.

    ``snapshots`` holds the structs ``financial``, ``marketing`` and
    ``operating`` per period (see ``snapshot_structs``).
    """
    texts = {}
    for domain in LAYOUTS:
        texts.update(texts_of(domain, value_columns(domain)))
    wide = with_kpi_values(snapshots, days).select(*PERIOD_KEYS, *[t.alias(m) for m, t in texts.items()])
    return wide.unpivot(list(PERIOD_KEYS), list(texts), "metric", "display")
