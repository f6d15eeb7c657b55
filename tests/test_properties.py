"""Laws that must hold between jobs over the sample data."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.operators import sales, snapshots, periods
from tillbook.plans import jobs
from tillbook.sources import Tables


def test_payment_buckets_add_up_to_daily_sales(spark, mid_dir):
    daily = jobs.daily_sales_job(spark, mid_dir)
    for job in (jobs.payment_breakdown_job, jobs.payment_breakdown_aliased_job):
        buckets = job(spark, mid_dir)
        summed = buckets.select("company", "posting_date", (
            F.col("cash_collected") + F.col("mobile_money_collected") + F.col("bank_collected")
            + F.col("credit_given")).alias("s"))
        bad = daily.join(summed, ["company", "posting_date"], "full").where(
            ~F.col("s").eqNullSafe(F.col("total_sales")))
        assert bad.count() == 0


def test_aliasing_only_moves_money_between_cash_and_mobile(spark, mid_dir):
    # Returns carry negative totals, so the moved amount can be negative.
    plain = jobs.payment_breakdown_job(spark, mid_dir).alias("p")
    aliased = jobs.payment_breakdown_aliased_job(spark, mid_dir).alias("a")
    moved = F.col("a.mobile_money_collected") - F.col("p.mobile_money_collected")
    bad = plain.join(aliased, ["company", "posting_date"]).where(
        (moved != F.col("p.cash_collected") - F.col("a.cash_collected"))
        | (F.col("a.bank_collected") != F.col("p.bank_collected"))
        | (F.col("a.credit_given") != F.col("p.credit_given")))
    assert bad.count() == 0


def test_days_add_up_to_months(spark, mid_dir):
    daily = jobs.daily_sales_job(spark, mid_dir).groupBy(
        "company", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum("total_sales").alias("s"), F.sum("invoice_count").alias("n"))
    monthly = jobs.monthly_sales_job(spark, mid_dir)
    bad = monthly.join(daily, ["company", "month"], "full").where(
        ~F.col("s").eqNullSafe(F.col("monthly_sales")) | ~F.col("n").eqNullSafe(
            F.col("invoice_count")))
    assert bad.count() == 0


def test_daily_close_items_sold_match_item_quantities(spark, mid_dir):
    summary = jobs.daily_summary_job(spark, mid_dir).select(
        F.col("date").alias("posting_date"), "company", "total_items_sold")
    items = jobs.item_quantities_job(spark, mid_dir).groupBy("company", "posting_date").agg(
        F.sum("quantity").cast("long").alias("q"))
    bad = summary.join(items, ["company", "posting_date"]).where(
        F.col("q") != F.col("total_items_sold"))
    assert bad.count() == 0


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repartitioning_the_inputs_changes_nothing(spark, mid_dir):
    plain = Tables(spark, mid_dir)
    shuffled = Tables(spark, frames={
        name: plain.get(name).repartition(13) for name in (
            "companies", "customers", "sales_invoices", "sales_invoice_items", "gl_entries",
            "accounts", "bins", "item_catalog", "purchase_invoices", "employees")})

    def summary(t):
        return sales.daily_summary(t.companies, t.customers, t.sales_invoices,
                                   t.sales_invoice_items)

    def snap(t):
        months = periods.month_periods(t.companies, jobs.FIRST_MONTH, jobs.LAST_MONTH)
        return snapshots.financial_snapshot(t, months)

    assert _rows(summary(plain)) == _rows(summary(shuffled))
    assert _rows(snap(plain)) == _rows(snap(shuffled))


def test_snapshot_revenue_matches_period_revenue(spark, mid_dir):
    fin = jobs.financial_snapshot_job(spark, mid_dir).select(
        "company", "from_date", "to_date", "Revenue")
    rev = jobs.period_revenue_job(spark, mid_dir)
    rows = fin.join(rev, ["company", "from_date", "to_date"]).collect()
    assert rows and all(Decimal(str(r["Revenue"])) == r["revenue"] for r in rows)


def test_without_overrides_nobody_is_lost(spark, mid_dir):
    rows = jobs.marketing_kpis_job(spark, mid_dir).collect()
    assert rows and {r["Churn_Rate"] for r in rows} == {0.0}
    assert {r["LTV"] for r in rows} == {0.0}
    assert {r["Status"] for r in rows} == {"Needs Optimization"}


def test_placeholder_kpis_stay_zero(spark, mid_dir):
    fin = jobs.financial_kpis_job(spark, mid_dir).collect()
    assert {r["TIE"] for r in fin} == {0.0} and {r["PE_Ratio"] for r in fin} == {0.0}
    ops = jobs.operating_kpis_job(spark, mid_dir).collect()
    assert {r["Defect_Rate"] for r in ops} == {0.0}
    assert {r["Capacity_Utilization"] for r in ops} <= {0.0, 1.0}
