"""Customer purchase and credit views.

Per-customer totals are aggregated from invoices first and then joined to the
customer list, so customers who never bought keep a row with zeros, and the
walk-in customer (a third of all invoices) is reduced by map-side partial
aggregation before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.periods import PERIOD_KEYS, totals_at_bounds
from tillbook.operators.sales import MONEY, WALK_IN_CUSTOMER, submitted_invoices

REPORT_CURRENCY = "ETB"


def purchase_totals(invoices: DataFrame, by=("customer",)) -> DataFrame:
    """Invoice count, purchases, netted outstanding and last date per ``by`` keys."""
    heads = submitted_invoices(invoices, ("name", "company", "customer", "posting_date",
                                          "grand_total", "outstanding_amount"),
                               F.col("customer").isNotNull())
    return heads.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum("grand_total").cast(MONEY).alias("total_purchases"),
        F.sum("outstanding_amount").cast(MONEY).alias("outstanding_credit"),
        F.max("posting_date").alias("last_purchase"))


def _with_totals(people: DataFrame, totals: DataFrame) -> DataFrame:
    joined = people.join(totals, people["customer"] == totals["tot_customer"], "left")
    return (joined.drop("tot_customer")
            .withColumn("total_invoices", F.coalesce("total_invoices", F.lit(0)).cast("long"))
            .withColumn("total_purchases", F.coalesce("total_purchases", F.lit(0)).cast(MONEY))
            .withColumn("outstanding_credit",
                        F.coalesce("outstanding_credit", F.lit(0)).cast(MONEY)))


def customer_credit(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Purchase and credit totals per customer across all shops."""
    totals = purchase_totals(invoices).withColumnRenamed("customer", "tot_customer")
    people = customers.select(F.col("name").alias("customer"))
    return _with_totals(people, totals).select(
        "customer", F.col("outstanding_credit").alias("outstanding"),
        F.col("total_invoices").alias("invoice_count"), "total_purchases", "last_purchase")


def customer_credit_status(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Label each customer 'owing', 'clear' or 'none' from their credit totals."""
    credit = customer_credit(customers, invoices)
    status = (F.when(F.col("outstanding") > 0, F.lit("owing"))
              .when(F.col("total_purchases") > 0, F.lit("clear"))
              .otherwise(F.lit("none")))
    return credit.select("customer", status.alias("credit_status"), "outstanding",
                         "total_purchases", "invoice_count")


def customer_totals(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per customer and shop totals; customers without purchases get one row, company null."""
    totals = purchase_totals(invoices, ("customer", "company")).withColumnRenamed(
        "customer", "tot_customer")
    people = customers.select(F.col("name").alias("customer"), F.col("mobile_no").alias("phone"))
    return _with_totals(people, totals).select(
        "customer", "company", "phone", "total_invoices", "total_purchases",
        "outstanding_credit", "last_purchase")


def of_company(invoices: DataFrame, company: str | None) -> DataFrame:
    """The invoices of one company, or all of them without one."""
    return invoices if company is None else invoices.where(F.col("company") == F.lit(company))


def customer_report_rows(customers: DataFrame, invoices: DataFrame,
                         company: str | None = None) -> DataFrame:
    """Every enabled customer with totals over all shops or one company (unordered).

    Customers who never bought from that company stay, with zeros.
    """
    totals = purchase_totals(of_company(invoices, company)).withColumnRenamed("customer", "tot_customer")
    people = customers.where(~F.col("disabled")).select(
        F.col("name").alias("customer"), F.col("mobile_no").alias("phone"))
    return _with_totals(people, totals).select(
        "customer", "phone", "total_invoices", "total_purchases", "outstanding_credit",
        "last_purchase", F.lit(REPORT_CURRENCY).alias("currency"))


def customer_report(customers: DataFrame, invoices: DataFrame, company: str | None = None) -> DataFrame:
    """The customer summary report, biggest buyers first, the whole list."""
    return customer_report_rows(customers, invoices, company).orderBy(
        F.col("total_purchases").desc(), F.col("customer").asc())


def customer_report_total(customers: DataFrame, invoices: DataFrame, company: str | None = None) -> DataFrame:
    """The report rows plus one closing row totalling the numeric columns.

    A rollup over the customer key computes the rows and their total in one
    aggregation; the total group receives only partial sums from each task.
    One zero row with no customer name joins the input so that the total
    exists even without enabled customers; its own detail row is dropped.
    """
    rows = customer_report_rows(customers, invoices, company)
    seed = rows.sparkSession.createDataFrame(
        [(None, None, 0, Decimal(0), Decimal(0), None, REPORT_CURRENCY)], rows.schema)
    rolled = rows.unionByName(seed).rollup("customer").agg(
        F.max("phone").alias("phone"),
        F.sum("total_invoices").cast("long").alias("total_invoices"),
        F.sum("total_purchases").cast("decimal(38,2)").alias("total_purchases"),
        F.sum("outstanding_credit").cast("decimal(38,2)").alias("outstanding_credit"),
        F.max("last_purchase").alias("last_purchase"),
        F.grouping_id().alias("level"))
    is_total = F.col("level") == F.lit(1)
    rolled = rolled.where(is_total | F.col("customer").isNotNull())
    return rolled.select(
        F.when(is_total, F.lit(None)).otherwise(F.col("customer")).alias("customer"),
        is_total.alias("is_total"),
        F.when(is_total, F.lit(None)).otherwise(F.col("phone")).alias("phone"),
        "total_invoices", "total_purchases", "outstanding_credit",
        F.when(is_total, F.lit(None)).otherwise(F.col("last_purchase")).alias("last_purchase"),
        F.lit(REPORT_CURRENCY).alias("currency"))


def recent_invoices(invoices: DataFrame, limit: int = 50) -> DataFrame:
    """Each customer's ``limit`` most recent submitted invoices, ranked from 1.

    ``row_number() <= limit`` lets Spark insert a per-task group limit before
    the shuffle, so a customer with millions of invoices sends at most
    ``limit`` rows per task to its window partition.
    """
    heads = submitted_invoices(invoices, ("name", "customer", "posting_date", "creation",
                                          "grand_total", "outstanding_amount",
                                          "payment_method", "status"),
                               F.col("customer").isNotNull())
    order = Window.partitionBy("customer").orderBy(
        F.col("posting_date").desc(), F.col("creation").desc(), F.col("name").asc())
    ranked = heads.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(limit)).select(
        "customer", F.col("rank").cast("int"), "name", "posting_date", "grand_total",
        "outstanding_amount", "payment_method", "status")


def top_customers(customers: DataFrame, invoices: DataFrame, search: str = "",
                  limit: int = 100, company: str | None = None) -> DataFrame:
    """Biggest buyers among customers whose name contains ``search`` (case ignored).

    ``%`` and ``_`` in the search act as wildcards.  Disabled customers count.
    With ``company``, purchases from other companies don't.
    """
    totals = purchase_totals(of_company(invoices, company)).withColumnRenamed("customer", "tot_customer")
    people = customers.where(F.col("customer_name").ilike(f"%{search}%")).select(
        F.col("name").alias("customer"), "customer_name", F.col("mobile_no").alias("phone"))
    order = [F.col("total_purchases").desc(), F.col("customer").asc()]
    top = _with_totals(people, totals).orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer", "customer_name", "phone", "total_invoices",
                         "total_purchases", "outstanding_credit", "last_purchase")


def is_buyer():
    """A named customer other than the walk-in customer."""
    return F.col("customer").isNotNull() & (F.col("customer") != F.lit(WALK_IN_CUSTOMER))


def first_purchases_of(heads: DataFrame) -> DataFrame:
    """Date of each buyer's first invoice per company from distinct submitted
    invoice headers; the walk-in customer and unnamed sales are not buyers."""
    return heads.where(is_buyer()).groupBy("company", "customer").agg(
        F.min("posting_date").alias("first_date"))


def first_purchases(invoices: DataFrame) -> DataFrame:
    """Date of each buyer's first submitted invoice per company, walk-in excluded."""
    heads = submitted_invoices(invoices, ("name", "company", "customer", "posting_date"),
                               is_buyer())
    return first_purchases_of(heads)


def customer_growth(periods: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct buyers before and up to each period, and the new ones."""
    return customer_growth_of(periods, first_purchases(invoices))


def customer_growth_of(periods: DataFrame, firsts: DataFrame) -> DataFrame:
    """Buyer counts per period from first-purchase dates.

    Distinct counts do not add across days, so buyers are reduced to their
    first purchase date per company, and a period's counts are running totals
    of those dates at its bounds.  A period that ends before it starts may begin with
    more customers than it ends with.
    """
    days = firsts.where(F.col("first_date").isNotNull()).groupBy("company", "first_date").agg(
        F.count(F.lit(1)).alias("buyers"))
    buyers = totals_at_bounds(periods, days, "first_date", {"buyers": "buyers"})
    counts = buyers.select(*PERIOD_KEYS, F.col("buyers.before").alias("customers_start"),
                           F.col("buyers.after").alias("customers_end"))
    return counts.select(
        "company", "from_date", "to_date", "customers_start", "customers_end",
        F.greatest(F.col("customers_end") - F.col("customers_start"), F.lit(0)).cast("long")
        .alias("new_customers"))


# Columns of the collection list by the age in days at which each ends; None is open.
AGE_LIMITS = {"due_0_30": 30, "due_31_60": 60, "due_61_90": 90, "due_over_90": None}


def credit_ageing(customers: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """What each customer owes each shop, split by the days since the invoices were posted.

    Only positive balances count; they are never netted with credit notes.  Invoices posted after
    ``as_of`` are in the youngest column, and those without a customer form one row per shop.
    """
    unpaid = submitted_invoices(invoices, ("name", "company", "customer", "posting_date", "outstanding_amount"),
                                F.col("outstanding_amount") > 0)
    age, columns, above = F.datediff(F.lit(as_of), "posting_date"), [], None
    for name, limit in AGE_LIMITS.items():
        inside = F.lit(True) if above is None else age > above
        inside = inside if limit is None else inside & (age <= limit)
        due = F.sum(F.when(inside, F.col("outstanding_amount")))
        columns.append(F.coalesce(due, F.lit(0)).cast(MONEY).alias(name))
        above = limit
    owed = unpaid.groupBy("company", "customer").agg(
        *columns, F.sum("outstanding_amount").cast("decimal(38,2)").alias("total_due"),
        F.count(F.lit(1)).alias("unpaid_invoices"), F.min("posting_date").alias("oldest_invoice"))
    people = customers.select(F.col("name").alias("customer"), "customer_name", F.col("mobile_no").alias("phone"))
    return owed.join(people, "customer", "left").select(
        "company", "customer", "customer_name", "phone", *AGE_LIMITS, "total_due", "unpaid_invoices", "oldest_invoice")


def customer_retention(invoices: DataFrame, first_month, last_month) -> DataFrame:
    """How many buyers of each first month come back to the shop in every later month, and for how much.

    Buyers are reduced to one row per shop and month before their first month is found.  Months
    without purchases have a row too.
    """
    first, last = F.trunc(F.lit(first_month), "month"), F.trunc(F.lit(last_month), "month")
    heads = submitted_invoices(invoices, ("name", "company", "customer", "posting_date", "grand_total"),
                               is_buyer() & F.col("posting_date").between(first, F.last_day(last)))
    months = heads.groupBy("company", "customer", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum("grand_total").alias("sales"))
    buyer = Window.partitionBy("company", "customer")
    active = months.withColumn("cohort", F.min("month").over(buyer)).groupBy("company", "cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("sales").alias("sales"))
    # Everyone buys in their first month, so its count is the size of the cohort.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "sales"))))
    sizes = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active")))
    cohorts = active.groupBy("company", "cohort").agg(sizes.alias("cohort_size"), by_month.alias("bought"))
    rows = cohorts.select("company", "cohort", "cohort_size", "bought",
                          F.posexplode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    found = F.try_element_at("bought", F.col("month"))
    count = F.coalesce(found["active"], F.lit(0))
    return rows.select(
        "company", "cohort", "months_since", "cohort_size", count.alias("active_customers"),
        (count / F.col("cohort_size")).alias("retention"),
        F.coalesce(found["sales"], F.lit(0)).cast(MONEY).alias("sales"))
