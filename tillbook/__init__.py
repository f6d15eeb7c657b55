"""tillbook: retail back-office analytics on Apache Spark.

Every job takes whole tables of many shops (companies) and answers for all
of them at once: daily close, dashboards, customer credit, stock alerts,
ledger snapshots, 37 health KPIs, attendance and shop onboarding.  Single
answers (one shop, one day, one customer) are filters on those results.

Operators are plain functions from DataFrames to DataFrames built from
built-in Spark SQL expressions, so Catalyst plans and optimises them.
"""

__version__ = "0.1.0"
