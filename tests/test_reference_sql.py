"""Each job with a reference SQL statement returns exactly that statement's rows."""

import pytest

from tillbook.operators import reference_sql, reference_sql_names
from tillbook.plans import jobs

from tests.oracle import assert_matches_sql

ORDERED = {"customer_report", "shop_customer_report"}


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, mid_dir, name):
    job = getattr(jobs, f"{name}_job")
    assert_matches_sql(job(spark, mid_dir), reference_sql(name), mid_dir, ordered=name in ORDERED)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job = getattr(jobs, f"{name}_job")
    assert_matches_sql(job(spark, odd_dir), reference_sql(name), odd_dir, ordered=name in ORDERED)
