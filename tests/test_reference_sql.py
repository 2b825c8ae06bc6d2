"""Every job with reference SQL returns exactly the rows of that SQL, run by DuckDB on the same files."""

from __future__ import annotations

import os

import pytest

from profitlens import jobs
from profitlens.plans.sql import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

# Jobs whose row order is part of the result.
ORDERED = {
    "staging_preview", "worst_transactions", "extreme_loss_by_region", "extreme_loss_by_category",
    "extreme_loss_by_segment", "monthly_trend", "profit_by_discount", "profit_by_discount_bucket",
    "top_loss_products", "top_customers_by_sales", "view_smoke",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    duck = duck_for(path)
    expected = duck.execute(reference_sql(name)).fetchall()
    df = getattr(jobs, name)(spark, path)
    actual = [tuple(r) for r in df.collect()]
    assert len(df.columns) == len(duck.description)
    assert_same_rows(actual, expected, ordered=name in ORDERED, label=name)
