"""Reports aggregate order lines by hash: no sort stands between the scan of the lines and the first aggregate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profitlens import jobs
from profitlens.operators import joins
from profitlens.plans import quality, star


@pytest.mark.parametrize(
    "name",
    [
        "sales_summary_monthly", "regional_sales_monthly", "product_performance", "top_customers_by_sales", "sales_by_weekday",
        "product_name_conflicts", "customer_cohort_sales", "missing_customer_keys",
        "discount_approval_impact", "recurring_negative_margin_products",
    ],
)
def test_lines_are_aggregated_before_any_sort_or_shuffle(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().sparkPlan().toString().splitlines()
    # Scans of the dimensions, which have no sort before their joins either, are told by their folders.
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "/dim_" not in line]
    assert scans
    for i in scans:
        above = next(line for line in reversed(plan[:i]) if not any(step in line for step in ("Project", "Filter", "Expand")))
        assert "HashAggregate" in above


def test_dimensions_reduce_lines_before_they_compare_text(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(star, "dense_key", lambda df, keys, name, label: (plans.append(df) or df.withColumn(name, F.lit(1)), 0))
    lines = jobs.staging_of(spark, small_dir)
    star.dim_customer(lines), star.dim_product(lines)
    for df in plans:
        plan = df._jdf.queryExecution().sparkPlan().toString().splitlines()
        assert "HashAggregate" in next(line for line in reversed(plan[:-1]) if "Aggregate" in line)
        assert sum("partial_count" in line for line in plan) == 1


def test_lines_that_come_once_are_not_grouped_by_all_columns(spark, small_dir):
    lines = jobs.staging_of(spark, small_dir)
    plan = quality.repeated_staging_lines(lines.distinct())._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
    assert quality.repeated_staging_lines(lines.distinct()).count() == 0


def test_large_dimensions_are_looked_up_without_sorting_lines(spark, small_dir, monkeypatch):
    built = jobs.star_for(spark, small_dir)
    plans = []
    monkeypatch.setattr(joins, "LARGE_LOOKUP", 0)
    monkeypatch.setattr(star, "dense_key", lambda df, keys, name, label: (plans.append(df) or df.withColumn(name, F.lit(1)), 0))
    star.keyed_lines(built.staging, built.dim_customer, built.dim_product, built.dim_date)
    plan = plans[0]._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
