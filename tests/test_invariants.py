"""Cross-report invariants: every breakdown adds up to the headline totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from profitlens import jobs
from profitlens.plans import analysis, quality, reports


def _totals(df, sales="total_sales", profit="total_profit"):
    row = df.agg(F.sum(sales), F.sum(profit)).first()
    return (row[0] or Decimal(0), row[1] or Decimal(0))


def test_breakdowns_add_up(spark, sf_dir):
    star = jobs.star_for(spark, sf_dir)
    head = analysis.baseline_metrics(star).first()
    expected = (head.total_sales, head.total_profit)
    for df in (
        reports.sales_summary_monthly(star),
        reports.regional_sales_monthly(star),
        reports.product_performance(star),
        reports.customer_sales(star),
        analysis.profit_by_discount(star),
        analysis.profit_by_discount_bucket(star),
        analysis.region_profitability(star),
        analysis.category_profitability(star),
        analysis.segment_profitability(star),
        analysis.quarterly_summary(star),
        analysis.state_profitability(star),
    ):
        assert _totals(df) == expected
    # Orders leave out lines without an order id.
    with_id = star.fact_sales.filter(F.col("order_id").isNotNull()).agg(F.sum("sales"), F.sum("profit")).first()
    assert _totals(analysis.order_profitability(star)) == (with_id[0], with_id[1])


def test_loss_breakdowns_add_up(spark, sf_dir):
    star = jobs.star_for(spark, sf_dir)
    summary = analysis.extreme_loss_summary(star).first()
    flagged = quality.extreme_loss_flag_count(star.fact_sales).first()[0]
    assert flagged == summary.extreme_loss_rows
    for df in (
        analysis.extreme_loss_by_region(star),
        analysis.extreme_loss_by_category(star),
        analysis.extreme_loss_by_segment(star),
        analysis.extreme_loss_monthly(star),
    ):
        row = df.agg(F.sum("extreme_loss_rows"), F.sum("extreme_loss_profit")).first()
        assert (row[0], row[1]) == (summary.extreme_loss_rows, summary.extreme_loss_profit_sum)


def test_keys_are_dense(spark, sf_dir):
    star = jobs.star_for(spark, sf_dir)
    for df, key in ((star.fact_sales, "sales_key"), (star.dim_customer, "customer_key"), (star.dim_product, "product_key")):
        row = df.agg(F.min(key), F.max(key), F.count_distinct(key), F.count(F.lit(1))).first()
        assert row[0] == 1 and row[1] == row[2] == row[3]
