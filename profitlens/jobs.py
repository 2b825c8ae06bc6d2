"""Named warehouse jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the feeds as Parquet tables named
``order_lines``, ``imported_lines`` and ``order_lines_csv``. Jobs over the
star share one build per session and state of the feed: the dimensions, fact and detail
table are stored once under the session's checkpoint folder and every report
reads them from there, so report time is scan and aggregate time only.

Jobs that store their result take a ``target`` folder. A load replaces what an
earlier run left there, and a stream goes on where it stopped. Without a target
each call gets a fresh folder, which ``release`` deletes.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.plans import analysis, approx, decisions, models, quality, reports, restated, rollup
from profitlens.plans.star import Star, build_star, date_spine, line_metrics, staging
from profitlens.sources import csv_text, deliveries, imported, warehouse
from profitlens.sources.order_lines import read_order_lines, read_table, table_path
from profitlens.sources.storage import listing
from profitlens.streaming import feeds
from profitlens.operators.joins import spread_if_narrow
from profitlens.operators.workspace import new_work_dir, release_work_dirs

_stars: dict[tuple, Star] = {}
_lock = threading.Lock()


def _session_id(spark: SparkSession) -> str:
    return f"{spark.sparkContext.applicationId}:{id(spark)}"


def star_for(spark: SparkSession, data_dir: str) -> Star:
    """The star built from ``data_dir``'s order lines, built once per session and state of the feed's files."""
    key = (_session_id(spark), listing(spark, table_path(data_dir, "order_lines")))
    with _lock:
        star = _stars.get(key)
        if star is None:
            star = _stars[key] = _new_star(spark, data_dir)
        return star


def _new_star(spark: SparkSession, data_dir: str) -> Star:
    # The star build runs joins and sorts over every line, so a narrow
    # scan is spread first; single-aggregate checks read staging as it is.
    lines = staging_of(spark, data_dir)
    star = build_star(spread_if_narrow(lines))
    star.staging = lines
    return star


def release(spark: SparkSession) -> int:
    """Forget the cached stars of this session and delete the work folders this process made."""
    with _lock:
        for key in [k for k in _stars if k[0] == _session_id(spark)]:
            del _stars[key]
    return release_work_dirs(spark)


def staging_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 staging columns of the folder's order lines."""
    return staging(read_order_lines(spark, data_dir))


# Sources and sinks ------------------------------------------------------------


def load_staging_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse the landed CSV lines into staging rows; rejected lines go to a quarantine table."""
    parsed = csv_text.parse_landed_lines(read_table(spark, data_dir, "order_lines_csv"))
    return csv_text.write_load(parsed, target or new_work_dir(spark, "csv-staging")).staging


def load_staging_inferred(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Conform spreadsheet-imported lines to the staging types; unconvertible rows are quarantined."""
    result = imported.conform_imported(read_table(spark, data_dir, "imported_lines"))
    target = target or new_work_dir(spark, "imported-staging")
    return imported.write_load(result, target).staging


def refresh_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build afresh, validate and (only when clean) replace the stored warehouse tables.

    Violations show in the result, and a ``RefusedWarning`` says that nothing was replaced.
    """
    star = _new_star(spark, data_dir)
    return warehouse.refresh_tables(star, target or new_work_dir(spark, "warehouse")).warn_if_refused().summary


def publish_consolidated_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None, database: str = "retail_warehouse"
) -> DataFrame:
    """Load all three order feeds into one warehouse with its reporting views; lines that don't fit are set aside."""
    csv = csv_text.write_load(csv_text.parse_landed_lines(read_table(spark, data_dir, "order_lines_csv")), new_work_dir(spark, "csv-lines"))
    sheets = imported.write_load(imported.conform_imported(read_table(spark, data_dir, "imported_lines")), new_work_dir(spark, "imported-lines"))
    feeds = {"order_lines": staging_of(spark, data_dir), "imported_lines": sheets.staging, "order_lines_csv": csv.staging}
    unread = csv.quarantine.select(F.lit("order_lines_csv").alias("source"), "file_name", "line_no", "line", F.lit(None).cast("bigint").alias("row_id"))
    unread = unread.unionByName(sheets.quarantine.select(F.lit("imported_lines").alias("source"), F.col("row_id").cast("bigint")), allowMissingColumns=True)
    warehouse.consolidate(feeds, warehouse.described(unread), target or new_work_dir(spark, "consolidated"), database)
    return warehouse.object_counts(spark, database)


def write_fact_layout(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the fact split by order year with skipping indexes, and read it back."""
    star = star_for(spark, data_dir)
    return warehouse.write_fact_layout(star.fact_sales, target or new_work_dir(spark, "fact-layout"))


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven reporting views by name; one row per view with its row count."""
    return warehouse.register_views(star_for(spark, data_dir))


# Star builders ----------------------------------------------------------------


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension: one row per customer id and delivery location, densely keyed."""
    return star_for(spark, data_dir).dim_customer


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension: one row per product id, densely keyed."""
    return star_for(spark, data_dir).dim_product


def build_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first order date to the last ship date; fails without dates."""
    return date_spine(staging_of(spark, data_dir))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension over every day from the first order to the last shipment."""
    return star_for(spark, data_dir).dim_date


def compute_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging line with its missing-profit flag, line margin and extreme-loss flag."""
    return line_metrics(staging_of(spark, data_dir))


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact: one row per matched order line, densely keyed."""
    return star_for(spark, data_dir).fact_sales


# Reporting views ---------------------------------------------------------------


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalised order lines: each fact line with its calendar, customer and product."""
    return reports.sales_detail(star_for(spark, data_dir))


def sales_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: orders, customer locations, sums, margin, mean discount, flag counts."""
    return reports.sales_summary_monthly(star_for(spark, data_dir))


def sales_summary_monthly_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported month beside the previous reported month: changes and relative change."""
    return reports.sales_summary_monthly_mom(star_for(spark, data_dir))


def regional_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sums and margin per order month and customer region."""
    return reports.regional_sales_monthly(star_for(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: orders, quantity, sums, margin, mean discount and loss-making lines."""
    return reports.product_performance(star_for(spark, data_dir))


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id, name, segment, region, state and city: orders, sums, margin, last order."""
    return reports.customer_sales(star_for(spark, data_dir))


def extreme_loss_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line losing at least the threshold (default -1000.00, inclusive), with its context."""
    return reports.extreme_loss_transactions(star_for(spark, data_dir))


# Quality checks -------------------------------------------------------------


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row count per table, repeats included."""
    return quality.table_row_counts(star_for(spark, data_dir).tables())


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first n staging rows by order date, order id and row id, then the other columns."""
    return quality.staging_preview(staging_of(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-NULL customer ids in staging."""
    return quality.distinct_customers(staging_of(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging and fact row counts side by side; they differ when lookups drop or double lines."""
    return quality.fact_reconciliation(star_for(spark, data_dir))


def missing_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose customer id finds no customer row; a NULL id counts as missing."""
    star = star_for(spark, data_dir)
    return quality.missing_customer_keys(star.staging, star.dim_customer)


def missing_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose product id finds no product row; a NULL id counts as missing."""
    star = star_for(spark, data_dir)
    return quality.missing_product_keys(star.staging, star.dim_product)


def profit_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines without a profit value."""
    return quality.profit_null_rows(star_for(spark, data_dir).fact_sales)


def sales_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and negative sales counts, and the sales range."""
    return quality.sales_sanity(star_for(spark, data_dir).fact_sales)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared constraints, one row per (table, rule, column)."""
    return quality.constraint_violations(star_for(spark, data_dir).tables())


def extreme_loss_flag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines flagged as extreme losses; 0 when none."""
    return quality.extreme_loss_flag_count(star_for(spark, data_dir).fact_sales)


def view_smoke(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first n rows of a named reporting view in key order."""
    return quality.view_smoke_of(star_for(spark, data_dir))


def multi_location_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids with two or more dimension rows, and their distinct cities and postal codes."""
    return quality.multi_location_customers(star_for(spark, data_dir).dim_customer)


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids delivered with two or more names, with the name the dimension keeps."""
    return quality.product_name_conflicts(staging_of(spark, data_dir))


def repeated_staging_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of staging rows equal in all 21 columns with two or more members."""
    return quality.repeated_staging_lines(staging_of(spark, data_dir))


def postal_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: lines, and NULL, empty and malformed postal codes (not five ASCII digits)."""
    return quality.postal_code_quality(staging_of(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay per UTC arrival month: arrivals, lines later than ``late_days``, longest delay."""
    return quality.late_arrivals(read_order_lines(spark, data_dir))


def repair_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order lines, with missing order details taken from the other lines of the order."""
    return restated.repair_order_lines(read_order_lines(spark, data_dir))


def fact_difference_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why sales and profit in the fact differ from staging, per order month and cause."""
    return restated.fact_difference_causes(star_for(spark, data_dir))


def monthly_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's figures grew as late lines arrived."""
    return restated.monthly_sales_restatements(read_order_lines(spark, data_dir))


# Analyses --------------------------------------------------------------------


def margin_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each value of five factors moves the margin when the others are held equal."""
    return models.margin_driver_effects(star_for(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales, total profit, margin and distinct orders over all fact lines."""
    return analysis.baseline_metrics(star_for(spark, data_dir))


def extreme_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines lose at least the threshold, their summed profit and the absolute loss."""
    return analysis.extreme_loss_summary(star_for(spark, data_dir))


def extreme_loss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-loss profit as a signed fraction of total profit."""
    return analysis.extreme_loss_share(star_for(spark, data_dir))


def worst_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n lowest-profit extreme-loss lines, ties broken by line key; order is part of the result."""
    return analysis.worst_transactions(star_for(spark, data_dir))


def extreme_loss_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-loss lines and their profit per customer region, worst first."""
    return analysis.extreme_loss_by_region(star_for(spark, data_dir))


def extreme_loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-loss lines and their profit per category and sub-category, worst first."""
    return analysis.extreme_loss_by_category(star_for(spark, data_dir))


def extreme_loss_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-loss lines and their profit per customer segment, worst first."""
    return analysis.extreme_loss_by_segment(star_for(spark, data_dir))


def approval_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders with at least one extreme-loss line, in one pass over the fact."""
    return analysis.approval_rule_impact(star_for(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest n months of the month-over-month trend."""
    return analysis.monthly_trend(star_for(spark, data_dir))


def profit_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sums, mean profit per line and margin for each exact discount, NULL first."""
    return analysis.profit_by_discount(star_for(spark, data_dir))


def profit_by_discount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same measures over the five ordered discount bands."""
    return analysis.profit_by_discount_bucket(star_for(spark, data_dir))


def region_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional dashboard data: sales, profit and margin per customer region."""
    return analysis.region_profitability(star_for(spark, data_dir))


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dashboard data: sales, profit and margin per category and discount band."""
    return analysis.category_profitability(star_for(spark, data_dir))


def segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, sums, margin and extreme losses per customer segment."""
    return analysis.segment_profitability(star_for(spark, data_dir))


def ship_mode_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sums, margin and extreme losses per shipping mode."""
    return analysis.ship_mode_profitability(star_for(spark, data_dir))


def discount_bucket_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount-band profitability per customer region."""
    return analysis.discount_bucket_by_region(star_for(spark, data_dir))


def discount_bucket_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount-band profitability per customer segment."""
    return analysis.discount_bucket_by_segment(star_for(spark, data_dir))


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sums, quantity and margin per order year and quarter."""
    return analysis.quarterly_summary(star_for(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly orders, customers, sums and margin with the change against the previous reported year."""
    return analysis.yearly_summary(star_for(spark, data_dir))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sums and margin per order month and product category."""
    return analysis.category_monthly_sales(star_for(spark, data_dir))


def extreme_loss_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-loss lines, their profit and affected orders per order month."""
    return analysis.extreme_loss_monthly(star_for(spark, data_dir))


def order_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: first order date, lines, sums, margin and whether any line is an extreme loss."""
    return analysis.order_profitability(star_for(spark, data_dir))


def loss_making_orders_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders whose total profit is negative, and those orders' summed profit."""
    return analysis.loss_making_orders_share(star_for(spark, data_dir))


def top_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n products with the lowest total profit, ties by product id."""
    return analysis.top_loss_products(star_for(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n customers with the highest sales over all their locations."""
    return analysis.top_customers_by_sales(star_for(spark, data_dir))


def ship_lag_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per shipping mode, counting lines shipped before ordered."""
    return analysis.ship_lag_by_mode(star_for(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sums and margin per weekday of the order date (Sunday = 1)."""
    return analysis.sales_by_weekday(star_for(spark, data_dir))


def sales_by_week_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sums and margin per order year and Sunday-start week."""
    return analysis.sales_by_week_of_year(star_for(spark, data_dir))


def month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months with days but no fact lines: the months the trend report skips."""
    return analysis.month_gaps(star_for(spark, data_dir))


def discount_profit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of discount and line margin per category, plus an 'ALL' row."""
    return analysis.discount_profit_correlation(star_for(spark, data_dir))


def loss_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss size and approval-rule impact for each threshold in a list."""
    return analysis.loss_threshold_sweep(star_for(spark, data_dir))


def discount_approval_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, sales and losses that need approval above each discount threshold."""
    return analysis.discount_approval_impact(star_for(spark, data_dir))


def recurring_negative_margin_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose margin is negative in month after month."""
    return analysis.recurring_negative_margin_products(star_for(spark, data_dir))


def region_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin matrix of region by category and sub-category, with loss-making lines."""
    return analysis.region_category_margin(star_for(spark, data_dir))


def customer_cohort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by cohort: customers grouped by the month of their first order, over later months."""
    return analysis.customer_cohort_sales(star_for(spark, data_dir))


def loss_pareto_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by total loss, with the cumulative share of all losses."""
    return analysis.loss_pareto_products(star_for(spark, data_dir))


def discount_band_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sums and margin per order quarter and discount band."""
    return analysis.discount_band_trend(star_for(spark, data_dir))


def state_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographic drill-down of the regional dashboard: per region and state."""
    return analysis.state_profitability(star_for(spark, data_dir))


# Approximate summaries ---------------------------------------------------------


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer with the usual name, segment and home location."""
    return decisions.customer_master(staging_of(spark, data_dir))


def loss_leader_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss-making products beside the profit of what else is in their orders."""
    return decisions.loss_leader_baskets(star_for(spark, data_dir))


def profit_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's change in profit, split into growth, mix and margin."""
    return decisions.profit_change_drivers(star_for(spark, data_dir))


def discount_cap_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss lines had discounts been capped, per sub-category and cap."""
    return decisions.discount_cap_simulation(star_for(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact orders, customers and products with sales and margin at every level of time, region and category."""
    return rollup.dashboard_rollup(star_for(spark, data_dir))


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customer ids per order month."""
    return approx.approx_customers_by_month(star_for(spark, data_dir))


def approx_orders_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders and exact sales per order month and region."""
    return approx.approx_orders_by_region_month(star_for(spark, data_dir))


def approx_margin_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles and 90th percentile of line margin per category and sub-category."""
    return approx.approx_margin_quantiles_by_category(star_for(spark, data_dir))


def approx_sales_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line sales per region."""
    return approx.approx_sales_quantiles_by_region(star_for(spark, data_dir))


def approx_top_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the most extreme-loss lines, in one pass over the fact."""
    return approx.approx_top_loss_products(star_for(spark, data_dir))


# Models -----------------------------------------------------------------------


def extreme_loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lines ordered after ``train_until_year`` by their chance of becoming an extreme loss."""
    return models.extreme_loss_risk_scores(star_for(spark, data_dir))


def discount_margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of line margin on discount per category and sub-category."""
    return models.discount_margin_regression(star_for(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value of their orders."""
    return models.customer_rfm_segments(star_for(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next ``horizon`` months of sales and profit per region."""
    return models.monthly_sales_forecast(star_for(spark, data_dir))


# Streaming ----------------------------------------------------------------------


def stream_staging_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest every landed line available now and return the accumulated staging rows."""
    return feeds.run_staging_ingest(spark, data_dir, target or new_work_dir(spark, "stream-ingest"))


def stream_monthly_summary(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Running monthly summary of arriving lines; late lines update their own month."""
    return feeds.run_monthly_summary(spark, data_dir, target or new_work_dir(spark, "stream-monthly"))


def stream_regional_monthly(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Running sales per order month and region of arriving lines."""
    return feeds.run_regional_monthly(spark, data_dir, target or new_work_dir(spark, "stream-regional"))


def stream_extreme_loss_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One alert per distinct arriving line that loses at least 1,000, with its first arrival."""
    return feeds.run_extreme_loss_alerts(spark, data_dir, target or new_work_dir(spark, "stream-alerts"))


def stream_dedup_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Deduplicate arriving lines: one row per distinct line with first arrival and delivery count."""
    return feeds.run_dedup_lines(spark, data_dir, target or new_work_dir(spark, "stream-dedup"))


def merge_order_deliveries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fold what has arrived into a lasting star schema; returns its fact with business ids.

    All files that have come since the last run are one delivery, however many they are:
    every delivery is compared with the stored tables, which costs more than most files' lines.
    """
    target = target or new_work_dir(spark, "merged-deliveries")
    arriving = feeds.table_stream(spark, data_dir, "order_lines")
    deliveries.start_merging(arriving, f"{target}/tables", f"{target}/checkpoint").awaitTermination()
    return deliveries.read_merged_fact(spark, f"{target}/tables")


def stream_hourly_ingest_volume(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Arrivals, late lines and sales per UTC hour of arrival, from the streamed feed."""
    return feeds.run_hourly_ingest_volume(spark, data_dir, target or new_work_dir(spark, "stream-hourly"))


__all__ = [name for name in dir() if not name.startswith("_")]
