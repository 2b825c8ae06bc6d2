"""The seven reporting views of the warehouse.

Each view groups the stored detail table (the fact already joined to its
dimensions), so a report is one Parquet scan with column pruning, a partial
aggregation on the executors and a small shuffle of group totals. Every
margin is ``sum(profit) / sum(sales)`` truncated to 6 decimals, NULL when
sales sum to 0.

Names of months and products are added to the totals, not aggregated with the
lines: text in an aggregate would make Spark sort every line first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.calendar import name_of_month
from profitlens.functions.ratios import decimal_mean, loss_threshold, margin, truncated_ratio
from profitlens.plans.star import Star


def order_count() -> Column:
    """Distinct non-NULL order ids."""
    return F.count_distinct("order_id")


def sums(*names: str) -> list[Column]:
    """Sums of sales, profit and quantity under their report names."""
    label = {"sales": "total_sales", "profit": "total_profit", "quantity": "total_quantity"}
    return [F.sum(n).alias(label[n]) for n in names]


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` holds; 0 (never NULL) when there are none."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def with_margin(df: DataFrame, name: str = "profit_margin_pct") -> DataFrame:
    return df.withColumn(name, margin("total_profit", "total_sales"))


SALES_DETAIL_COLUMNS = [
    "sales_key", "order_id", "row_id", "order_date", "year", "quarter", "month", "month_name",
    "week_of_year", "ship_date", "customer_id", "customer_name", "segment", "region", "state",
    "city", "postal_code", "product_id", "category", "sub_category", "product_name", "ship_mode",
    "sales", "quantity", "discount", "profit", "margin_pct", "profit_missing_flag",
    "extreme_loss_flag",
]


def sales_detail(star: Star) -> DataFrame:
    """Denormalised order lines: each fact line with its calendar, customer and product."""
    return star.detail.select(*SALES_DETAIL_COLUMNS)


def sales_summary_monthly(star: Star) -> DataFrame:
    """Per order month: orders, customer locations, sums, margin, mean discount, flag counts.

    customer_count counts customer keys, i.e. customer locations.
    """
    grouped = star.detail.groupBy("year", "month").agg(
        order_count().alias("order_count"),
        F.count_distinct("customer_key").alias("customer_count"),
        *sums("sales", "profit", "quantity"),
        F.sum("discount").alias("_discount_sum"),
        F.count("discount").alias("_discount_n"),
        count_when(F.col("profit_missing_flag") == 1).alias("profit_missing_lines"),
        count_when(F.col("extreme_loss_flag") == 1).alias("extreme_loss_lines"),
    )
    return grouped.select(
        "year", "month", name_of_month("month").alias("month_name"), "order_count", "customer_count",
        F.col("total_sales"), F.col("total_profit"), F.col("total_quantity").cast("long"),
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
        decimal_mean("_discount_sum", "_discount_n").alias("avg_discount"),
        "profit_missing_lines", "extreme_loss_lines",
    )


def sales_summary_monthly_mom(star: Star) -> DataFrame:
    """Each reported month beside the previous reported month: changes and relative change.

    "Previous" is the preceding row in year-month order, so a month without
    lines is skipped rather than filled. The window runs over one row per
    month (twelve a year), so its single partition stays small.
    """
    monthly = sales_summary_monthly(star).select("year", "month", "month_name", "total_sales", "total_profit")
    w = Window.orderBy("year", "month")
    with_prior = monthly.select(
        "*",
        F.lag("total_sales").over(w).alias("prior_month_sales"),
        F.lag("total_profit").over(w).alias("prior_month_profit"),
    )
    return with_prior.select(
        "year", "month", "month_name", "total_sales", "total_profit",
        "prior_month_sales", "prior_month_profit",
        (F.col("total_sales") - F.col("prior_month_sales")).alias("mom_sales_change"),
        (F.col("total_profit") - F.col("prior_month_profit")).alias("mom_profit_change"),
        truncated_ratio(F.col("total_sales") - F.col("prior_month_sales"), F.col("prior_month_sales")).alias(
            "mom_sales_pct"
        ),
    )


def regional_sales_monthly(star: Star) -> DataFrame:
    """Orders, sums and margin per order month and customer region."""
    grouped = star.detail.groupBy("year", "month", "region").agg(
        order_count().alias("order_count"),
        *sums("sales", "profit", "quantity"),
    )
    return grouped.select(
        "year", "month", name_of_month("month").alias("month_name"), "region", "order_count", "total_sales", "total_profit",
        F.col("total_quantity").cast("long"),
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


def product_performance(star: Star) -> DataFrame:
    """Per product: orders, quantity, sums, margin, mean discount and loss-making lines."""
    grouped = star.detail.groupBy("product_key").agg(
        order_count().alias("order_count"),
        *sums("quantity", "sales", "profit"),
        F.sum("discount").alias("_discount_sum"),
        F.count("discount").alias("_discount_n"),
        count_when(F.col("profit") < 0).alias("loss_line_count"),
    )
    return grouped.join(star.dim_product, "product_key").select(
        "category", "sub_category", "product_id", "product_name", "order_count",
        F.col("total_quantity").cast("long"), "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
        decimal_mean("_discount_sum", "_discount_n").alias("avg_discount"),
        "loss_line_count",
    )


def customer_sales(star: Star) -> DataFrame:
    """Per customer id, name, segment, region, state and city: orders, sums, margin, last order.

    Customer rows differing only in country or postal code merge here, and one
    customer id can have several rows.
    """
    keys = ["customer_id", "customer_name", "segment", "region", "state", "city"]
    grouped = star.detail.groupBy(*keys).agg(
        order_count().alias("order_count"),
        *sums("sales", "profit", "quantity"),
        F.max("order_date").alias("last_order_date"),
    )
    return grouped.select(
        *keys, "order_count", "total_sales", "total_profit", F.col("total_quantity").cast("long"),
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
        "last_order_date",
    )


EXTREME_LOSS_COLUMNS = [
    "sales_key", "order_id", "sales", "profit", "discount", "quantity", "margin_pct",
    "order_date", "year", "month", "customer_name", "segment", "region", "state", "city",
    "category", "sub_category", "product_name",
]


def extreme_loss_lines(star: Star, threshold=None) -> DataFrame:
    """Detail lines whose profit is at or below the threshold; the filter reaches the scan."""
    return star.detail.filter(F.col("profit") <= loss_threshold(threshold))


def extreme_loss_transactions(star: Star, threshold=None) -> DataFrame:
    """Every line losing at least the threshold (default -1000.00, inclusive), with its context.

    Tested on profit itself rather than the stored flag, so a different
    threshold needs no rebuild.
    """
    return extreme_loss_lines(star, threshold).select(*EXTREME_LOSS_COLUMNS)


# SQL names of the seven views, in publication order.
VIEWS = {
    "vw_sales_detail": sales_detail,
    "vw_sales_summary_monthly": sales_summary_monthly,
    "vw_sales_summary_monthly_mom": sales_summary_monthly_mom,
    "vw_regional_sales_monthly": regional_sales_monthly,
    "vw_product_performance": product_performance,
    "vw_customer_sales": customer_sales,
    "vw_extreme_loss_transactions": extreme_loss_transactions,
}
