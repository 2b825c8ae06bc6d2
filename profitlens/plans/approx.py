"""Approximate summaries for dashboards where exact distinct counts or quantiles cost too much.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``). Both are
mergeable aggregates: each task builds a small sketch of its rows, and only
sketches cross the shuffle, so a group holding a third of all lines costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.ratios import loss_threshold
from profitlens.plans.star import Star

# Relative standard deviation of the distinct-count sketches: 1%, so that a
# 5% error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: an error of at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_month(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customer ids per order month."""
    return star.detail.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers")
    )


def approx_orders_by_region_month(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct orders and exact sales per order month and region."""
    return star.detail.groupBy("year", "month", "region").agg(
        F.approx_count_distinct("order_id", rsd).cast("long").alias("approx_orders"),
        F.sum("sales").alias("total_sales"),
    )


def _quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str], dtype: str) -> DataFrame:
    values = df.filter(F.col(value).isNotNull())
    agg = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(*keys, "lines", *[F.col("_q")[i].cast(dtype).alias(n) for i, n in enumerate(names)])


def approx_margin_quantiles_by_category(star: Star) -> DataFrame:
    """Estimated quartiles and 90th percentile of line margin per category and sub-category."""
    return _quantiles(
        star.detail, ["category", "sub_category"], "margin_pct",
        [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"], "decimal(12,6)",
    )


def approx_sales_quantiles_by_region(star: Star) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line sales per region."""
    return _quantiles(
        star.detail, ["region"], "sales", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "decimal(12,2)"
    )


def approx_top_loss_products(star: Star, n: int = 20, threshold=None) -> DataFrame:
    """Products with the most extreme-loss lines, in one pass over the fact.

    Loss lines are counted per product with map-side partial counts, so the
    estimate is in fact exact; the top n are then picked by count, ties by id.
    """
    losses = star.detail.filter(F.col("profit") <= loss_threshold(threshold))
    counts = losses.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_loss_lines"))
    return counts.orderBy(F.col("est_loss_lines").desc(), F.col("product_id").asc()).limit(n)
