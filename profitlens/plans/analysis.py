"""Profitability analyses: headline totals, extreme losses, discounts, trends and mixes.

All analyses read the stored detail table (or the plain fact where no
dimension attribute is needed) and end in a grouped aggregate, so their
shuffles carry partial group totals rather than lines. Ordered results are
small (one row per group); top-n lists use ``orderBy().limit()``, which Spark
runs as a per-partition top-n followed by a merge.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.bands import discount_band, discount_band_rank
from profitlens.functions.calendar import name_of_weekday
from profitlens.functions.ratios import count_ratio, decimal_mean, loss_threshold, margin, truncated_ratio
from profitlens.plans.reports import (
    count_when,
    extreme_loss_lines,
    order_count,
    product_performance,
    sales_summary_monthly_mom,
    sums,
)
from profitlens.operators.keys import ranked_running_total
from profitlens.plans.star import Star


def _profit_measures(grouped_by: list[str], df: DataFrame) -> DataFrame:
    """Lines, sums, mean profit per line with profit, and margin per group."""
    agg = df.groupBy(*grouped_by).agg(
        F.count(F.lit(1)).alias("transactions"),
        *sums("sales", "profit"),
        F.count("profit").alias("_profit_n"),
    )
    return agg.select(
        *grouped_by, "transactions", "total_sales", "total_profit",
        decimal_mean("total_profit", "_profit_n").alias("avg_profit_per_line"),
        margin("total_profit", "total_sales").alias("profit_margin"),
    )


def baseline_metrics(star: Star) -> DataFrame:
    """Total sales, total profit, margin and distinct orders over all fact lines."""
    agg = star.fact_sales.agg(*sums("sales", "profit"), order_count().alias("orders"))
    return agg.select(
        "total_sales", "total_profit", margin("total_profit", "total_sales").alias("profit_margin_pct"), "orders"
    )


def extreme_loss_summary(star: Star, threshold=None) -> DataFrame:
    """How many lines lose at least the threshold, their summed profit and the absolute loss."""
    losses = star.fact_sales.filter(F.col("profit") <= loss_threshold(threshold))
    return losses.agg(
        F.count(F.lit(1)).alias("extreme_loss_rows"),
        F.sum("profit").alias("extreme_loss_profit_sum"),
        F.sum(-F.col("profit")).alias("extreme_loss_abs_loss"),
    )


def extreme_loss_share(star: Star, threshold=None) -> DataFrame:
    """Extreme-loss profit as a signed fraction of total profit.

    ``extreme_loss_transactions`` counts every fact line, not only the losses:
    the loss dashboards read the unfiltered line count under that name, so
    the name and value are kept. The loss count itself is in
    ``extreme_loss_summary``.
    """
    t = loss_threshold(threshold)
    agg = star.fact_sales.agg(
        F.count(F.lit(1)).alias("extreme_loss_transactions"),
        F.sum(F.when(F.col("profit") <= t, F.col("profit")).otherwise(F.lit(Decimal("0.00")))).alias(
            "extreme_loss_profit_sum"
        ),
        F.sum("profit").alias("total_profit"),
    )
    return agg.select(
        "extreme_loss_transactions",
        F.coalesce(F.col("extreme_loss_profit_sum"), F.lit(Decimal("0.00")).cast("decimal(22,2)")).alias(
            "extreme_loss_profit_sum"
        ),
        "total_profit",
        truncated_ratio("extreme_loss_profit_sum", "total_profit").alias("extreme_loss_as_pct_of_total_profit"),
    )


def worst_transactions(star: Star, n: int = 25, threshold=None) -> DataFrame:
    """The n lowest-profit extreme-loss lines, ties broken by line key; order is part of the result."""
    return (
        extreme_loss_lines(star, threshold)
        .orderBy(F.col("profit").asc(), F.col("sales_key").asc())
        .limit(n)
        .select(
            "order_date", "order_id", "region", "segment", "category", "sub_category",
            "product_name", "sales", "profit", "discount", "quantity",
        )
    )


def _loss_by(star: Star, keys: list[str], threshold=None) -> DataFrame:
    grouped = extreme_loss_lines(star, threshold).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("extreme_loss_rows"), F.sum("profit").alias("extreme_loss_profit")
    )
    return grouped.orderBy(F.col("extreme_loss_profit").asc(), *[F.col(k).asc_nulls_first() for k in keys])


def extreme_loss_by_region(star: Star, threshold=None) -> DataFrame:
    """Extreme-loss lines and their profit per customer region, worst first."""
    return _loss_by(star, ["region"], threshold)


def extreme_loss_by_category(star: Star, threshold=None) -> DataFrame:
    """Extreme-loss lines and their profit per category and sub-category, worst first."""
    return _loss_by(star, ["category", "sub_category"], threshold)


def extreme_loss_by_segment(star: Star, threshold=None) -> DataFrame:
    """Extreme-loss lines and their profit per customer segment, worst first."""
    return _loss_by(star, ["segment"], threshold)


def approval_rule_impact(star: Star, threshold=None) -> DataFrame:
    """Share of orders with at least one extreme-loss line, in one pass over the fact."""
    t = loss_threshold(threshold)
    agg = star.fact_sales.agg(
        F.count_distinct(F.when(F.col("profit") <= t, F.col("order_id"))).alias("flagged_orders"),
        order_count().alias("total_orders"),
    )
    return agg.select(
        "flagged_orders", "total_orders",
        count_ratio("flagged_orders", "total_orders", 15, 23).alias("pct_orders_flagged"),
    )


def monthly_trend(star: Star, n: int = 24) -> DataFrame:
    """The earliest n months of the month-over-month trend."""
    return (
        sales_summary_monthly_mom(star)
        .orderBy("year", "month")
        .limit(n)
        .select(
            "year", "month", "month_name", "total_sales", "total_profit",
            "prior_month_sales", "mom_sales_change", "mom_sales_pct",
        )
    )


def profit_by_discount(star: Star) -> DataFrame:
    """Lines, sums, mean profit per line and margin for each exact discount, NULL first."""
    return _profit_measures(["discount"], star.fact_sales).orderBy(F.col("discount").asc_nulls_first())


def profit_by_discount_bucket(star: Star) -> DataFrame:
    """The same measures over the five ordered discount bands."""
    banded = star.fact_sales.withColumn("discount_bucket", discount_band("discount"))
    return _profit_measures(["discount_bucket"], banded).orderBy(discount_band_rank("discount_bucket"))


def _margin_report(df: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    agg = df.groupBy(*keys).agg(*extra, *sums("sales", "profit"))
    cols = [c for c in agg.columns if c not in ("total_sales", "total_profit")]
    return agg.select(
        *cols, "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


def region_profitability(star: Star) -> DataFrame:
    """Regional dashboard data: sales, profit and margin per customer region."""
    return _margin_report(star.detail, ["region"])


def category_profitability(star: Star) -> DataFrame:
    """Product dashboard data: sales, profit and margin per category and discount band."""
    banded = star.detail.withColumn("discount_bucket", discount_band("discount"))
    return _margin_report(banded, ["category", "discount_bucket"])


def segment_profitability(star: Star) -> DataFrame:
    """Lines, orders, sums, margin and extreme losses per customer segment."""
    agg = star.detail.groupBy("segment").agg(
        F.count(F.lit(1)).alias("lines"),
        order_count().alias("order_count"),
        *sums("sales", "profit"),
        count_when(F.col("extreme_loss_flag") == 1).alias("extreme_loss_lines"),
    )
    return agg.select(
        "segment", "lines", "order_count", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"), "extreme_loss_lines",
    )


def ship_mode_profitability(star: Star) -> DataFrame:
    """Lines, sums, margin and extreme losses per shipping mode."""
    agg = star.fact_sales.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        *sums("sales", "profit"),
        count_when(F.col("extreme_loss_flag") == 1).alias("extreme_loss_lines"),
    )
    return agg.select(
        "ship_mode", "lines", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"), "extreme_loss_lines",
    )


def _band_breakdown(star: Star, key: str) -> DataFrame:
    banded = star.detail.withColumn("discount_bucket", discount_band("discount"))
    agg = banded.groupBy(key, "discount_bucket").agg(F.count(F.lit(1)).alias("transactions"), *sums("sales", "profit"))
    return agg.select(
        key, "discount_bucket", "transactions", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


def discount_bucket_by_region(star: Star) -> DataFrame:
    """Discount-band profitability per customer region."""
    return _band_breakdown(star, "region")


def discount_bucket_by_segment(star: Star) -> DataFrame:
    """Discount-band profitability per customer segment."""
    return _band_breakdown(star, "segment")


def quarterly_summary(star: Star) -> DataFrame:
    """Orders, sums, quantity and margin per order year and quarter."""
    agg = star.detail.groupBy("year", "quarter").agg(order_count().alias("order_count"), *sums("sales", "profit", "quantity"))
    return agg.select(
        "year", "quarter", "order_count", "total_sales", "total_profit",
        F.col("total_quantity").cast("long"),
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


def yearly_summary(star: Star) -> DataFrame:
    """Yearly orders, customers, sums and margin with the change against the previous reported year."""
    agg = star.detail.groupBy("year").agg(
        order_count().alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        *sums("sales", "profit"),
    )
    w = Window.orderBy("year")
    prior = agg.withColumn("prior_year_sales", F.lag("total_sales").over(w))
    return prior.select(
        "year", "order_count", "customer_count", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
        "prior_year_sales",
        truncated_ratio(F.col("total_sales") - F.col("prior_year_sales"), F.col("prior_year_sales")).alias(
            "yoy_sales_pct"
        ),
    )


def category_monthly_sales(star: Star) -> DataFrame:
    """Orders, sums and margin per order month and product category."""
    agg = star.detail.groupBy("year", "month", "category").agg(order_count().alias("order_count"), *sums("sales", "profit"))
    return agg.select(
        "year", "month", "category", "order_count", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


def extreme_loss_monthly(star: Star, threshold=None) -> DataFrame:
    """Extreme-loss lines, their profit and affected orders per order month."""
    return extreme_loss_lines(star, threshold).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("extreme_loss_rows"),
        F.sum("profit").alias("extreme_loss_profit"),
        order_count().alias("orders_affected"),
    )


def order_profitability(star: Star) -> DataFrame:
    """Per order: first order date, lines, sums, margin and whether any line is an extreme loss."""
    agg = (
        star.detail.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count(F.lit(1)).alias("lines"),
            *sums("sales", "profit"),
            F.max("extreme_loss_flag").alias("has_extreme_loss"),
        )
    )
    return agg.select(
        "order_id", "order_date", "lines", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
        F.col("has_extreme_loss").cast("int"),
    )


def loss_making_orders_share(star: Star) -> DataFrame:
    """Share of orders whose total profit is negative, and those orders' summed profit."""
    orders = order_profitability(star)
    agg = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_when(F.col("total_profit") < 0).alias("loss_orders"),
        F.sum(F.when(F.col("total_profit") < 0, F.col("total_profit"))).alias("loss_orders_profit"),
    )
    return agg.select(
        "total_orders", "loss_orders",
        count_ratio("loss_orders", "total_orders", 6, 38).alias("loss_order_share"),
        F.col("loss_orders_profit").cast("decimal(22,2)"),
    )


def top_loss_products(star: Star, n: int = 20) -> DataFrame:
    """The n products with the lowest total profit, ties by product id."""
    return (
        product_performance(star)
        .filter(F.col("total_profit").isNotNull())
        .orderBy(F.col("total_profit").asc(), F.col("product_id").asc())
        .limit(n)
        .select(
            "product_id", "product_name", "category", "sub_category", "total_sales",
            "total_profit", "profit_margin_pct", "loss_line_count",
        )
    )


def top_customers_by_sales(star: Star, n: int = 20) -> DataFrame:
    """The n customers with the highest sales over all their locations.

    Grouping by customer id puts a large customer's lines in one group, but the
    sums are combined on the executors before the shuffle and the distinct
    order count is spread over (customer, order) pairs, so no task holds a
    customer's lines.
    """
    top = (
        star.detail.groupBy("customer_id")
        .agg(order_count().alias("order_count"), *sums("sales", "profit"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
        .limit(n)
    )
    names = star.detail.select("customer_key").distinct().join(star.dim_customer, "customer_key")
    names = names.groupBy("customer_id").agg(F.max("customer_name").alias("customer_name"))
    return (
        top.join(names, "customer_id")
        .select(
            "customer_id", "customer_name", "order_count", "total_sales", "total_profit",
            margin("total_profit", "total_sales").alias("profit_margin_pct"),
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
    )


def ship_lag_by_mode(star: Star) -> DataFrame:
    """Days from order to shipment per shipping mode, counting lines shipped before ordered."""
    lag = F.datediff(F.col("ship_date"), F.col("order_date"))
    agg = star.detail.withColumn("_lag", lag).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_lag").alias("_lag_sum"),
        F.count("_lag").alias("_lag_n"),
        F.min("_lag").alias("min_ship_days"),
        F.max("_lag").alias("max_ship_days"),
        count_when(F.col("_lag") < 0).alias("shipped_before_order"),
    )
    return agg.select(
        "ship_mode", "lines",
        count_ratio("_lag_sum", "_lag_n", 6, 38).alias("avg_ship_days"),
        F.col("min_ship_days").cast("int"), F.col("max_ship_days").cast("int"),
        "shipped_before_order",
    )


def sales_by_weekday(star: Star) -> DataFrame:
    """Orders, sums and margin per weekday of the order date (Sunday = 1)."""
    agg = star.detail.groupBy("day_of_week").agg(
        order_count().alias("order_count"),
        *sums("sales", "profit"),
    )
    return agg.select(
        "day_of_week", name_of_weekday("day_of_week").alias("day_name"), "order_count", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


def sales_by_week_of_year(star: Star) -> DataFrame:
    """Lines, sums and margin per order year and Sunday-start week."""
    agg = star.detail.groupBy("year", "week_of_year").agg(F.count(F.lit(1)).alias("lines"), *sums("sales", "profit"))
    return agg.select(
        "year", "week_of_year", "lines", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


def month_gaps(star: Star) -> DataFrame:
    """Calendar months with days but no fact lines: the months the trend report skips."""
    months = star.dim_date.select("year", "month").distinct()
    with_lines = star.detail.select("year", "month").distinct()
    return months.join(with_lines, ["year", "month"], "left_anti")


def discount_profit_correlation(star: Star) -> DataFrame:
    """Pearson correlation of discount and line margin per category, plus an 'ALL' row."""
    pairs = star.detail.filter(F.col("discount").isNotNull() & F.col("margin_pct").isNotNull()).select(
        "category", F.col("discount").cast("double").alias("x"), F.col("margin_pct").cast("double").alias("y")
    )

    def stats(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("pairs"),
            F.corr("x", "y").alias("_r"),
            F.var_pop("x").alias("_vx"),
            F.var_pop("y").alias("_vy"),
        )

    per_category = stats(pairs, ["category"])
    overall = stats(pairs, []).select(F.lit("ALL").alias("category"), "*")
    both = per_category.unionByName(overall)
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return both.select("category", "pairs", F.when(ok, F.col("_r")).cast("double").alias("correlation"))


def _rule_impact(lines: DataFrame, rules: dict[Decimal, Column], **measures: Column) -> DataFrame:
    """What each of several rules on lines would stop, in one pass over them.

    ``rules`` maps a threshold to the condition of its rule. Returns a row for
    each ``threshold`` with the ``lines`` and distinct ``orders`` that it
    stops, ``total_orders`` over all lines, and the sum of each measure over
    the lines that it stops. Lines are summed per order first.
    """
    sums_of = {"lines": F.lit(1), **measures}
    per_order = lines.groupBy("order_id").agg(
        *[F.sum(F.when(rule, of)).alias(f"{name}_{i}") for i, rule in enumerate(rules.values()) for name, of in sums_of.items()]
    )
    totals = per_order.agg(
        F.count("order_id").alias("total_orders"),
        *[F.count(F.when(F.col(f"lines_{i}") > 0, F.col("order_id"))).alias(f"orders_{i}") for i in range(len(rules))],
        *[F.sum(f"{name}_{i}").alias(f"{name}_{i}") for i in range(len(rules)) for name in sums_of],
    )
    rows = [
        F.struct(F.lit(value).alias("threshold"), *[F.col(f"{name}_{i}").alias(name) for name in ("orders", *sums_of)])
        for i, value in enumerate(rules)
    ]
    found = totals.select("total_orders", F.explode(F.array(*rows)).alias("rule")).select("total_orders", "rule.*")
    return found.withColumn("lines", F.coalesce("lines", F.lit(0)))


DEFAULT_SWEEP = ("-100", "-250", "-500", "-1000", "-2000", "-5000")


def loss_threshold_sweep(star: Star, thresholds=DEFAULT_SWEEP) -> DataFrame:
    """Loss size and approval-rule impact for each threshold in a list, in one scan."""
    values = [Decimal(str(t)).quantize(Decimal("0.01")) for t in thresholds]
    found = _rule_impact(star.fact_sales, {t: F.col("profit") <= F.lit(t) for t in values}, profit=F.col("profit"))
    return found.select(
        F.col("threshold").cast("decimal(12,2)").alias("threshold"),
        F.col("lines").alias("loss_lines"),
        F.col("profit").cast("decimal(22,2)").alias("loss_profit"),
        F.col("orders").alias("flagged_orders"),
        count_ratio("orders", "total_orders", 15, 23).alias("pct_orders_flagged"),
    )


#: Upper bounds of the discount bands.
APPROVAL_DISCOUNTS = ("0.10", "0.20", "0.40")


def discount_approval_impact(star: Star, thresholds=APPROVAL_DISCOUNTS) -> DataFrame:
    """What it would stop to require approval for discounts above each threshold.

    Unlike a loss, the discount is known when the order is taken. A discount of
    exactly the threshold needs no approval, nor does a missing one.
    """
    values = [Decimal(str(t)).quantize(Decimal("0.001")) for t in thresholds]
    found = _rule_impact(
        star.fact_sales, {t: F.col("discount") > F.lit(t) for t in values},
        sales=F.col("sales"), profit=F.col("profit"), extreme=F.col("extreme_loss_flag"),
    )
    return found.select(
        F.col("threshold").cast("decimal(6,3)").alias("discount_threshold"),
        F.col("lines").alias("approval_lines"),
        F.col("orders").alias("approval_orders"),
        count_ratio("orders", "total_orders", 15, 23).alias("pct_orders"),
        F.col("sales").cast("decimal(22,2)").alias("total_sales"),
        F.col("profit").cast("decimal(22,2)").alias("total_profit"),
        F.coalesce("extreme", F.lit(0)).cast("long").alias("extreme_loss_lines"),
    )


def recurring_negative_margin_products(star: Star, min_months: int = 2) -> DataFrame:
    """Products with a negative margin in at least ``min_months`` of the months in which they sold.

    ``longest_run`` counts negative months in succession; months without lines
    neither break nor lengthen a run. Lines are summed per product and month
    first, so a window holds one row for each month of a product.
    """
    monthly = star.detail.groupBy("product_key", "year", "month").agg(*sums("sales", "profit"))
    negative = F.coalesce(F.signum("total_profit") * F.signum("total_sales") < 0, F.lit(False)).cast("long")
    so_far = Window.partitionBy("product_key").orderBy("year", "month")
    runs = (
        monthly.withColumn("negative", negative)
        .withColumn("run", F.sum(1 - F.col("negative")).over(so_far))
        .groupBy("product_key", "run")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("negative").alias("negative"),
            F.sum(F.when(F.col("negative") == 1, F.col("total_profit"))).alias("profit"),
        )
    )
    products = runs.groupBy("product_key").agg(
        F.sum("months").alias("active_months"),
        F.sum("negative").alias("negative_months"),
        F.max("negative").alias("longest_run"),
        F.sum("profit").cast("decimal(22,2)").alias("negative_months_profit"),
    )
    return products.where(F.col("negative_months") >= min_months).join(star.dim_product, "product_key").select(
        "product_id", "category", "sub_category", "product_name",
        "active_months", "negative_months", "longest_run", "negative_months_profit",
    )


def region_category_margin(star: Star) -> DataFrame:
    """Margin matrix of region by category and sub-category, with loss-making lines."""
    keys = ["region", "category", "sub_category"]
    agg = star.detail.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), *sums("sales", "profit"),
        count_when(F.col("profit") < 0).alias("loss_line_count"),
    )
    return agg.select(
        *keys, "lines", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"), "loss_line_count",
    )


def customer_cohort_sales(star: Star) -> DataFrame:
    """Sales by cohort: customers grouped by the month of their first order, over later months.

    Lines are summed per customer and month first, so the window over a
    customer holds one row for each month, however many lines there are.
    """
    monthly = star.detail.groupBy("customer_id", "year", "month").agg(*sums("sales", "profit"))
    first = F.min(F.struct("year", "month")).over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("first", first)
    return tagged.groupBy(F.col("first.year").alias("cohort_year"), F.col("first.month").alias("cohort_month"), "year", "month").agg(
        F.count("customer_id").alias("customers"),
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("total_sales", "total_profit")],
    )


def loss_pareto_products(star: Star) -> DataFrame:
    """Products ranked by total loss, with the cumulative share of all losses.

    The ranking and the running total are computed by a distributed sort
    (``ranked_running_total``), so no single task holds every product.
    """
    losses = (
        star.detail.filter(F.col("profit") < 0)
        .groupBy("product_id")
        .agg((-F.sum("profit")).cast("decimal(22,2)").alias("loss"))
        .filter(F.col("loss") > 0)
    )
    ranked, total = ranked_running_total(
        losses, [F.col("loss").desc(), F.col("product_id").asc()], "loss", "loss_rank", "_cum", "loss_pareto"
    )
    share = truncated_ratio(F.col("_cum"), F.lit(total if total is not None else 0).cast("decimal(38,2)"))
    return ranked.select("product_id", "loss", "loss_rank", share.alias("cumulative_loss_share"))


def discount_band_trend(star: Star) -> DataFrame:
    """Lines, sums and margin per order quarter and discount band.

    Shows whether deeper discounts erode margin more over time; bands as in
    ``profit_by_discount_bucket``.
    """
    banded = star.detail.withColumn("discount_bucket", discount_band("discount"))
    agg = banded.groupBy("year", "quarter", "discount_bucket").agg(
        F.count(F.lit(1)).alias("transactions"), *sums("sales", "profit")
    )
    return agg.select(
        "year", "quarter", "discount_bucket", "transactions", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


def state_profitability(star: Star) -> DataFrame:
    """Geographic drill-down of the regional dashboard: per region and state.

    Lines, distinct orders, sums, margin, and extreme-loss lines.
    """
    agg = star.detail.groupBy("region", "state").agg(
        F.count(F.lit(1)).alias("lines"),
        order_count().alias("order_count"),
        *sums("sales", "profit"),
        count_when(F.col("extreme_loss_flag") == 1).alias("extreme_loss_lines"),
    )
    return agg.select(
        "region", "state", "lines", "order_count", "total_sales", "total_profit",
        margin("total_profit", "total_sales").alias("profit_margin_pct"), "extreme_loss_lines",
    )
