"""Analyses behind decisions on discounts, products and customers.

What changed profit from year to year, what a cap on discounts would have brought, whether
loss-making products pay through the rest of their baskets, and one master record per customer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.bands import discount_band
from profitlens.plans.reports import count_when
from profitlens.plans.star import Star

PLACE = ["country", "city", "state", "region"]
DISCOUNT_CAPS = ("0.10", "0.20", "0.40")


def _usual(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per ``keys`` the value of each column found in the most ``rows`` (weighted by ``n``); ties go to the greatest."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    counted = rows.select(*keys, "n", values.alias("v")).where("v.value IS NOT NULL").groupBy(*keys, "v.column", "v.value").agg(F.sum("n").alias("n"))
    best = counted.groupBy(*keys, "column").agg(F.max(F.struct("n", "value")).alias("best"))
    return best.groupBy(*keys).agg(*[F.max(F.when(F.col("column") == c, F.col("best.value"))).alias(c) for c in columns])


def customer_master(stg: DataFrame) -> DataFrame:
    """One record per customer: usual name and segment, home location, and how many locations and orders.

    A location is a country, city, state and region regardless of case and trailing spaces;
    lines that lack one of them count for none. Home is where most orders went, ties going to
    the first in alphabetical order. Names and places are given as they are most often spelt.
    Lines are first counted per spelling, so that a customer with very many lines is as cheap as any.
    """
    texts = ["customer_name", "segment", *PLACE]
    lines = stg.where("customer_id IS NOT NULL").select("customer_id", "order_id", *[F.rtrim(c).alias(c) for c in texts])
    at = [f"at_{c}" for c in PLACE]
    spelt = lines.groupBy("customer_id", *texts).agg(F.count(F.lit(1)).alias("n"))
    lowered = [F.lower(c).alias(f"at_{c}") for c in PLACE]

    orders = lines.select("customer_id", "order_id", *lowered).distinct()
    placed = orders.dropna(subset=at).groupBy("customer_id", *at).agg(F.count("order_id").alias("orders"))
    homes = placed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("location_count"), F.min(F.struct(-F.col("orders"), *at)).alias("home"))
    home = homes.select("customer_id", "location_count", *[F.col(f"home.{c}") for c in at])
    counts = lines.select("customer_id", "order_id").distinct().groupBy("customer_id").agg(F.count("order_id").alias("order_count"))

    names = _usual(spelt, ["customer_id"], ["customer_name", "segment"])
    there = spelt.select("*", *lowered).join(home, ["customer_id", *at], "left_semi")
    master = counts.join(names, "customer_id", "left").join(_usual(there, ["customer_id"], PLACE), "customer_id", "left").join(home, "customer_id", "left")
    return master.select("customer_id", "customer_name", "segment", *PLACE, F.coalesce("location_count", F.lit(0)).alias("location_count"), "order_count")


def loss_leader_baskets(star: Star) -> DataFrame:
    """Products that lose money, with the profit of everything else in their orders.

    Each order is summed once and its total is given back to its products, so no product meets
    another. Lines without an order id are left out, null profits are skipped.
    """
    baskets = star.detail.where("order_id IS NOT NULL").groupBy("order_id", "product_key").agg(F.sum("profit").alias("own"))
    order = F.coalesce(F.sum("own").over(Window.partitionBy("order_id")), F.lit(0))
    products = baskets.withColumn("total", order).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("own").alias("product_profit"),
        F.sum(F.col("total") - F.coalesce("own", F.lit(0))).alias("companion_profit"), count_when(F.col("total") > 0).alias("paying_orders"),
    )
    named = products.where("product_profit < 0").join(star.dim_product, "product_key")
    amount = lambda name: F.col(name).cast("decimal(22,2)").alias(name)
    return named.select("product_id", "product_name", "orders", amount("product_profit"), amount("companion_profit"), "paying_orders")


def profit_change_drivers(star: Star) -> DataFrame:
    """Each year's change in profit per category and discount band, split into growth, mix and margin.

    Growth is what the group would have gained had it grown as the whole did, mix what it gained by
    growing faster, margin the rest. A group without sales in the year before has only mix. The
    year before is the last one that has lines.
    """
    keys = ["category", "discount_bucket"]
    yearly = star.detail.groupBy("year", "category", discount_band().alias("discount_bucket")).agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    years = yearly.select("year").distinct().withColumn("next_year", F.lead("year").over(Window.orderBy("year")))  # a row for each year
    sums = lambda now, before: [
        F.coalesce(F.col(name) if use else F.lit(None), F.lit(0)).cast("decimal(22,2)").alias(f"{name}_{when}")
        for when, use in (("now", now), ("before", before)) for name in ("sales", "profit")
    ]
    # A group's totals count for their own year and, as those before, for the next one.
    rows = yearly.select("year", *keys, *sums(True, False)).unionByName(yearly.join(years, "year").where("next_year IS NOT NULL").select(F.col("next_year").alias("year"), *keys, *sums(False, True)))
    groups = rows.groupBy("year", *keys).agg(*[F.sum(f"{name}_{when}").alias(f"{name}_{when}") for when in ("now", "before") for name in ("sales", "profit")])
    groups = groups.join(years.where("next_year IS NOT NULL").select(F.col("next_year").alias("year"), F.col("year").alias("prior_year")), "year")

    whole = Window.partitionBy("year")
    value = {name: F.col(name).cast("double") for name in ("sales_now", "profit_now", "sales_before", "profit_before")}
    all_before = F.sum("sales_before").over(whole)
    growth = F.sum("sales_now").over(whole).cast("double") / F.when(all_before != 0, all_before).cast("double")
    change = (F.col("profit_now") - F.col("profit_before")).cast("decimal(22,2)")
    margin = value["profit_before"] / F.when(F.col("sales_before") != 0, value["sales_before"])
    effect = lambda usual, without: F.when(F.col("growth").isNull(), None).when(F.col("sales_before") == 0, without).otherwise(usual)
    return groups.withColumn("growth", growth).select(
        "year", "prior_year", *keys, change.alias("profit_change"),
        effect(value["profit_before"] * (F.col("growth") - 1), F.lit(0.0)).alias("growth_effect"),
        effect((value["sales_now"] - value["sales_before"] * F.col("growth")) * margin, change.cast("double")).alias("mix_effect"),
        effect(value["profit_now"] - value["sales_now"] * margin, F.lit(0.0)).alias("margin_effect"),
    )


def discount_cap_simulation(star: Star, caps: tuple[str, ...] = DISCOUNT_CAPS) -> DataFrame:
    """What profit would have been had no discount exceeded a cap, per sub-category and cap.

    A line with a greater discount is repriced at the cap; quantity and cost stay, so its profit grows by
    as much as its sales. Whether a line still loses money is decided in exact decimals: with cap c and discount d,
    profit + sales * (d - c) / (1 - d) < 0 is tested after multiplying by 1 - d. All caps are summed in one pass.
    """
    discount, sales, profit = F.col("discount"), F.col("sales"), F.col("profit")
    totals = []
    for cap in caps:
        c = F.lit(Decimal(cap)).cast("decimal(6,3)")
        repriced = F.coalesce(sales.isNotNull() & profit.isNotNull() & (discount > c) & (discount < 1), F.lit(False))
        gained = sales.cast("double") * (discount - c).cast("double") / F.when(discount < 1, 1 - discount).cast("double")
        loses = F.when(repriced, profit * (1 - discount) + sales * (discount - c) < 0).otherwise(profit < 0)
        totals.append(F.struct(
            c.alias("discount_cap"), count_when(repriced).alias("repriced_lines"), F.sum("profit").cast("decimal(22,2)").alias("actual_profit"),
            # As decimals, since a sum of doubles depends on the order of lines.
            F.coalesce(F.sum(F.when(repriced, gained).cast("decimal(28,14)")).cast("double"), F.lit(0.0)).alias("profit_change"),
            count_when(profit < 0).alias("loss_lines_before"), count_when(loses).alias("loss_lines_after"),
        ))
    groups = star.detail.groupBy("category", "sub_category").agg(F.array(*totals).alias("caps"))
    rows = groups.select("category", "sub_category", F.explode("caps").alias("cap"))
    return rows.select("cap.discount_cap", "category", "sub_category", *[f"cap.{c}" for c in ("repriced_lines", "actual_profit", "profit_change", "loss_lines_before", "loss_lines_after")])
