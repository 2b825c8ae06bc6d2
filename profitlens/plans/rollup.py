"""One table behind all dashboards, with exact distinct counts at every level.

Distinct counts can't be added up: an order with lines in three categories is one order. So ids get
dense numbers, and each month, region and category keeps a bitmap of the numbers that occur in it. Bitmaps are
merged upwards, from months to quarters, years and the whole, and their bits are counted at each level.
However many levels there are, lines are read once for the ids and once for the sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.ratios import margin
from profitlens.operators.keys import with_dense_key
from profitlens.operators.workspace import materialize
from profitlens.plans.star import Star

COUNTED = {"orders": "order_id", "customers": "customer_id", "products": "product_id"}
GROUP = ["region", "all_categories", "category"]
PERIODS = ["month", "quarter", "year", "all"]


def _with_totals(df: DataFrame) -> DataFrame:
    """Each row for its region and category, and for all regions, all categories and both together."""
    regions = df.withColumn("region", F.explode(F.array("region", F.lit(None))))
    category = F.array(F.struct(F.lit(False).alias("all_categories"), "category"), F.struct(F.lit(True).alias("all_categories"), F.lit(None).cast("string").alias("category")))
    rest = [c for c in df.columns if c not in ("region", "category")]
    return regions.select(*rest, "region", F.explode(category).alias("c")).select(*rest, "region", "c.*")


def _by_period(months: DataFrame, keys: list[str], merge: list[Column], label: str) -> DataFrame:
    """Totals of every period: each is merged from the next shorter one, not from the months again."""
    levels = []
    for period in PERIODS:
        start = F.lit(None).cast("date") if period == "all" else F.trunc("period_start", period)
        below = (levels[-1] if levels else months).withColumn("period_start", start)
        levels.append(materialize(below.groupBy("period_start", *keys).agg(*merge), f"{label}-{period}"))
    return reduce(DataFrame.unionByName, (level.withColumn("period", F.lit(period)) for level, period in zip(levels, PERIODS)))


def distinct_counts(lines: DataFrame) -> DataFrame:
    """Distinct orders, customers and products per period, region and category, and over all of them."""
    ids = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in COUNTED.items()]))
    seen = lines.select("period_start", "region", "category", ids.alias("i")).where("i.id IS NOT NULL").select("period_start", "region", "category", "i.*").distinct()
    seen = materialize(seen, "ids-by-month")
    numbered = seen.join(with_dense_key(seen.select("kind", "id").distinct(), ["kind", "id"], "number"), ["kind", "id"])
    placed = numbered.select("period_start", "region", "category", "kind", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit"))
    months = placed.groupBy("period_start", "region", "category", "kind", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmaps = _by_period(_with_totals(months), [*GROUP, "kind", "bucket"], [F.bitmap_or_agg("bits").alias("bits")], "bitmaps")
    counted = bitmaps.groupBy("period", "period_start", *GROUP)
    return counted.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("bits"))), F.lit(0)).alias(kind) for kind in COUNTED])


def dashboard_rollup(star: Star) -> DataFrame:
    """Orders, customers, products, sales, profit and margin for every combination that has lines.

    ``period`` is month, quarter, year or all; ``region`` is null over all regions, and
    ``all_categories`` tells the row over all categories from that of lines without one.
    """
    lines = star.detail.withColumn("period_start", F.trunc("order_date", "month"))
    money = lines.groupBy("period_start", "region", "category").agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
    add = [F.sum(c).cast("decimal(22,2)").alias(c) for c in ("total_sales", "total_profit")]
    sums = _by_period(_with_totals(money), GROUP, add, "sums")
    counts = distinct_counts(lines)
    keys = ["period", "period_start", *GROUP]
    same = reduce(Column.__and__, (sums[k].eqNullSafe(counts[k]) for k in keys))
    joined = sums.join(counts, same, "left")
    return joined.select(
        *[sums[k] for k in keys], *[F.coalesce(kind, F.lit(0)).alias(kind) for kind in COUNTED],
        "total_sales", "total_profit", margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )
