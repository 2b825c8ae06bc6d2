"""Where the warehouse differs from what was delivered, and how much of that can be mended.

Order details that a line lacks are taken from the rest of its order, differences between
the fact and the delivered lines are put down to causes, and reports of past months are
compared with what was known when the month closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.ratios import truncated_ratio
from profitlens.operators.workspace import materialize
from profitlens.plans.quality import utc_date
from profitlens.plans.star import Star
from profitlens.schema import STAGING_COLUMNS

#: What all lines of an order have in common, in table order.
ORDER_COLUMNS = [
    "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state", "postal_code", "region",
]
LOCATION = ["customer_id", "country", "city", "state", "region"]


def _agreed(column: str):
    """The value of ``column`` that all rows of a group agree on, nulls aside."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def repair_order_lines(order_lines: DataFrame) -> DataFrame:
    """``order_lines`` with missing order details filled in, and ``filled_columns`` naming them.

    A null takes the value that the other lines of the order agree on. A region that is still
    missing then takes the one that all lines of the state agree on. What is there never changes,
    and lines delivered again change nothing. Only orders with something to fill are joined to the lines.
    """
    def fills(c):
        return F.when(F.count(c) < F.count(F.lit(1)), _agreed(c)).alias(f"_{c}")

    found = order_lines.where("order_id IS NOT NULL").groupBy(F.col("order_id").alias("_order_id")).agg(*[fills(c) for c in ORDER_COLUMNS])
    found = materialize(found.dropna("all", subset=[f"_{c}" for c in ORDER_COLUMNS]), "order-details")
    joined = order_lines.join(found, F.col("order_id") == F.col("_order_id"), "left")
    details = {c: F.coalesce(c, f"_{c}") for c in ORDER_COLUMNS}

    regions = joined.select(details["state"].alias("_in_state"), details["region"].alias("region")).where("_in_state IS NOT NULL")
    regions = regions.groupBy("_in_state", "region").agg(F.count(F.lit(1)).alias("n")).where("n > 0")
    regions = materialize(regions.groupBy("_in_state").agg(_agreed("region").alias("_state_region")), "state-regions")
    joined = joined.join(regions, details["state"] == F.col("_in_state"), "left")
    details["region"] = F.coalesce(details["region"], "_state_region")
    names = F.array(*[F.when(F.col(c).isNull() & value.isNotNull(), F.lit(c)) for c, value in details.items()])
    return joined.select(*[details.get(c, F.col(c)).alias(c) for c in order_lines.columns], F.array_compact(names).alias("filled_columns"))


def fact_difference_causes(star: Star) -> DataFrame:
    """Lines, sales and profit that the fact has more or less than staging, per order month and cause.

    A line is dropped for want of a customer, a product or a date, whichever is found first. It counts
    twice where its location is recorded both without a postal code and with an empty one.
    Only those locations' lines are joined, and they are summed before.
    """
    days = star.dim_date.agg(F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")).first()
    known = lambda c: F.coalesce(F.col(c).between(F.lit(days["first"]), F.lit(days["last"])), F.lit(False))
    lacks = F.lit(False)
    for c in LOCATION:
        lacks = lacks | F.col(c).isNull()
    cause = F.when(lacks, "customer").when(F.col("product_id").isNull(), "product").when(~(known("order_date") & known("ship_date")), "date")
    lines = star.staging.withColumn("order_month", F.trunc("order_date", "month")).withColumn("cause", cause)
    sums = [F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sales", "profit")]]

    dropped = lines.where("cause IS NOT NULL").groupBy("order_month", "cause").agg(*sums).withColumn("sign", F.lit(-1))
    no_code = F.coalesce("postal_code", F.lit("")) == ""
    doubled = materialize(star.dim_customer.where(no_code).groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("rows")).where("rows = 2"), "doubled-locations")
    twice = lines.where(F.col("cause").isNull() & no_code).groupBy("order_month", *LOCATION).agg(*sums).join(doubled, LOCATION, "left_semi")
    twice = twice.select("order_month", F.lit("counted twice").alias("cause"), "n", "sales", "profit", F.lit(1).alias("sign"))
    return dropped.unionByName(twice).groupBy("order_month", "cause").agg(
        F.sum("n").alias("staging_lines"), F.sum(F.col("n") * F.col("sign")).alias("line_difference"),
        *[F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).cast("decimal(22,2)").alias(f"{c}_difference") for c in ("sales", "profit")],
    )


def monthly_sales_restatements(order_lines: DataFrame) -> DataFrame:
    """What was known of each order month at the end of every month in which lines of it arrived.

    A line counts from its first delivery on. The running totals are over months, not lines.
    """
    lines = order_lines.where("order_date IS NOT NULL").groupBy(*STAGING_COLUMNS).agg(F.min("ingested_at").alias("arrived"))
    months = lines.groupBy(F.trunc("order_date", "month").alias("order_month"), F.trunc(utc_date(F.col("arrived")), "month").alias("arrival_month"))
    new = months.agg(F.count(F.lit(1)).alias("new_lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = lambda c, over: F.sum(c).over(over).cast("decimal(22,2)")
    known = new.select(
        "order_month", "arrival_month", "new_lines", F.sum("new_lines").over(so_far).alias("known_lines"),
        amount("sales", so_far).alias("known_sales"), amount("profit", so_far).alias("known_profit"), amount("sales", month).alias("final_sales"),
    )
    return known.withColumn("known_sales_share", truncated_ratio("known_sales", "final_sales")).drop("final_sales")
