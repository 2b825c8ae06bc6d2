"""Star-schema builders: customer, product and calendar dimensions around a sales fact.

The staging table holds one row per order line with business identifiers.
The builders group it into dimensions with dense surrogate keys, generate a
calendar covering every order and ship day, and swap the fact's business keys
for surrogate keys through equi-joins. Lines whose lookups fail are dropped,
as a warehouse load with inner joins would drop them; the quality checks
report the difference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.calendar import date_key, day_of_week, month_name, week_of_year
from profitlens.functions.ratios import line_margin, loss_threshold
from profitlens.operators.joins import as_lookup
from profitlens.operators.keys import dense_key
from profitlens.operators.packing import packed, unpacked
from profitlens.operators.workspace import materialize
from profitlens.schema import (
    CUSTOMER_LOCATION,
    DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    FACT_COLUMNS,
    FACT_KEY_ORDER,
    STAGING_COLUMNS,
)


def staging(order_lines: DataFrame) -> DataFrame:
    """The 21 typed staging columns of an order-line feed, repeats kept."""
    return order_lines.select(*STAGING_COLUMNS)


def largest_labels(stg: DataFrame, keys: list[str], labels: list[str]) -> DataFrame:
    """The largest value of each label per key.

    Spark sorts the input of an aggregate of text, so lines are first reduced to
    distinct combinations. Their count stays in use, or the optimizer would merge
    both steps into one again.
    """
    combinations = stg.groupBy(*keys, *labels).agg(F.count(F.lit(1)).alias("lines"))
    largest = combinations.groupBy(*keys).agg(*[F.max(c).alias(c) for c in labels], F.sum("lines").alias("lines"))
    return largest.where("lines > 0").drop("lines")


def dim_customer(stg: DataFrame) -> DataFrame:
    """One row per customer id and delivery location, keyed 1..n in location order.

    The grain is the location, not the customer: a customer ordering from
    several addresses gets several rows. Name and segment are each the largest
    non-NULL value of the group, independently of each other. Strings compare
    exactly, and NULL groups with NULL.
    """
    grouped = largest_labels(stg, CUSTOMER_LOCATION, ["customer_name", "segment"])
    keyed, _ = dense_key(grouped, CUSTOMER_LOCATION, "customer_key", "dim_customer")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def dim_product(stg: DataFrame) -> DataFrame:
    """One row per product id, keyed 1..n in id order; labels are per-column maxima."""
    grouped = largest_labels(stg, ["product_id"], ["category", "sub_category", "product_name"])
    keyed, _ = dense_key(grouped, ["product_id"], "product_key", "dim_product")
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def date_spine(stg: DataFrame) -> DataFrame:
    """Every day from the first order date through the last ship date.

    Fails when either bound is missing (no rows, or all NULL). When the last
    ship date precedes the first order date, the spine is the single first day.
    The spine grows with the date span, not with the number of lines.
    """
    bounds = stg.agg(F.min("order_date").alias("lo"), F.max("ship_date").alias("hi"))
    missing = F.col("lo").isNull() | F.col("hi").isNull()
    checked = bounds.select(
        F.when(missing, F.raise_error(F.lit("date spine: staging has no order date or no ship date")))
        .otherwise(F.col("lo"))
        .cast("date")
        .alias("lo"),
        F.col("hi"),
    )
    return checked.select(
        F.explode(F.sequence(F.col("lo"), F.greatest(F.col("lo"), F.col("hi")))).alias("calendar_date")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes of every spine day, keyed by the integer yyyyMMdd."""
    d = F.col("calendar_date")
    return spine.select(date_key(d).alias("date_key"), d.alias("calendar_date"), *calendar_attributes(d))


def calendar_attributes(d: Column) -> list[Column]:
    """What the calendar says of a day, besides its key."""
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        day_of_week(d).alias("day_of_week"),
        week_of_year(d).alias("week_of_year"),
    ]


def line_metrics(df: DataFrame, threshold=None) -> DataFrame:
    """Add profit_missing_flag, margin_pct and extreme_loss_flag to each line.

    margin_pct is profit / sales rounded half away from zero to 6 decimals,
    NULL without profit or sales or with zero sales. A line is an extreme loss
    when its profit is at or below the threshold (default -1000.00); a line
    without profit is not.
    """
    profit = F.col("profit")
    return df.select(
        "*",
        F.when(profit.isNull(), 1).otherwise(0).cast("int").alias("profit_missing_flag"),
        line_margin("profit", "sales").alias("margin_pct"),
        F.when(profit.isNotNull() & (profit <= loss_threshold(threshold)), 1)
        .otherwise(0)
        .cast("int")
        .alias("extreme_loss_flag"),
    )


def fact_sales(
    stg: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    threshold=None,
) -> DataFrame:
    """The sales fact (see ``keyed_lines``): its 15 columns."""
    lines = keyed_lines(stg, customers, products, calendar, threshold)
    return lines.select(*FACT_COLUMNS)


def keyed_lines(
    stg: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    threshold=None,
) -> DataFrame:
    """Fact lines with surrogate keys, line metrics, a dense line key and all dimension attributes.

    A line matches the customer rows equal in id, country, city, state and
    region (NULL never matches) whose postal code equals the line's once NULL
    is read as the empty string, so a location recorded both without a code
    and with an empty one matches twice. Product id and both dates must match
    too; unmatched lines are dropped and repeated lines stay repeated.
    sales_key numbers the lines in the order of ``FACT_KEY_ORDER``.

    The attributes of the matched customer and product rows are carried along,
    so the one join pass and the one sort that build the fact also build the
    denormalised detail table (``DETAIL_COLUMNS``); the fact is its projection.
    Attributes of the order day and the line metrics follow from a line's own
    columns, so they are neither moved nor stored. The dimensions are stored tables, so Spark knows their size
    in bytes and broadcasts the small ones; lines aren't sorted to look up large
    ones. Returns the stored lines.
    """
    location = ["customer_id", "country", "city", "state", "region"]
    postal = F.coalesce(F.col("postal_code"), F.lit(""))
    # Texts of a dimension are packed once for each of its rows, not for each line.
    on = [*[f"_c_{c}" for c in location], "_c_postal"]
    cust = as_lookup(customers).select(*[F.col(c).alias(f"_c_{c}") for c in location], postal.alias("_c_postal"), *DIM_CUSTOMER_COLUMNS)
    cust = packed(cust, keep=on, name="_customer")
    prod = as_lookup(products).select(F.col("product_id").alias("_p_product_id"), *DIM_PRODUCT_COLUMNS)
    prod = packed(prod, keep=["_p_product_id"], name="_product")

    measures = ["order_id", "row_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "discount", "profit"]
    lines = stg.select(*measures, *[F.col(c).alias(f"_{c}") for c in [*location, "product_id"]], postal.alias("_postal"))
    with_customer = lines.join(cust, [F.col(c.replace("_c_", "_")) == F.col(c) for c in on])
    with_customer = with_customer.drop(*on, *[f"_{c}" for c in location], "_postal")
    with_product = with_customer.join(prod, F.col("_product_id") == F.col("_p_product_id")).drop("_product_id", "_p_product_id")

    order_day = calendar.select(F.col("date_key").alias("order_date_key"), F.col("calendar_date").alias("_od"))
    ship_day = calendar.select(F.col("date_key").alias("ship_date_key"), F.col("calendar_date").alias("_sd"))
    dated = with_product.join(order_day, F.col("order_date") == F.col("_od"))
    dated = dated.join(ship_day, F.col("ship_date") == F.col("_sd"))

    keyed, _ = dense_key(dated.drop("_od", "_sd"), FACT_KEY_ORDER, "sales_key", "sales_detail")
    keyed = unpacked(keyed)
    return line_metrics(keyed.select("*", *calendar_attributes(F.col("order_date"))), threshold).select(*DETAIL_COLUMNS)


# Columns of the denormalised line table the reports read.
DETAIL_COLUMNS = [
    "sales_key", "order_id", "row_id", "order_date_key", "ship_date_key", "customer_key",
    "product_key", "ship_mode", "sales", "quantity", "discount", "profit",
    "profit_missing_flag", "margin_pct", "extreme_loss_flag",
    "order_date", "year", "quarter", "month", "month_name", "day_of_month", "day_of_week",
    "week_of_year", "ship_date",
    "customer_id", "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name",
]


def denormalize(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Every fact line with its customer, product and both calendar rows' attributes."""
    cal = calendar.select(
        F.col("date_key").alias("order_date_key"),
        F.col("calendar_date").alias("order_date"),
        "year", "quarter", "month", "month_name", "day_of_month", "day_of_week", "week_of_year",
    )
    ship = calendar.select(F.col("date_key").alias("ship_date_key"), F.col("calendar_date").alias("ship_date"))
    out = fact.join(customers, "customer_key")
    out = out.join(products, "product_key")
    out = out.join(cal, "order_date_key")
    out = out.join(ship, "ship_date_key")
    return out.select(*DETAIL_COLUMNS)


@dataclass
class Star:
    """The staging table and the four star tables built from it.

    ``detail`` is the fact with all its dimension attributes, stored once;
    reports group it instead of repeating the same joins for every question.
    When the star is built by ``build_star`` the fact is a projection of it.
    """

    staging: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame
    threshold: object = None
    _detail: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def from_lines(cls, stg, customers, products, calendar, lines: DataFrame, threshold=None) -> "Star":
        """A star whose fact and detail are projections of stored keyed lines."""
        star = cls(stg, customers, products, calendar, lines.select(*FACT_COLUMNS), threshold)
        star._detail = lines.select(*DETAIL_COLUMNS)
        return star

    @property
    def detail(self) -> DataFrame:
        if self._detail is None:
            self._detail = materialize(
                denormalize(self.fact_sales, self.dim_customer, self.dim_product, self.dim_date),
                "sales_detail",
            )
        return self._detail

    def tables(self) -> dict[str, DataFrame]:
        return {
            "staging_sales": self.staging,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }


def build_star(stg: DataFrame, threshold=None) -> Star:
    """Build and store the three dimensions and the fact (with its detail) from a staging table."""
    customers = dim_customer(stg)
    products = dim_product(stg)
    calendar = materialize(dim_date(date_spine(stg)), "dim_date")
    lines = keyed_lines(stg, customers, products, calendar, threshold)
    return Star.from_lines(stg, customers, products, calendar, lines, threshold)
