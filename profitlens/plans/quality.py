"""Data-quality checks on the staging table and the star built from it.

Counts are computed by Spark aggregates; each check returns a small
DataFrame that can be shown, stored or asserted on. The anti-joins against
the dimensions shuffle on the id only, and the uniqueness checks group by the
checked column with map-side partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.joins import as_lookup
from profitlens.operators.workspace import materialize
from profitlens.plans import reports
from profitlens.plans.reports import count_when
from profitlens.plans.star import Star
from profitlens.schema import CONSTRAINT_RULES, STAGING_COLUMNS


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def staging_preview(stg: DataFrame, n: int = 10) -> DataFrame:
    """The first n staging rows by order date, order id and row id, then the other columns."""
    order = ["order_date", "order_id", "row_id"] + [c for c in STAGING_COLUMNS if c not in ("order_date", "order_id", "row_id")]
    return stg.select(*STAGING_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def distinct_customers(stg: DataFrame) -> DataFrame:
    """Number of distinct non-NULL customer ids in staging."""
    return stg.agg(F.count_distinct("customer_id").alias("distinct_customer_ids_in_staging"))


def fact_reconciliation(star: Star) -> DataFrame:
    """Staging and fact row counts side by side; they differ when lookups drop or double lines."""
    staging_rows = star.staging.agg(F.count(F.lit(1)).alias("staging_rows"))
    fact_rows = star.fact_sales.agg(F.count(F.lit(1)).alias("fact_rows"))
    return _side_by_side(staging_rows, fact_rows)


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two one-row aggregates into one row without a join."""
    lcols, rcols = left.columns, right.columns
    tagged_l = left.select(*lcols, *[F.lit(None).cast("long").alias(c) for c in rcols])
    tagged_r = right.select(*[F.lit(None).cast("long").alias(c) for c in lcols], *rcols)
    both = tagged_l.unionByName(tagged_r)
    return both.agg(*[F.max(c).alias(c) for c in lcols + rcols])


def _lines_without(stg: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Number of ``lines`` whose id isn't in ``ids``; lines are counted per id first, so a frequent id is one row.

    The join is an outer one because Spark would move an anti join before the count.
    """
    counted = stg.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    missing = counted.join(ids.withColumn("known", F.lit(True)), name, "left").where("known IS NULL")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"))


def missing_customer_keys(stg: DataFrame, customers: DataFrame) -> DataFrame:
    """Staging rows whose customer id finds no customer row; a NULL id counts as missing."""
    ids = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return _lines_without(stg, ids, "customer_id").select(F.col("lines").alias("missing_customer_keys"))


def missing_product_keys(stg: DataFrame, products: DataFrame) -> DataFrame:
    """Staging rows whose product id finds no product row; a NULL id counts as missing."""
    ids = products.select("product_id").filter(F.col("product_id").isNotNull())
    return _lines_without(stg, ids, "product_id").select(F.col("lines").alias("missing_product_keys"))


def profit_null_rows(fact: DataFrame) -> DataFrame:
    """Fact lines without a profit value."""
    return fact.agg(count_when(F.col("profit").isNull()).alias("profit_null_rows"))


def sales_sanity(fact: DataFrame) -> DataFrame:
    """NULL and negative sales counts, and the sales range."""
    return fact.agg(
        count_when(F.col("sales").isNull()).alias("sales_null_rows"),
        count_when(F.col("sales") < 0).alias("sales_negative_rows"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
    )


def extreme_loss_flag_count(fact: DataFrame) -> DataFrame:
    """Fact lines flagged as extreme losses; 0 when none."""
    return fact.agg(count_when(F.col("extreme_loss_flag") == 1).alias("extreme_loss_rows"))


def constraint_violations(tables: dict[str, DataFrame], rules=CONSTRAINT_RULES) -> DataFrame:
    """Violations of the declared constraints, one row per (table, rule, column).

    ``not_null`` counts NULL rows, ``unique`` counts rows whose non-NULL value
    occurs more than once, ``max_length`` counts values longer than the limit
    in characters. NOT NULL and length rules of one table share one scan; each
    uniqueness rule is a grouped count of its column.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[str, str, int | None]]] = {}
    for table, rule, column, limit in rules:
        by_table.setdefault(table, []).append((rule, column, limit))
    for table, table_rules in by_table.items():
        df = tables[table]
        scan_rules = [(r, c, n) for r, c, n in table_rules if r in ("not_null", "max_length")]
        if scan_rules:
            counts = []
            for rule, column, limit in scan_rules:
                cond = F.col(column).isNull() if rule == "not_null" else F.char_length(F.col(column)) > F.lit(limit)
                counts.append(count_when(cond).alias(f"{rule}:{column}"))
            agg = df.agg(*counts)
            stacked = agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(rule).alias("rule"),
                                F.lit(column).alias("column_name"),
                                F.col(f"`{rule}:{column}`").alias("violations"),
                            )
                            for rule, column, _ in scan_rules
                        ]
                    )
                ).alias("v")
            )
            parts.append(stacked.select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "v.violations"))
        for rule, column, _ in table_rules:
            if rule != "unique":
                continue
            dup = (
                df.filter(F.col(column).isNotNull())
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
            )
            parts.append(
                dup.select(
                    F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                    F.lit(column).alias("column_name"), "violations",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def view_smoke(view: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first n rows of a view in ascending order of its key columns."""
    return view.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


# Reporting views a smoke test can name, with their key columns.
SMOKE_VIEWS = {
    "sales_summary_monthly": (reports.sales_summary_monthly, ["year", "month"]),
    "regional_sales_monthly": (reports.regional_sales_monthly, ["year", "month", "region"]),
    "product_performance": (reports.product_performance, ["product_id"]),
}


def view_smoke_of(star: Star, view: str = "sales_summary_monthly", n: int = 5) -> DataFrame:
    """The first n rows of a named reporting view in key order."""
    build, keys = SMOKE_VIEWS[view]
    return view_smoke(build(star), keys, n)


def multi_location_customers(customers: DataFrame) -> DataFrame:
    """Customer ids with two or more dimension rows, and their distinct cities and postal codes."""
    return (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("location_count"),
            F.count_distinct("city").alias("city_count"),
            F.count_distinct("postal_code").alias("postal_code_count"),
        )
        .filter(F.col("location_count") >= 2)
    )


def product_name_conflicts(stg: DataFrame) -> DataFrame:
    """Product ids delivered with two or more names, with the name the dimension keeps."""
    per_product = (
        stg.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "product_name")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("product_id")
        .agg(
            F.count("product_name").alias("name_count"),
            F.sum("lines").alias("line_count"),
            F.max("product_name").alias("kept_name"),
        )
    )
    return per_product.filter(F.col("name_count") >= 2)


def repeated_staging_lines(stg: DataFrame) -> DataFrame:
    """Groups of staging rows equal in all 21 columns with two or more members.

    Most lines come once. They are told by a hash that no other line has, so only the rest are grouped by all columns.
    """
    line_hash = F.xxhash64(*STAGING_COLUMNS)
    several = stg.groupBy(line_hash.alias("line_hash")).count().where("count > 1").select("line_hash")
    several = as_lookup(materialize(several, "repeated-hashes"))
    return (
        stg.withColumn("line_hash", line_hash)
        .join(several, "line_hash", "left_semi")
        .groupBy(*STAGING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def postal_code_quality(stg: DataFrame) -> DataFrame:
    """Per state: lines, and NULL, empty and malformed postal codes (not five ASCII digits)."""
    code = F.col("postal_code")
    return stg.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"),
        count_when(code.isNull()).alias("null_postal"),
        count_when(code == "").alias("empty_postal"),
        count_when(code.isNotNull() & (code != "") & ~code.rlike("^[0-9]{5}$")).alias("malformed_postal"),
    )


def utc_date(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_arrivals(order_lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Arrival delay per UTC arrival month: arrivals, lines later than ``late_days``, longest delay.

    A line's reference day is the later of its order and ship dates; the delay
    is the number of days from it to the UTC date of arrival.
    """
    reference = F.greatest(F.col("order_date"), F.col("ship_date"))
    arrival_day = utc_date(F.col("ingested_at"))
    delay = F.datediff(arrival_day, reference)
    return (
        order_lines.select(
            F.year(arrival_day).alias("year"), F.month(arrival_day).alias("month"), delay.alias("_delay")
        )
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            count_when(F.col("_delay") > late_days).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )
