"""A star schema that each delivery of order lines updates.

The stored tables are a table set, so a delivery changes all of them or none, and one
that is repeated, after a failure or by the sender, finds its lines already there.

* ``lines`` has every distinct line once, sorted by order month: a delivery is compared with the months it brings.
* ``customers`` and ``products`` get a row when an id or location is new, with the next free key, and when a
  delivery brings a greater name or label. A reader takes the greatest of each, so keys never change.
* ``fact_sales`` gets the new lines, those in ``waiting`` whose days the calendar has come to cover, and
  older lines whose location has got a second customer row (recorded once without a postal code and once with an empty one).
* ``marks`` has one row: the calendar's ends and the last key of each kind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitlens.operators.keys import dense_key
from profitlens.operators.workspace import materialize
from profitlens.plans.star import dim_date, keyed_lines, largest_labels
from profitlens.schema import CUSTOMER_LOCATION, DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS, STAGING_COLUMNS
from profitlens.sources import table_sets

#: Deliveries after which a table's parts are stored together.
MERGE_EVERY = 50
PLACE = ["country", "city", "state", "region"]
PRODUCT_LABELS, CUSTOMER_LABELS = ["category", "sub_category", "product_name"], ["customer_name", "segment"]
MERGED_FACT = (
    "order_id string, row_id int, order_date_key int, ship_date_key int, customer_id string, product_id string, ship_mode string, "
    "sales decimal(12,2), quantity int, discount decimal(6,3), profit decimal(12,2), profit_missing_flag int, "
    "margin_pct decimal(12,6), extreme_loss_flag int"
)
MARKS = "first_day date, last_ship_date date, customer_key bigint, product_key bigint, sales_key bigint"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _identified(delivery: DataFrame) -> DataFrame:
    """Distinct lines with a digest of all their columns; null differs from every text."""
    content = F.to_json(F.struct(*STAGING_COLUMNS), {"ignoreNullFields": "false"})
    month = F.coalesce(F.year("order_date") * 100 + F.month("order_date"), F.lit(0))
    return delivery.select(*STAGING_COLUMNS).distinct().select("*", F.unhex(F.sha2(content, 256)).alias("line_id"), month.alias("order_month"))


def _current(rows: DataFrame, key: str, ids: list[str], labels: list[str]) -> DataFrame:
    """One row for each key with the greatest of each label stored for it."""
    return largest_labels(rows, [key, *ids], labels)


def _covered(first_day, last_ship_date) -> Column:
    """Whether the calendar between these days has both days of a line; false without a calendar."""
    if first_day is None or last_ship_date is None:
        return F.lit(False)
    last = max(first_day, last_ship_date)
    return F.coalesce(F.col("order_date").between(first_day, last) & F.col("ship_date").between(first_day, last), F.lit(False))


class _Dimension:
    """The rows that a delivery adds to a dimension, and the dimension afterwards."""

    def __init__(self, draft: table_sets.Draft, name: str, key: str, ids: list[str], labels: list[str], lines: DataFrame, last_key: int) -> None:
        brought = largest_labels(lines, ids, labels)
        if name in draft.versions:
            known = _current(draft.read(name), key, ids, labels).select(key, *[F.col(c).alias(f"known_{c}") for c in [*ids, *labels]])
            same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in ids))
            joined = materialize(brought.join(known, same, "left"), f"brought-{name}")
            greater = [F.coalesce(F.col(c) > F.col(f"known_{c}"), F.col(c).isNotNull() & F.col(f"known_{c}").isNull()) for c in labels]
            changed = joined.where(F.col(key).isNotNull() & reduce(Column.__or__, greater)).select(key, *ids, *labels)
            brought = joined.where(F.col(key).isNull()).select(*ids, *labels)
        numbered, count = dense_key(brought, ids, key, f"new-{name}")
        self.new = numbered.withColumn(key, F.col(key) + last_key)
        self.last_key = last_key + count
        rows = self.new.unionByName(changed) if name in draft.versions else self.new
        self.rows = materialize(_current(draft.append(name, rows), key, ids, labels), name)


def merge_delivery(spark: SparkSession, root: str, delivery: DataFrame, threshold=None) -> table_sets.TableSet | None:
    """Fold a delivery into the star schema at ``root``, which the first one creates; None while nothing was ever delivered.

    Lines equal in all staging columns are one line, whichever deliveries bring them. A delivery without a new line changes nothing.
    """
    draft = table_sets.Draft(spark, root)
    lines = materialize(_identified(delivery), "delivered-lines")
    stored = "lines" in draft.versions
    if stored:
        months = [r[0] for r in lines.select("order_month").distinct().collect()]  # as many as the calendar has
        known = draft.read("lines").where(F.col("order_month").isin(months)).select("line_id")
        lines = materialize(lines.join(known, "line_id", "left_anti"), "new-lines")
    if lines.isEmpty():
        return table_sets.current(spark, root)
    marks = draft.read("marks").first() if stored else spark.createDataFrame([(None, None, 0, 0, 0)], MARKS).first()

    earlier_lines = draft.read("lines") if stored else None
    customers = _Dimension(draft, "customers", "customer_key", CUSTOMER_LOCATION, CUSTOMER_LABELS, lines, marks.customer_key)
    products = _Dimension(draft, "products", "product_key", ["product_id"], PRODUCT_LABELS, lines, marks.product_key)
    ends = lines.agg(F.min("order_date"), F.max("ship_date")).first()
    first_day = min(filter(None, (marks.first_day, ends[0])), default=None)
    last_ship_date = max(filter(None, (marks.last_ship_date, ends[1])), default=None)

    candidates = lines.select(*STAGING_COLUMNS)
    if stored:
        candidates = candidates.unionByName(draft.read("waiting"))
    covered = _covered(first_day, last_ship_date)
    placed = reduce(Column.__and__, (F.col(c).isNotNull() for c in ["customer_id", *PLACE, "product_id", "order_date", "ship_date"]))
    waiting = candidates.where(placed & ~covered)
    last_sales_key = marks.sales_key
    if first_day and last_ship_date:
        spine = spark.createDataFrame([(first_day, max(first_day, last_ship_date))], "lo date, hi date")
        calendar = draft.replace("dim_date", dim_date(spine.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))))
        found = [keyed_lines(candidates.where(covered), customers.rows, products.rows, calendar, threshold)]
        if stored:
            # Locations that now have a row without a postal code and one with an empty one.
            second = customers.new.where(F.coalesce("postal_code", F.lit("")) == "")
            entered = earlier_lines.where((F.coalesce("postal_code", F.lit("")) == "") & _covered(marks.first_day, marks.last_ship_date))
            again = entered.join(second.select("customer_id", *PLACE), ["customer_id", *PLACE], "left_semi").select(*STAGING_COLUMNS)
            found.append(keyed_lines(again, second.select(*DIM_CUSTOMER_COLUMNS), products.rows, calendar, threshold))
        facts = []
        for rows in found:
            facts.append(rows.select(*FACT_COLUMNS).withColumn("sales_key", F.col("sales_key") + last_sales_key))
            last_sales_key += rows.count()
        draft.append("fact_sales", reduce(DataFrame.unionByName, facts))

    draft.append("lines", _by_month(lines))
    draft.replace("waiting", waiting)
    draft.replace("marks", spark.createDataFrame([(first_day, last_ship_date, customers.last_key, products.last_key, last_sales_key)], MARKS))
    return _merged(spark, draft.publish())


def _by_month(lines: DataFrame) -> DataFrame:
    return lines.repartitionByRange("order_month", "line_id").sortWithinPartitions("order_month", "line_id")


def _merged(spark: SparkSession, tables: table_sets.TableSet) -> table_sets.TableSet:
    """The same tables, with the parts of those that have too many stored together."""
    scattered = [name for name, versions in tables.versions.items() if len(versions) > MERGE_EVERY]
    if not scattered:
        return tables
    draft = table_sets.Draft(spark, tables.root)
    for name in scattered:
        rows = tables.read(spark, name)
        draft.replace(name, _by_month(rows) if name == "lines" else rows)
    return draft.publish()


def start_merging(deliveries: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Merge all deliveries of a stream that have arrived; a later start goes on behind the last one merged."""
    merge = lambda batch, _: merge_delivery(batch.sparkSession, root, batch)
    return deliveries.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_dimension(spark: SparkSession, tables: table_sets.TableSet, name: str) -> DataFrame:
    """The merged ``customers`` or ``products``, with the columns of ``dim_customer`` or ``dim_product``."""
    if name == "customers":
        return _current(tables.read(spark, name), "customer_key", CUSTOMER_LOCATION, CUSTOMER_LABELS).select(*DIM_CUSTOMER_COLUMNS)
    return _current(tables.read(spark, name), "product_key", ["product_id"], PRODUCT_LABELS).select(*DIM_PRODUCT_COLUMNS)


def read_merged_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact with customer and product ids in place of keys."""
    tables = table_sets.current(spark, root)
    if tables is None or "fact_sales" not in tables.versions:
        return spark.createDataFrame([], MERGED_FACT)
    # A key has the same id in all its rows.
    customers = tables.read(spark, "customers").groupBy("customer_key", "customer_id").count().drop("count")
    products = tables.read(spark, "products").groupBy("product_key", "product_id").count().drop("count")
    return tables.read(spark, "fact_sales").join(customers, "customer_key").join(products, "product_key").select(*_names(MERGED_FACT))
