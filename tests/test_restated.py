"""Repaired lines, differences of the fact, restated months and margin drivers; the order lines are made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.plans import restated
from profitlens.plans.star import build_star
from tests.test_decisions import _lines


def test_details_come_from_the_order_then_from_the_state(spark):
    lines = _lines(
        spark, dict(order_id="A", city=None, region=None, postal_code=""), dict(order_id="A", ship_mode=None, postal_code=None), dict(order_id="A", segment="Corporate"),
        dict(order_id="A", segment=None, postal_code=""), dict(order_id=None, city=None, state="TX", region=None), dict(order_id="B", state="TX", region="Central"),
        dict(order_id="C", state=None, region=None), dict(order_id="C", state="TX", region=None),
    ).withColumn("note", F.lit("kept"))
    found = {r.row_id: r for r in restated.repair_order_lines(lines).collect()}
    assert {i: r.filled_columns for i, r in found.items()} == {0: ["city", "region"], 1: ["ship_mode"], 2: [], 3: [], 4: ["region"], 5: [], 6: ["state", "region"], 7: ["region"]}
    assert (found[0].city, found[0].region, found[6].state, found[6].region, found[4].city, found[1].postal_code) == ("Reno", "West", "TX", "Central", None, None)
    assert {r.note for r in found.values()} == {"kept"}
    again = restated.repair_order_lines(lines.unionAll(lines)).distinct()
    assert sorted(again.collect(), key=lambda r: r.row_id) == [found[i] for i in range(8)]


def test_differences_have_the_first_cause_that_holds(spark):
    star = build_star(_lines(
        spark, dict(), dict(region=None, product_id=None), dict(product_id=None, ship_date=None), dict(ship_date=None, sales=None), dict(order_date=None),
        dict(city="Elko", postal_code=None, profit="-2.00"), dict(city="Elko", postal_code=""), dict(city="Ely", postal_code=""),
    ))
    month, ten, one = dt.date(2015, 1, 1), Decimal("10.00"), Decimal("1.00")
    found = {tuple(r) for r in restated.fact_difference_causes(star).collect()}
    assert found == {
        (month, "customer", 1, -1, -ten, -one), (month, "product", 1, -1, -ten, -one), (month, "date", 1, -1, Decimal(0), -one), (None, "date", 1, -1, -ten, -one),
        (month, "counted twice", 2, 2, 2 * ten, -one),
    }
    assert sum(r[3] for r in found) == star.fact_sales.count() - star.staging.count()


def test_a_month_grows_with_first_deliveries_only(spark):
    lines = _lines(spark, dict(), dict(sales="30.00", profit=None), dict(order_date=None))
    at = lambda i, day: lines.where(F.col("row_id") == i).withColumn("ingested_at", F.lit(day).cast("timestamp"))
    feed = at(0, "2015-01-31 23:59:59").unionAll(at(0, "2015-02-20")).unionAll(at(1, "2015-03-01")).unionAll(at(2, "2015-03-01"))
    found = [tuple(r) for r in restated.monthly_sales_restatements(feed).orderBy("arrival_month").collect()]
    month = dt.date(2015, 1, 1)
    assert found == [
        (month, month, 1, 1, Decimal("10.00"), Decimal("1.00"), Decimal("0.25")), (month, dt.date(2015, 3, 1), 1, 2, Decimal("40.00"), Decimal("1.00"), Decimal(1)),
    ]
