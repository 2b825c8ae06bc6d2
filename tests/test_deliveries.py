"""A star schema kept up to date delivery by delivery, against one built at once from the distinct lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from profitlens.plans.star import build_star
from profitlens.schema import STAGING_COLUMNS
from profitlens.sources import deliveries
from profitlens.sources.order_lines import read_order_lines
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _at_once(lines):
    """Fact rows of all distinct lines, with ids for keys."""
    star = build_star(lines.select(*STAGING_COLUMNS).distinct())
    return _rows(star.detail.select(*deliveries._names(deliveries.MERGED_FACT)))


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return read_order_lines(spark, small_dir).where("hash(order_id) % 4 = 0").select(*STAGING_COLUMNS).cache()


def test_lines_enter_once_the_calendar_or_a_second_location_lets_them(spark, feed, scratch_dir):
    """Made-up lines: one shipped after all others were ordered, and one place with and without an empty postal code."""
    line = feed.where(F.greatest(*[F.col(c).isNull() for c in STAGING_COLUMNS]) == F.lit(False)).limit(1)
    made = lambda order, ship, code, row: line.select(*[
        F.lit({"order_date": order, "ship_date": ship, "postal_code": code, "row_id": row}[c]).cast(line.schema[c].dataType).alias(c)
        if c in ("order_date", "ship_date", "postal_code", "row_id") else F.col(c) for c in STAGING_COLUMNS
    ])
    steps = [
        made("2016-01-05", "2016-01-02", None, 1), made("2016-01-04", "2016-01-06", None, 2),
        made("2016-01-01", "2016-01-03", "", 3), made("2016-02-01", None, "", 4), made("2016-01-02", "2016-02-02", "1", 5),
    ]
    seen = None
    counts = []
    for step in steps:
        deliveries.merge_delivery(spark, scratch_dir, step)
        seen = step if seen is None else seen.unionAll(step)
        found = _rows(deliveries.read_merged_fact(spark, scratch_dir))
        assert_same_rows(found, _at_once(seen))
        counts.append(len(found))
    assert counts == [0, 1, 6, 6, 7]
