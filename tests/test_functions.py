"""Column expressions against exact Python arithmetic and day-by-day counting."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profitlens.functions import (
    count_ratio,
    discount_band,
    line_margin,
    truncated_ratio,
    week_of_year,
)

money = st.decimals(min_value=Decimal("-9999999999.99"), max_value=Decimal("9999999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


def _exact(num: Decimal, den: Decimal, places: int, rounding) -> Decimal | None:
    if den == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return (num / den).quantize(Decimal(1).scaleb(-places), rounding=rounding)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=200, max_size=200))
def test_ratios_are_exact(spark, pairs):
    pairs += [(Decimal("0.01"), Decimal("20000.00")), (Decimal("-0.01"), Decimal("20000.00")),
              (Decimal("0.03"), Decimal("-20000.00")), (Decimal("9999999999.99"), Decimal("0.01")),
              (Decimal("9999.99"), Decimal("0.01")), (Decimal("-999999.99"), Decimal("1.00")),
              (Decimal("9999999999.99"), Decimal("9999999999.98")), (Decimal("1.00"), Decimal("8.00")),(Decimal("-2.00"), Decimal("3.00")), (Decimal("2.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00")),
              (Decimal("-0.01"), Decimal("0.03")), (Decimal("0.05"), Decimal("1000000.00")), (None, Decimal("1.00"))]
    df = spark.createDataFrame(pairs, "n decimal(22,2), d decimal(22,2)")
    rows = df.select(
        "n", "d", truncated_ratio("n", "d").alias("t"),
        line_margin(F.col("n").cast("decimal(12,2)"), F.col("d").cast("decimal(12,2)")).alias("m"),
    ).collect()
    for r in rows:
        if r.n is None:
            assert r.t is None and r.m is None
            continue
        assert r.t == _exact(r.n, r.d, 6, ROUND_DOWN)
        m = _exact(r.n, r.d, 6, ROUND_HALF_UP)
        assert r.m == (m if m is not None and abs(m) < 1_000_000 else None)


def test_count_ratio_keeps_fifteen_places(spark):
    df = spark.createDataFrame([(431, 14743), (2, 3), (0, 0), (5, 5)], "a bigint, b bigint")
    got = [r[0] for r in df.select(count_ratio("a", "b", 15, 23)).collect()]
    assert got[0] == _exact(Decimal(431), Decimal(14743), 15, ROUND_DOWN)
    assert got[1] == Decimal("0.666666666666666")
    assert got[2] is None and got[3] == Decimal("1")


def test_week_numbers_match_counting(spark):
    start, end = dt.date(1990, 1, 1), dt.date(2031, 1, 1)
    days = spark.range((end - start).days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in days.select("d", week_of_year(F.col("d")).alias("w")).collect()}
    week, current = 0, None
    for i in range((end - start).days):
        d = start + dt.timedelta(days=i)
        if d.timetuple().tm_yday == 1:
            week, current = 1, d.year
        elif d.isoweekday() == 7:
            week += 1
        assert got[d] == week, d
    assert max(got.values()) == 54


def test_discount_bands_include_upper_bounds(spark):
    values = [None, "-0.050", "0", "0.000", "0.001", "0.100", "0.101", "0.200", "0.201", "0.400", "0.401", "0.800"]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "discount decimal(6,3)")
    got = [r[0] for r in df.select(discount_band("discount")).collect()]
    assert got == ["40%+", "0–10%", "No Discount", "No Discount", "0–10%", "0–10%", "10–20%", "10–20%",
                   "20–40%", "20–40%", "40%+", "40%+"]


def test_release_deletes_only_folders_it_made(spark, tmp_path):
    import os

    from profitlens.operators.workspace import new_work_dir, release_work_dirs

    keep = tmp_path / "keep"
    keep.mkdir()
    folder = new_work_dir(spark, "release-check")
    spark.range(10).write.parquet(folder)
    assert os.path.isdir(folder)
    assert release_work_dirs(spark, [folder, str(keep)]) == 1
    assert not os.path.exists(folder) and keep.exists()
