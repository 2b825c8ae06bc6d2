"""Texts that travel as one come back unchanged, and the fact's sort moves no more than it needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from profitlens import jobs
from profitlens.operators.keys import dense_key
from profitlens.operators.packing import packed, unpacked
from profitlens.plans import star

# Made up for the test: texts with the marks that packing itself uses.
ODD = ["", None, "\x01", "\x02", "\x01n", "\x01e", "\x01b\x02", "a\x02\x01", " é ", "n"]


def test_packed_texts_come_back_unchanged(spark):
    rows = [(i, a, b, 1.5) for i, (a, b) in enumerate((a, b) for a in ODD for b in ODD)]
    df = spark.createDataFrame(rows, "id int, a string, b string, c double")
    moved = packed(df, keep=["id"])
    assert len(moved.columns) == 3
    assert sorted(map(tuple, unpacked(moved, df.columns).collect())) == rows
    keyed, n = dense_key(df, ["id"], "key")
    assert n == len(rows)
    assert sorted(map(tuple, keyed.collect())) == [(i + 1, *row) for i, row in enumerate(rows)]


def test_sort_of_the_fact_moves_few_columns(spark, small_dir, monkeypatch):
    built = jobs.star_for(spark, small_dir)
    moved = []

    def sorted_columns(df, keys, name, label):
        moved.extend(packed(df, keep=keys).columns)
        return df.withColumn(name, F.lit(1)), 0

    monkeypatch.setattr(star, "dense_key", sorted_columns)
    star.keyed_lines(built.staging, built.dim_customer, built.dim_product, built.dim_date)
    assert len(moved) == len(star.FACT_KEY_ORDER) + 3


def test_packed_texts_are_packed_again_as_they_are(spark):
    rows = [(i, a, b, a, b) for i, (a, b) in enumerate((a, b) for a in ODD for b in ODD)]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, d string")
    twice = packed(packed(df, keep=["id", "c", "d"], name="first"), keep=["id"])
    assert len(twice.columns) == 2
    assert sorted(map(tuple, unpacked(twice, df.columns).collect())) == rows


def test_texts_of_dimensions_are_not_packed_for_each_line(spark, small_dir, monkeypatch):
    built = jobs.star_for(spark, small_dir)
    plans = []
    monkeypatch.setattr(star, "dense_key", lambda df, keys, name, label: (plans.append(df) or df.withColumn(name, F.lit(1)), 0))
    star.keyed_lines(built.staging, built.dim_customer, built.dim_product, built.dim_date)
    joined = packed(plans[0], keep=star.FACT_KEY_ORDER)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    lines_only = [line for line in joined if "Project" in line and "sales" in line]
    assert lines_only and not any("replace(" in line for line in lines_only)
