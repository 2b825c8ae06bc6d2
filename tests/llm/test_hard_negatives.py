"""The search for hard negatives against a comparison of all rows, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string, `block` int"


def _expected(rows, anchors, positives=5, negatives=5, percent=80):
    good = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    unique = list({(i, label, tuple(v)): [math.floor(256 * float(np.float32(x))) for x in v] for i, label, v, *_ in good}.items())
    out = []
    for (a, label, _), v in unique:
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for (i, other, _), w in unique if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score][:negatives]
            out += [(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)]
    return sorted(out)


def _found(spark, rows, anchors, **options):
    df = spark.createDataFrame([(*r[:3], "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hn.hard_negatives(df, anchors, **options).collect()))


def _clustered(n, size=6, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    return [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=size) / 8).round(2).tolist()) for i in range(n)]


@pytest.mark.parametrize("block_rows, run, group", [(1024, 32, 4096), (8, 4, 5)])
def test_results_are_those_of_comparing_all_rows(spark, monkeypatch, block_rows, run, group):
    monkeypatch.setattr(hn, "RUN", run)
    monkeypatch.setattr(hn, "GROUP", group)
    rows = _clustered(300)
    rows += [(i, i % 3, rows[0][2]) for i in range(300, 330)]  # ties
    rows += rows[:40]
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [math.nan] * 6), (404, 1, [math.inf] * 6), (None, 1, rows[0][2]), (410, 1, []), (420, 2, [1.0])]
    found = _found(spark, rows, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert found == _expected(rows, lambda i: i % 10 == 0) and len(found) > 300


def test_few_rows_and_none(spark):
    assert _found(spark, [], F.lit(True)) == []
    rows = [(1, 0, [0.5, 0.5]), (2, 0, [0.5, 0.25]), (3, 1, [0.5, 0.2]), (4, None, None)]
    assert _found(spark, rows, F.lit(True)) == _expected(rows, lambda i: True) != []
    assert _found(spark, rows, F.lit(None).cast("boolean")) == []


def test_zone_maps_spare_blocks_out_of_reach(spark, monkeypatch):
    monkeypatch.setattr(hn, "GROUP", 1)
    read = []
    keep = hn.materialize
    monkeypatch.setattr(hn, "materialize", lambda df, label: read.append((label, out := keep(df, label))) or out)
    rows = _clustered(640)
    assert _found(spark, rows, F.col("vec_id") < 8, block_rows=16) == _expected(rows, lambda i: i < 8)
    blocks = next(df.count() for label, df in read if label == "vector-blocks")
    chosen = [df.count() for label, df in read if label == "chosen-blocks"]
    assert all(0 < n < 8 * blocks * 0.6 for n in chosen)


def test_places_on_the_curve_are_next_to_one_another():
    side = 2**hn.BITS
    cells = np.array([(a, b) for a in range(side) for b in range(side)])
    path = cells[sorted(range(len(cells)), key=hn.hilbert_places(cells).__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
