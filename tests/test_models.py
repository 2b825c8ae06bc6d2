"""Held-out quality and brute-force checks of the approximate summaries and models."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from profitlens import jobs
from profitlens.plans import approx


def _detail(spark, sf_dir) -> pd.DataFrame:
    return jobs.star_for(spark, sf_dir).detail.toPandas()


def _roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = scores[order]
    i = 0
    while i < len(scores):
        j = i
        while j + 1 < len(scores) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    star = jobs.star_for(spark, sf_dir)
    d = _detail(spark, sf_dir)
    est = approx.approx_customers_by_month(star).toPandas()
    exact = d.groupby(["year", "month"]).customer_id.nunique().rename("exact").reset_index()
    m = est.merge(exact, on=["year", "month"], how="outer")
    assert len(m) == len(exact) == len(est)
    assert ((m.approx_customers - m.exact).abs() <= 0.05 * m.exact).all()

    est = approx.approx_orders_by_region_month(star).toPandas()
    g = d.groupby(["year", "month", "region"], dropna=False)
    exact = g.order_id.nunique().rename("exact").reset_index()
    m = est.merge(exact, on=["year", "month", "region"], how="outer")
    assert len(m) == len(exact) == len(est)
    assert ((m.approx_orders - m.exact).abs() <= 0.05 * m.exact).all()


def _rank_ok(values: list, estimate, q: float) -> bool:
    vs = sorted(values)
    n = len(vs)
    exact_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vs) if v == estimate]
    return bool(ranks) and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_quantile_estimates_within_rank_error(spark, sf_dir):
    star = jobs.star_for(spark, sf_dir)
    d = _detail(spark, sf_dir)
    est = approx.approx_sales_quantiles_by_region(star).toPandas()
    for _, row in est.iterrows():
        sel = d.region.isna() if row.region is None else d.region == row.region
        values = [v for v in d[sel].sales if v is not None]
        assert row.lines == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, row[col], q), (row.region, col)


def test_top_loss_products_counts(spark, sf_dir):
    star = jobs.star_for(spark, sf_dir)
    d = _detail(spark, sf_dir)
    losses = d[d.profit.notna() & (d.profit.apply(lambda p: p is not None and p <= -1000))]
    exact = losses.groupby("product_id").size()
    est = approx.approx_top_loss_products(star).toPandas().set_index("product_id").est_loss_lines
    L = int(exact.sum())
    assert len(est) == min(20, len(exact))
    assert all(abs(est[p] - exact[p]) <= 0.001 * L for p in est.index)
    nth = sorted(exact.values, reverse=True)[len(est) - 1]
    assert all(p in est.index for p, c in exact.items() if c > nth + 0.002 * L)


def test_margin_quantiles_within_rank_error(spark, sf_dir):
    star = jobs.star_for(spark, sf_dir)
    d = _detail(spark, sf_dir)
    d = d[d.margin_pct.notna()]
    est = approx.approx_margin_quantiles_by_category(star).toPandas()
    groups = d.groupby(["category", "sub_category"], dropna=False)
    assert len(est) == groups.ngroups
    for _, row in est.iterrows():
        cat = d.category.isna() if row.category is None else d.category == row.category
        sub = d.sub_category.isna() if row.sub_category is None else d.sub_category == row.sub_category
        values = list(d[cat & sub].margin_pct)
        assert row.lines == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            assert _rank_ok(values, row[col], q), (row.category, row.sub_category, col)
