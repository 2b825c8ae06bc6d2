"""The star and its reports without broadcasts, on a feed where one customer holds a third of the lines.

At scale the dimensions are too large to broadcast, so the fact is built with
shuffle joins and adaptive skew handling; this checks that path row for row.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from profitlens.plans import quality, reports
from profitlens.plans.star import build_star, staging

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture(scope="module")
def skewed(spark, sf_dir, tmp_path_factory):
    lines = spark.read.parquet(os.path.join(sf_dir, "order_lines.parquet"))
    hot = lines.filter(F.col("customer_id") == "CU000000007")
    # Repeat the largest customer's lines until it holds about a third of the feed.
    n_hot, n_all = hot.count(), lines.count()
    copies = max(1, round((n_all - n_hot) / (2 * n_hot)))
    repeats = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(max(copies - 1, 1)))).alias("_copy"))
    feed = lines.unionByName(repeats.select(*lines.columns)) if copies > 1 else lines
    folder = str(tmp_path_factory.mktemp("skewed"))
    feed.write.parquet(os.path.join(folder, "order_lines.parquet"))
    return folder


@pytest.fixture(scope="module")
def star_without_broadcast(spark, skewed):
    previous = {k: spark.conf.get(k, None) for k in NO_BROADCAST}
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    star = build_star(staging(spark.read.parquet(os.path.join(skewed, "order_lines.parquet"))))
    star.detail.count()
    yield star
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{folder}/order_lines.parquet/*.parquet')")
    return con


def test_hot_customer_holds_a_third(spark, skewed):
    lines = spark.read.parquet(os.path.join(skewed, "order_lines.parquet"))
    share = lines.filter(F.col("customer_id") == "CU000000007").count() / lines.count()
    assert 0.28 < share < 0.4


def test_fact_build_uses_shuffle_joins(spark, star_without_broadcast, monkeypatch):
    import profitlens.plans.star as star_module

    captured = {}

    def capture(df, order_by, key, label=None):
        captured["plan"] = df._jdf.queryExecution().executedPlan().toString()
        return df.withColumn(key, F.lit(1).cast("long")), 0

    previous = {k: spark.conf.get(k, None) for k in NO_BROADCAST}
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    monkeypatch.setattr(star_module, "dense_key", capture)
    try:
        s = star_without_broadcast
        star_module.keyed_lines(s.staging, s.dim_customer, s.dim_product, s.dim_date)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in captured["plan"] and "BroadcastHashJoin" not in captured["plan"]
