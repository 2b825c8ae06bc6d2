"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the corpus over
its present share. A document appears as often as a Poisson distribution of
that mean says at a point fixed by a hash of the document, so a rerun, or a
task that is repeated after a failure, draws the same copies. The copies are
then put in one random order over the whole corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize

SEED = 20_240_229
#: Target shares follow the present shares raised to this power: large sources shrink, small ones grow.
FLATTENING = 0.5


def source_shares(docs: DataFrame) -> DataFrame:
    """``source`` and ``share``: each source's part of the corpus in characters.

    Every document counts one more than its length, so sources of empty texts count too.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    sizes = materialize(sizes, "source-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    return sizes.select("source", (F.col("size") / total).alias("share"))


def flattened_weights(docs: DataFrame, power: float = FLATTENING) -> DataFrame:
    """``source`` and ``weight``: targets in proportion to the present shares to the ``power``."""
    return source_shares(docs).select("source", F.pow("share", F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """The documents of a mixed corpus, ``size`` times as large as ``docs``, in random order.

    ``weights`` has a row for each ``source`` with its ``weight``; the sum is
    free, and sources that ``docs`` lacks don't count. Documents of a source without a positive weight don't appear, and a
    null source is a source of its own. Null texts count as empty. All columns of ``docs`` are returned,
    with ``copy_number`` (1 for a document's first copy; a column of that name is replaced). Rows that repeat an id
    and a text get the same number of copies. No rows give no rows.
    """
    wanted = materialize(weights.where("weight > 0").groupBy("source").agg(F.max("weight").alias("weight")), "weights")
    shares = source_shares(docs)
    present = wanted.join(shares, wanted.source.eqNullSafe(shares.source)).select(wanted.source.alias("rate_source"), "weight", "share")
    total = present.agg(F.sum("weight")).first()[0] or 1.0
    rate = F.lit(float(size)) * F.col("weight") / total / F.col("share")
    steps = materialize(present.select("rate_source", F.pandas_udf(_cumulative_poisson, "first int, steps array<double>")(rate).alias("poisson")), "rates")

    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)
    copies = F.col("poisson.first") + F.size(F.filter("poisson.steps", lambda below: below <= point))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy_number")
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    others = [F.col("row")[name].alias(name) for name in docs.columns if name != "copy_number"]
    return (
        rows.join(steps, F.col("source").eqNullSafe(F.col("rate_source")))
        .withColumn("copies", copies)
        .where("copies > 0")
        .withColumn("copy_number", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
        .select(*others, "copy_number")
    )


def _cumulative_poisson(rates: pd.Series) -> pd.DataFrame:
    """For each rate P(count <= k) for k = first, first + 1, ...; outside them it is 0 or 1 to a double's precision.

    Terms are added as logarithms, since exp(-rate) underflows for high rates.
    """
    found = []
    for rate in rates:
        spread = 10 * math.sqrt(rate) + 20
        first = max(0, int(rate - spread))
        counts = np.arange(first + 1, int(rate + spread) + 1)
        log_first = first * math.log(rate) - rate - math.lgamma(first + 1)
        found.append((first, np.exp(log_first + np.append(0, np.cumsum(np.log(rate / counts)))).cumsum()))
    return pd.DataFrame(found, columns=["first", "steps"])


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` mixed so that no source dominates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, flattened_weights(docs))
