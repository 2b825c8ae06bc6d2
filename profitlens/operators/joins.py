"""Joins of very many lines with smaller tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows from which on a lookup table is joined by hash tables instead of sorting both sides.
LARGE_LOOKUP = 100_000


def as_lookup(table: DataFrame) -> DataFrame:
    """A stored table for joins with many more lines than it has rows.

    Small tables are left to Spark, which broadcasts them. For a large one each task holds its share
    of the table in memory and lets the lines pass, where a sort-merge join would sort, and spill, all lines.
    """
    return table.hint("shuffle_hash") if table.count() > LARGE_LOOKUP else table


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's cores when its scan has fewer partitions than that.

    A feed delivered as a few large unsplittable files (one Parquet row
    group each) scans in a few tasks, and every step before the first
    shuffle would run at that width. Such an input is redistributed once; an
    input that already scans in at least as many tasks as there are cores is
    left alone, so large feeds pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
