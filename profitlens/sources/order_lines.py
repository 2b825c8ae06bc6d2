"""Readers of the typed order-line feeds stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed staging feed: 21 staging columns plus source_file and ingested_at."""
    return read_table(spark, data_dir, "order_lines")


def with_string_collation(df: DataFrame, collation: str = "UNICODE_CI_RTRIM") -> DataFrame:
    """The same rows with every text column compared under ``collation``.

    By default strings compare exactly (binary): case and trailing spaces make
    different customers, cities and products. A feed typed by hand may want
    ``UNICODE_CI_RTRIM`` (case-insensitive, trailing spaces ignored); grouping,
    joins and maxima of the star then follow it.
    """
    return df.select(
        *[
            F.collate(F.col(f.name), collation).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
