"""A corpus for language-model training, from raw documents to token ids.

``run`` applies the stages in order. Each stage works on all that the one before
it kept, and its result is written as Parquet and read again, so a lost
executor repeats one stage's tasks at most.

A null text counts as an empty one throughout. Of empty texts that pass the
quality stage one stays, as of any equal texts; repeated rows are copies like others.
No documents give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.byte_pairs import encode_text, read_ranks
from profitlens.llm.exact_dedup import without_exact_copies
from profitlens.llm.mixing import flattened_weights, mix_sources
from profitlens.llm.near_dedup import without_near_copies
from profitlens.llm.quality import GOOD_SCORE, learnt_scores
from profitlens.operators.workspace import materialize

#: Documents count as near-duplicates from this percentage of common shingles on.
NEAR_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return docs.where(learnt_scores(docs, labels) >= GOOD_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_copies(docs, percent=NEAR_PERCENT)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources brought nearer to each other in size; some documents then appear several times or not at all."""
    return mix_sources(docs, flattened_weights(docs)).drop("copy_number")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    encoded = docs.select("doc_id", "source", "text", encode_text(read_ranks(), F.col("text"), decoded=True).alias("encoded"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "source", (F.length("encoded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.col("encoded.ids").alias("ids"), F.col("encoded.offsets").alias("offsets"),
        (F.col("encoded.decoded") == text).alias("decodes"),
    )


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
