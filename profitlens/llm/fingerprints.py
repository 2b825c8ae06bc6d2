"""Document fingerprints: the smallest hashes of a text's five-word shingles.

Such a bottom-k sketch is a uniform sample of the distinct shingles. The sketch
of several texts or parts together comes from their sketches alone, and two
sketches tell how alike their texts are, how much of one is in the other, and
how many distinct shingles there are. All of it is built from Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes in a sketch. The standard error of a resemblance r is sqrt(r * (1 - r) / SIZE), 0.044 at most.
SIZE = 128
WORDS = 5
HASHES = 2.0**64


def word_hashes(text: Column) -> Column:
    """Hashes of the words between ASCII white space, in lower case; none for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def sketch(words: Column) -> Column:
    """The sketch of a text from its ``word_hashes``, in ascending order.

    Fewer than five words are one shingle; no words give an empty sketch. Pass a
    column rather than an expression: it is used for every shingle.
    """
    from_each = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WORDS))))
    shingles = F.slice(from_each, 1, F.greatest(F.size(words) - (WORDS - 1), F.lit(1)))
    found = F.slice(F.sort_array(F.array_distinct(shingles)), 1, SIZE)
    return F.when(F.size(words) > 0, found).otherwise(F.array().cast("array<bigint>"))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def merge_sketches(parts: DataFrame, by: str, sketch_column: str = "sketch") -> DataFrame:
    """``by`` and the ``sketch`` of all parts with the same value there.

    Each task first keeps the smallest hashes of each group that it has read, so a
    group's size doesn't matter. Groups without any hash don't appear.
    """
    hashes = parts.select(by, F.explode(sketch_column).alias("hash")).distinct()
    smallest = hashes.withColumn("place", F.row_number().over(Window.partitionBy(by).orderBy("hash"))).where(F.col("place") <= SIZE)
    return smallest.groupBy(by).agg(F.sort_array(F.collect_list("hash")).alias("sketch"))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    part = (F.element_at(a, -1).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / part)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both texts, 0 to 1; 1 for two empty texts."""
    both = merged(a, b)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too, 0 to 1; 1 if the first is empty."""
    alike = resemblance(a, b)
    common = alike * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_sketches(rows: DataFrame, **texts: str) -> DataFrame:
    """``rows`` with a sketch column for each keyword, made of the text column that it names."""
    hashed = rows.select("*", *(word_hashes(F.col(text)).alias(f"{name}_words") for name, text in texts.items()))
    return hashed.select(*rows.columns, *(sketch(F.col(f"{name}_words")).alias(name) for name in texts))
