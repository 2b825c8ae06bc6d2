"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its five-word shingles. Two small collections of
minhash groups are computed for it, and every pair of a group of the first and a
group of the second is a key: 12 + 12 groups of four minhashes give 144 tables
of eight minhashes each, which would take 1,152 minhashes one by one and take 96
here. Documents that share a key may be alike. The lower the similarity from
which documents are linked, the more groups there are.

Sharing keys only sorts documents into families. Within a family, full shingle
sets are compared, so that links are exact. A large family is cut into blocks, so
no task holds a whole one. Each block is first compared within itself and with a few
documents that all blocks of the family get; copies of one text then mostly form
one group. Links inside a group change nothing, so what remains is to compare the
documents outside the family's largest group with each other and with that group.
Only links that join two groups are returned.

At the least similarity that links, a link is missed with a probability of 0.0003,
and much less above; documents that are linked to several others have several chances.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.components import connected_components
from profitlens.operators.workspace import materialize

WORDS = 5
#: Documents are linked from this percentage of common shingles on, unless another is given.
PERCENT = 85
#: Minhashes in a group, and the probability to miss a link of the least similarity.
IN_GROUP, MISSED = 4, 0.0003
#: Shingles that are compared in one block, about.
BLOCK_SHINGLES = 250_000
#: Documents of a large family that each of its blocks gets.
GUESTS = 8
#: Words whose hashes a task remembers at most.
REMEMBERED = 500_000

_PLACES = np.random.default_rng(7).integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


_hash_of = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    Words are what stands between ASCII white space, with A-Z in lower case. A
    text of fewer than five words is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hash_of.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    total = np.full(n, min(len(words), WORDS), np.uint64)
    for i in range(min(WORDS, len(words))):
        total += _mixed(hashes[i : i + n] * _PLACES[i])
    return np.unique(_mixed(total))


def groups_for(percent: int) -> int:
    """Groups that each collection needs to find links from ``percent`` on."""
    return math.ceil(math.log(MISSED / 2) / math.log(1 - (percent / 100) ** IN_GROUP)) if percent < 100 else 1


@functools.cache
def _minhashes(groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and masks of the hash functions of both collections."""
    rng = np.random.default_rng(8)
    factors = rng.integers(1, 2**63, 2 * groups * IN_GROUP, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, rng.integers(0, 2**63, 2 * groups * IN_GROUP, dtype=np.uint64)


def _minhash_groups(found: np.ndarray, groups: int) -> np.ndarray:
    factors, masks = _minhashes(groups)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 4096):
        values = (found[i : i + 4096, None] ^ masks) * factors
        np.minimum(least, values.min(axis=0), out=least)
    place = np.arange(1, IN_GROUP + 1, dtype=np.uint64)
    return _mixed((_mixed(least.reshape(-1, IN_GROUP)) * (place * np.uint64(2) + np.uint64(1))).sum(axis=1)).view(np.int64)


SIGNATURE = "n_shingles bigint, set_digest binary, left_groups array<bigint>, right_groups array<bigint>"


def _signature(text: Column, groups: int) -> Column:
    @F.pandas_udf(SIGNATURE)
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = shingles(text)
                if len(found):
                    both = _minhash_groups(found, groups)
                    rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), both[:groups], both[groups:]))
                else:
                    rows.append((0, None, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_digest", "left_groups", "right_groups"])

    return sign(text)


def _sharing(keys: DataFrame) -> DataFrame:
    """Links from each ``doc_id`` to the smallest that shares a ``key`` with it."""
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("most")).where("b < most")
    shared = materialize(shared.select("key", "b"), "shared-keys")
    return keys.join(shared, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between alike documents of one unit; one fewer than documents in each group that they form."""
    sets = [shingles(text) for text in rows["text"]]
    sizes = np.array([len(found) for found in sets], np.int64)
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(which, kind="stable")]
    counts = np.bincount(which)
    begins = np.cumsum(counts) - counts
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found, end = [], 0
    for i, size in enumerate(sizes.tolist()):
        own = which[end : end + size]
        end += size
        own = own[counts[own] > 1]
        lengths = counts[own]
        places = np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[places], minlength=len(sets))[:i]
        for j in np.flatnonzero(100 * common >= percent * (sizes[:i] + size - common)).tolist():
            if root(i) != root(j):
                parent[root(i)] = root(j)
                found.append((i, j))
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")


def _compared(docs: DataFrame, units: DataFrame, percent: int) -> DataFrame:
    """Links between the documents of each unit; ``units`` has ``member`` beside the columns that name its unit."""
    texts = docs.select("doc_id", "text").join(units, F.col("doc_id") == F.col("member"))
    return texts.groupBy("unit", "low", "high").applyInPandas(lambda rows: _links(rows, percent), "a bigint, b bigint")


def _family_links(docs: DataFrame, members: DataFrame, block_shingles: int, percent: int) -> DataFrame:
    """Links that join all alike documents of each family; ``members`` has ``doc_id``, ``n_shingles`` and ``family``."""
    blocks = F.ceil(F.sum("n_shingles") / block_shingles).cast("int")
    guests = F.array_distinct(F.array(F.min("doc_id"), *[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(1, GUESTS)]))
    sizes = materialize(members.groupBy("family").agg(blocks.alias("blocks"), guests.alias("guests")), "family-blocks")
    small = members.agg(F.ceil(F.sum("n_shingles") / block_shingles)).first()[0] or 1
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Small families share a unit: comparing them with each other costs little and adds no wrong link.
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(int(small)))).otherwise(F.col("family"))
    low = F.when(F.col("blocks") == 1, -1).otherwise(block)
    own = members.join(sizes, "family").select(F.col("doc_id").alias("member"), unit.alias("unit"), low.alias("low"), low.alias("high"))
    large = sizes.where("blocks > 1")
    everywhere = large.select("family", "blocks", F.explode("guests").alias("member")).select(
        "member", F.col("family").alias("unit"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low")
    )
    within = materialize(_compared(docs, own.unionByName(everywhere.withColumn("high", F.col("low"))).distinct(), percent), "links-within-blocks")
    if large.isEmpty():
        return within

    groups = materialize(connected_components(within), "groups")
    grouped = members.join(large.select("family"), "family").join(groups, F.col("doc_id") == F.col("node"), "left")
    grouped = materialize(grouped.select("doc_id", "n_shingles", "family", F.coalesce("component", "doc_id").alias("group")), "grouped-members")
    totals = grouped.groupBy("family", "group").agg(F.sum("n_shingles").alias("n"))
    largest = totals.groupBy("family").agg(
        F.max(F.struct("n", "group")).alias("main"), F.ceil((F.sum("n") - F.max("n")) / block_shingles).cast("int").alias("rest_blocks"),
        F.ceil(F.max("n") / block_shingles).cast("int").alias("main_blocks"),
    )
    largest = materialize(largest.where("rest_blocks > 0"), "largest-groups")
    # Blocks of the rest come first. Each of them meets all blocks; those of the largest group don't meet each other.
    is_main = F.col("group") == F.col("main.group")
    mixed = F.xxhash64("doc_id")
    block = F.when(is_main, F.col("rest_blocks") + F.pmod(mixed, F.col("main_blocks"))).otherwise(F.pmod(mixed, F.col("rest_blocks"))).cast("int")
    last = F.col("rest_blocks") + F.when(is_main, 0).otherwise(F.col("main_blocks")) - 1
    met = grouped.join(largest, "family").select(
        F.col("doc_id").alias("member"), F.col("family").alias("unit"), block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other")
    )
    between = met.select("member", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return within.unionByName(_compared(docs, between, percent))


def near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` with the group of near-duplicates that it belongs to.

    Documents are linked when at least ``percent`` of all their shingles are common to both.
    ``docs`` needs an integer ``doc_id`` and ``text``. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that can be reached over
    links) and ``kept`` (it is that document). Null and empty texts have no
    shingles and are linked with nothing. Rows that repeat a ``doc_id`` are one
    document, linked with all that any of them is like. A row without an id
    is kept, and linked with nothing. No rows give no rows.
    """
    signature = _signature(F.col("text"), groups_for(percent))
    signed = materialize(docs.select("doc_id", signature.alias("s")).select("doc_id", "s.*"), "signatures")
    usable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = materialize(usable.groupBy("set_digest").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    equal = usable.join(sets, "set_digest").where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    equal = materialize(equal, "equal-set-links")
    firsts = usable.join(sets, (usable.set_digest == sets.set_digest) & (usable.doc_id == sets.first_id), "left_semi")
    firsts = materialize(firsts, "distinct-sets")

    # A document that shares no group of the first collection shares no key.
    left = firsts.select("doc_id", F.posexplode("left_groups").alias("i", "left"))
    likely = materialize(_sharing(left.select("doc_id", F.xxhash64("i", "left").alias("key"))), "likely")
    likely = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    keys = (
        firsts.join(likely, "doc_id", "left_semi")
        .select("doc_id", F.posexplode("left_groups").alias("i", "left"), "right_groups")
        .select("doc_id", "i", "left", F.posexplode("right_groups").alias("j", "right"))
        .select("doc_id", F.xxhash64("i", "left", "j", "right").alias("key"))
    )
    families = materialize(connected_components(_sharing(materialize(keys, "keys"))), "families")

    members = firsts.join(families, F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", F.col("component").alias("family"))
    members = materialize(members, "members")
    # Most documents are in no family: their texts are left behind once, before any comparison.
    texts = docs.select("doc_id", "text").join(materialize(members.select("doc_id"), "member-ids"), "doc_id", "left_semi")
    links = materialize(_family_links(materialize(texts, "member-texts"), members, block_shingles, percent), "family-links")
    components = materialize(connected_components(equal.unionByName(links)), "components")
    return signed.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept; all columns are returned."""
    found = near_duplicates(docs, percent=percent).where("NOT kept").select(F.col("doc_id").alias("dropped"))
    found = materialize(found.distinct(), "near-copies")
    return docs.join(found, docs["doc_id"] == found["dropped"], "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates over all of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
