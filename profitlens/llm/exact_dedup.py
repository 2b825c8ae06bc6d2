"""Exact duplicate documents by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. Equal blocks get
equal integer names, different blocks different ones. Adjacent names are then
paired and the pairs named in the same way, level by level, until one name is
left for each document. Two documents share that name exactly when their texts
are equal: names come from comparing contents, never from trusting a hash.

A name has two integers: a bucket (a 64-bit hash, which spreads the naming over
the cluster) and the content's rank in the sorted contents of its bucket. Nearly
every bucket holds one content, so only the few ranks above one are stored and
looked up; a text is moved between machines once, after equal blocks were
combined where they were read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize

BLOCK_BYTES = 8192
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bits: int = 64) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts that it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when identical after each run of ASCII white space becomes one space.
    Null counts as the empty text, and all empty texts are equal. The row with
    the smallest ``doc_id`` stays; a null ``doc_id`` counts as the largest, and
    of rows that repeat the smallest id one stays. No rows give no rows.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    ``bucket_bits`` narrows the buckets, so that a test can crowd them.
    """
    mask = F.lit(-1 if bucket_bits >= 64 else (1 << bucket_bits) - 1).cast("bigint")

    def bucket(*content: str) -> Column:
        return F.xxhash64(*content).bitwiseAND(mask)

    texts = docs.select(F.col("doc_id"), normalised_text(F.col("text")).cast("binary").alias("bytes"))
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.length("bytes") / block_bytes).cast("int") - 1, F.lit(0))),
        lambda i: F.substring(F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)),
    )
    contents = texts.select(F.explode(blocks).alias("block")).withColumn("bucket", bucket("block"))
    ranks = _later_ranks(contents, ["block"], "block-ranks")

    rows = texts.withColumn("row", F.monotonically_increasing_id())
    named = (
        rows.select(
            "row", "doc_id", F.sha2("bytes", 256).alias("text_sha256"),
            F.size(blocks).alias("n"), F.posexplode(blocks).alias("pos", "block"),
        )
        .withColumn("bucket", bucket("block"))
        .join(ranks, ["bucket", "block"], "left")
        .select(
            "row", "n", "pos", "bucket", F.coalesce("rank", F.lit(1)).alias("rank"),
            F.when(F.col("pos") == 0, F.col("doc_id")).alias("doc_id"),
            F.when(F.col("pos") == 0, F.col("text_sha256")).alias("text_sha256"),
        )
    )
    stored = materialize(named, "block-names")
    most = stored.agg(F.max("n")).first()[0] or 1

    level, names = stored.select("row", "n", "pos", "bucket", "rank"), []
    for depth in range(math.ceil(math.log2(most)) + 1):
        names.append(level.where("n = 1").select("row", F.lit(depth).alias("depth"), "bucket", "rank"))
        if depth == math.ceil(math.log2(most)):
            break
        even = F.col("pos") % 2 == 0
        pairs = (
            level.where("n > 1")
            .groupBy("row", F.expr("pos div 2").cast("int").alias("pos"))
            .agg(
                F.max(F.expr("(n + 1) div 2")).cast("int").alias("n"),
                F.max(F.when(even, F.col("bucket"))).alias("left_bucket"),
                F.max(F.when(even, F.col("rank"))).alias("left_rank"),
                F.coalesce(F.max(F.when(~even, F.col("bucket"))), F.lit(0)).alias("right_bucket"),
                F.coalesce(F.max(F.when(~even, F.col("rank"))), F.lit(0)).alias("right_rank"),
            )
        )
        content = ["left_bucket", "left_rank", "right_bucket", "right_rank"]
        pairs = materialize(pairs.withColumn("bucket", bucket(*content)), "name-pairs")
        ranks = _later_ranks(pairs, content, "pair-ranks")
        level = pairs.join(ranks, ["bucket", *content], "left").select(
            "row", "n", "pos", "bucket", F.coalesce("rank", F.lit(1)).alias("rank")
        )

    identity = names[0]
    for more in names[1:]:
        identity = identity.unionByName(more)
    heads = stored.where("pos = 0").select("row", "doc_id", "text_sha256")
    identified = materialize(heads.join(identity, "row"), "text-names")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = materialize(
        identified.groupBy("depth", "bucket", "rank").agg(first.alias("first"), F.count("*").alias("group_size")),
        "text-groups",
    )
    return identified.join(groups, ["depth", "bucket", "rank"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def _later_ranks(contents: DataFrame, content: list[str], label: str) -> DataFrame:
    """Ranks above one: of the second and later contents, in sorted order, of buckets that hold several."""
    distinct = contents.select("bucket", *content).distinct()
    shared = materialize(distinct.groupBy("bucket").count().where("count > 1").select("bucket"), f"{label}-shared")
    if shared.isEmpty():
        # Written as well: Spark then knows that it is small, and need not move the texts to join it.
        none = distinct.withColumn("rank", F.lit(1)).schema
        return materialize(shared.sparkSession.createDataFrame([], none), label)
    order = Window.partitionBy("bucket").orderBy(*content)
    ranked = distinct.join(shared, "bucket", "left_semi").withColumn("rank", F.row_number().over(order))
    return materialize(ranked.where("rank > 1"), label)


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once; all columns are returned."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    kept = materialize(kept, "kept-texts")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    # Some ids stand for several rows: keep those texts of an id that stay, each once.
    marked = docs.withColumn("_own_sha256", F.sha2(normalised_text(F.col("text")), 256))
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked["_own_sha256"] == kept["text_sha256"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_own_sha256"]).drop("_own_sha256")


def exact_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all of ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
