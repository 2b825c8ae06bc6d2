"""The tree of conversations that begin alike, for training each shared beginning once.

A node stands for the first turns that some conversations have in common; the root
stands for none. Identical conversations are collapsed first: what follows works on
distinct sequences with a weight, of which only one conversation's turns are read.
A sequence that no other continues is a leaf.

Nodes are named by a digest of their turns, so texts stay where they are. Sums over
a subtree need no walk through the tree either. Of the conversations in a node, the
one with the smallest id owns it, and with it all further nodes on its own path that
no smaller id shares. So each sequence owns the end of its path, and a subtree's nodes
are the owned ends of the sequences that pass through its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize

ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids in one row of an end list at most.
PIECE = 10_000

PATHS = "conv_id bigint, depth bigint, node binary, parent binary, n_words bigint, words_before bigint"


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each node on the way of each conversation, whose turns come one after another."""
    conv_id = None
    for batch in batches:
        rows = []
        for conversation, turn, n_words in zip(batch["conv_id"].tolist(), batch["digest"], batch["n_words"].tolist()):
            if conversation != conv_id:
                conv_id, node, depth, before = conversation, ROOT, 0, 0
                rows.append((conv_id, 0, ROOT, None, 0, 0))
            if turn is not None:
                parent, node, depth = node, hashlib.sha256(node + turn).digest()[:16], depth + 1
                rows.append((conv_id, depth, node, parent, n_words, before))
                before += n_words
        yield pd.DataFrame(rows, columns=["conv_id", "depth", "node", "parent", "n_words", "words_before"])


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes on the way of each conversation: depth, node, parent, words of the last turn and of those before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    steps = turns.select(
        "conv_id", "turn", F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"), 256)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"),
    )
    starts = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(None).cast(steps.schema["turn"].dataType).alias("turn"), F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("bigint").alias("n_words")
    )
    together = steps.unionByName(starts).where("conv_id IS NOT NULL").repartition("conv_id")
    return together.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest").select("conv_id", "digest", "n_words").mapInPandas(_paths, PATHS)


def _pieces(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for node, ids in batch.groupby("node", sort=False)["conv_id"]:
            ids = ids.tolist()
            found += [(node, ids[i], ids[i : i + length]) for i in range(0, len(ids), length)]
        yield pd.DataFrame(found, columns=["node", "first_id", "conv_ids"])


def end_lists(ends: DataFrame, length: int = PIECE) -> DataFrame:
    """The conversations that end in each ``node``, as rows of up to ``length`` ids in ascending order by ``first_id``.

    Ids are sorted across tasks, so a node where very many conversations end needs no large task.
    """
    placed = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    return placed.mapInPandas(lambda batches: _pieces(batches, length), "node binary, first_id bigint, conv_ids array<bigint>")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids; of a node only the state so far is held."""
    node, state = None, None
    for batch in batches:
        done = []
        for of, ids in zip(batch["node"], batch["conv_ids"]):
            if of != node:
                done += [(node, state.hexdigest())] if state else []
                node, state = of, hashlib.sha256()
            else:
                state.update(b",")
            state.update(",".join(map(str, ids)).encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if state:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(lists: DataFrame) -> DataFrame:
    """SHA-256 (hex) of each node's end list, written in decimal with commas between."""
    return lists.repartition("node").sortWithinPartitions("node", "first_id").mapInPandas(_digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All distinct beginnings of conversations, from the common root to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` has every
    ``conv_id``, also of those without turns. Turns follow one another by ``turn``, null
    first; equal numbers stay separate turns in a repeatable order. Null roles and texts
    count as empty, rows without a ``conv_id`` take no part, and no rows give no nodes.
    Other columns don't matter.

    A node is named by ``conv_id``, the smallest of a conversation that begins with it, and
    ``depth``, its number of turns. It has ``parent_conv_id`` (null for the root), ``n_convs``
    that begin with it, ``n_children``, ``n_leaves`` in its subtree (itself included), and
    ``saved_tokens``: words that training each node of its subtree only once saves.
    ``ends_sha256`` is the digest of the ids of conversations that end there.
    """
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("n_turns"), F.sum("n_words").alias("total_words"))
    ends = materialize(ends, "conversation-ends")
    sequences = ends.groupBy("node", "n_turns", "total_words").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    sequences = materialize(sequences.withColumnRenamed("node", "sequence"), "conversation-sequences")
    steps = materialize(paths.join(sequences, "conv_id"), "sequence-steps")

    continued = steps.where("depth < n_turns").select(F.col("node").alias("sequence")).distinct()
    leaves = sequences.join(continued, "sequence", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = materialize(
        steps.groupBy("node", "parent", "depth", "words_before").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
            F.sum(F.col("weight") * (F.col("total_words") - F.col("words_before"))).alias("all_words"),
        ),
        "conversation-nodes",
    )
    owned = nodes.groupBy("conv_id").agg(F.min("words_before").alias("owned_from"))
    marks = materialize(sequences.select("conv_id").join(leaves, "conv_id", "left").join(owned, "conv_id", "left"), "sequence-marks")
    own_words = F.when(F.col("owned_from").isNull(), 0).otherwise(F.col("total_words") - F.greatest("words_before", "owned_from"))
    below = steps.join(marks, "conv_id").groupBy("node").agg(F.count("leaf").alias("n_leaves"), F.sum(own_words).alias("distinct_words"))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = end_digests(end_lists(ends))
    return (
        nodes.join(parents, "parent", "left").join(below, "node").join(children, "node", "left").join(digests, "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves",
            (F.col("all_words") - F.col("distinct_words")).cast("bigint").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
