"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are put in the order of a Hilbert curve, which keeps neighbours together, and
stored as Parquet rows of up to ``BLOCK`` vectors with the least and greatest value of
each dimension: a zone map. With interval arithmetic it bounds the score that any
vector of the block can have with an anchor. A block is only read for anchors that look for
scores within its bounds, and the zone maps are a small part of the table.

A first search finds each anchor's positives. It starts from what the anchor's own
block offers, so other blocks must be able to beat that. The second search looks for
negatives in a window of scores below each positive.

Anchors meet blocks in groups of bounded size on both sides. Vectors without any structure
are all within reach of one another; then every group reads every block once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.operators.keys import dense_key
from profitlens.operators.workspace import materialize

#: Vectors in a block, blocks that one task reads together, and anchors that look for them together, at most.
BLOCK, RUN, GROUP = 1024, 32, 4096
#: Zone maps that a group of anchors is compared with at once.
PAGE = 8192
#: Steps per unit into which components are divided, and bits of each on the curve.
SCALE, BITS = 256, 4
LARGEST = 2**50


def hilbert_places(cells: np.ndarray) -> list[bytes]:
    """Place on the Hilbert curve of each row of ``cells``, which has BITS bits for each dimension.

    By Skilling's transform: from the highest bit on, the axes are exchanged or
    turned as the curve does in the cell that the higher bits choose.
    """
    x = cells.astype(np.uint8)
    for bit in range(BITS - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in range(x.shape[1]):
            turned = x[:, axis] >> bit & 1 == 1
            exchanged = np.where(turned, 0, (x[:, 0] ^ x[:, axis]) & below)
            x[:, 0] ^= np.where(turned, below, exchanged)
            x[:, axis] ^= exchanged
    x = np.bitwise_xor.accumulate(x, axis=1)
    last = x[:, -1].copy()
    for bit in range(BITS - 1, 0, -1):
        x ^= np.where(last >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)[:, None]
    bits = np.concatenate([x >> bit & 1 for bit in range(BITS - 1, -1, -1)], axis=1)
    return [row.tobytes() for row in np.packbits(bits, axis=1)]


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled with zeros."""
    rows = np.zeros((len(vectors), size), np.int64)
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


def _packed(rows: np.ndarray) -> bytes:
    most = np.abs(rows).max(initial=0)
    return rows.astype(next(f"i{n}" for n in (2, 4, 8) if most < 1 << 8 * n - 1)).tobytes()


def _unpacked(data: bytes, rows: int, size: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * size)}").reshape(rows, size).astype(float)


BLOCKS = (
    "block bigint, vec_ids array<bigint>, labels array<bigint>, vectors binary, least array<bigint>, most array<bigint>, "
    "anchors array<struct<vec_id:bigint,label:bigint,vector:binary,reached:bigint>>"
)


def _blocks(batches: Iterator[pd.DataFrame], size: int, positives: int, length: int) -> Iterator[pd.DataFrame]:
    """Blocks of the vectors that come in order, each row once.

    Each anchor goes with the score that enough positives in its own block reach.
    """
    waiting, last, number = None, None, 0

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, ids, labels = _matrix(rows["vector"], size), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchors = []
        for i in np.flatnonzero(rows["anchor"]):
            scores = np.sort((vectors @ vectors[i])[(labels == labels[i]) & (ids != ids[i])])
            reached = int(scores[-positives]) if len(scores) >= positives else -LARGEST
            anchors.append({"vec_id": ids[i], "label": labels[i], "vector": _packed(vectors[i]), "reached": reached})
        row = ((int(rows["part"].iloc[0]) << 32) + number, ids, labels, _packed(vectors), vectors.min(axis=0), vectors.max(axis=0), anchors)
        return pd.DataFrame([row], columns=["block", "vec_ids", "labels", "vectors", "least", "most", "anchors"])

    for batch in batches:
        seen = [(a, b, c.tobytes()) for a, b, c in zip(batch["vec_id"], batch["label"], batch["vector"])]
        new = [row != before for row, before in zip(seen, [last, *seen])]
        last = seen[-1] if seen else last
        waiting = pd.concat([waiting, batch[new]], ignore_index=True) if waiting is not None else batch[new]
        while len(waiting) >= length:
            yield block(waiting.iloc[:length])
            waiting, number = waiting.iloc[length:], number + 1
    if waiting is not None and len(waiting):
        yield block(waiting)


class _Anchors:
    """A group of anchors with the windows of scores that each looks for."""

    def __init__(self, group: pd.DataFrame, size: int) -> None:
        rows = group["anchors"].iloc[0]
        self.numbers, self.ids, self.labels = (np.array([row[name] for row in rows], np.int64) for name in ("number", "vec_id", "label"))
        self.vectors = np.array([_unpacked(row["vector"], 1, size)[0] for row in rows])
        self.low, self.high = (np.array([list(row[name]) for row in rows], np.int64) for name in ("low", "high"))

    def reach(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which anchors (rows) may find a score within a window in which blocks (columns)."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        greatest, smallest = up @ most.T + down @ least.T, up @ least.T + down @ most.T
        windows = zip(self.low.T[:, :, None], self.high.T[:, :, None])
        return np.any([(low <= high) & (greatest >= low) & (smallest <= high) for low, high in windows], axis=0)


def _zones(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.array(blocks["least"].tolist(), float), np.array(blocks["most"].tolist(), float)


def _best(found: np.ndarray, count: int) -> np.ndarray:
    """Of columns of number, window, vec_id and score: the first ``count`` of each number and window."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    starts = np.flatnonzero(np.append(True, (found[:2, 1:] != found[:2, :-1]).any(axis=0))) if found.shape[1] else np.empty(0, int)
    place = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
    return found[:, place < count]


def _search_block(anchors: _Anchors, block: pd.Series, size: int, same: bool, count: int) -> np.ndarray:
    """Number, window, vec_id and score of the best ``count`` rows of one block in each window."""
    need = np.flatnonzero(anchors.reach(*_zones(pd.DataFrame([block])))[:, 0])
    by_id = np.argsort(block["vec_ids"], kind="stable")
    ids, labels = np.asarray(block["vec_ids"])[by_id], np.asarray(block["labels"])[by_id]
    scores = (anchors.vectors[need] @ _unpacked(block["vectors"], len(ids), size)[by_id].T).astype(np.int64)
    allowed = ((anchors.labels[need, None] == labels) == same) & (anchors.ids[need, None] != ids)
    # Score and place in one number: the greater goes first, of equal scores the smaller id.
    keys = np.sort(np.where(allowed, scores * BLOCK + np.arange(BLOCK - 1, BLOCK - 1 - len(ids), -1), -LARGEST * BLOCK), axis=1)
    found = []
    for window, (low, high) in enumerate(zip(anchors.low[need].T, anchors.high[need].T)):
        behind = (keys < (high[:, None] + 1) * BLOCK).sum(axis=1)
        for step in range(1, min(count, len(ids)) + 1):
            key = keys[np.arange(len(need)), behind - step]
            good = (behind >= step) & (key // BLOCK >= low) & (key > -LARGEST * BLOCK)
            at = BLOCK - 1 - key[good] % BLOCK
            found.append(np.array([anchors.numbers[need][good], np.full(good.sum(), window), ids[at], key[good] // BLOCK]))
    return np.concatenate(found, axis=1)


FOUND = ["number", "window", "vec_id", "score"]


def _search(blocks: DataFrame, anchors: DataFrame, size: int, same: bool, count: int) -> DataFrame:
    """The best ``count`` rows in each window of each anchor: number, window, vec_id, score and rank.

    ``anchors`` has number (from 0), vec_id, label, vector, and arrays low and high; rows must have the anchor's
    label, or another one if not ``same``.
    """
    groups = anchors.groupBy(F.expr(f"number div {GROUP}").alias("group")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    groups = materialize(groups, "anchor-groups")
    pages = blocks.count() // PAGE + 1
    zones = blocks.select("block", "least", "most", F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page"))
    zones = zones.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups.count() - 1)).cast("array<bigint>")))

    def choose(group: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(zones):
            return pd.DataFrame({"group": [], "block": []}, dtype=np.int64)
        needed = _Anchors(group, size).reach(*_zones(zones)).any(axis=0)
        return zones.loc[needed, ["group", "block"]]

    paged = groups.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)).cast("array<bigint>")))
    chosen = paged.groupBy("group", "page").cogroup(zones.groupBy("group", "page")).applyInPandas(choose, "group bigint, block bigint")
    chosen = materialize(chosen.withColumn("run", F.expr(f"block div {RUN}")), "chosen-blocks")

    def search(group: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        looking, found = _Anchors(group, size), np.empty((4, 0), np.int64)
        for _, block in blocks.iterrows():
            found = _best(np.concatenate([found, _search_block(looking, block, size, same, count)], axis=1), count)
        return pd.DataFrame(found.T, columns=FOUND)

    read = chosen.join(blocks.drop("anchors"), "block")
    sought = chosen.select(F.col("group").alias("of"), F.col("run").alias("in_run")).distinct()
    sought = sought.join(groups.withColumnRenamed("group", "of"), "of")
    found = sought.groupBy("of", "in_run").cogroup(read.groupBy("group", "run")).applyInPandas(search, "number bigint, window int, vec_id bigint, score bigint")
    order = Window.partitionBy("number", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, block_rows: int = BLOCK
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that don't beat it.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` says which rows are anchors. Components are
    rounded down to 1/256, and a score is the inner product of the whole numbers of such steps (exact up to 2**50). Positives are the
    ``positives`` best other rows of the anchor's label; negatives have ``least_percent`` to 100 percent of a
    positive's score. Higher scores come first, then smaller ids.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part; shorter vectors
    count as filled with zeros. A row that is repeated whole counts once, and an anchor never meets a row with its own id.
    No anchors, or none with positives, give no rows. ``block_rows`` (up to ``BLOCK``) changes no result. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    used = used.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), steps.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    size, least, most = used.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    size, least, most = size or 1, least or 0, most or 0

    def place(vectors: pd.Series) -> pd.Series:
        cells = ((_matrix(vectors, size) - least) << BITS) // (most - least + 1)
        return pd.Series(hilbert_places(np.clip(cells, 0, 2**BITS - 1)), dtype=object)

    order = ["place", "vec_id", "label"]
    placed = used.withColumn("place", F.pandas_udf(place, "binary")("vector")).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select(F.spark_partition_id().alias("part"), "vec_id", "label", "vector", "anchor")
    blocks = materialize(placed.mapInPandas(lambda batches: _blocks(batches, size, positives, block_rows), BLOCKS), "vector-blocks")

    found = blocks.select("block", F.posexplode("anchors").alias("at", "anchor")).select("block", "at", "anchor.*")
    anchors, _ = dense_key(found, ["block", "at"], "number", "anchors")
    anchors = anchors.select((F.col("number") - 1).alias("number"), "vec_id", "label", "vector", "reached")
    first = anchors.select("number", "vec_id", "label", "vector", F.array("reached").alias("low"), F.array(F.lit(LARGEST)).alias("high"))
    best = _search(blocks, first, size, True, positives)
    lists = best.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives"))
    lists = materialize(anchors.join(lists, "number"), "anchor-positives")

    # Windows of positives that an anchor lacks are empty.
    score = lambda i: F.get("positives", F.lit(i)).score
    low = F.array(*(F.coalesce(F.ceil(score(i) * least_percent / 100), F.lit(1)) for i in range(positives)))
    high = F.array(*(F.coalesce(score(i), F.lit(0)) for i in range(positives)))
    second = lists.select("number", "vec_id", "label", "vector", low.alias("low"), high.alias("high"))
    hard = _search(blocks, second, size, False, negatives)
    positive = F.get("positives", F.col("window"))
    return hard.select("number", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(lists, "number").select(
        F.col("vec_id").alias("anchor_id"), positive.id.alias("positive_id"), "rank", "negative_id", positive.score.alias("positive_score"), "negative_score"
    )
