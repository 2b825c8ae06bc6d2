"""Passages that repeat across documents, by enhanced suffix arrays.

Equal strings must meet in one task, but moving every suffix of a corpus costs
many times its size. So each string of ``LENGTH`` bytes gets a key: the smallest
hash of the 16-byte strings in it, and short hashes of the 17 bytes before and
behind that place. Neighbours mostly have the same key. Of two equal strings the
smallest hash is the same, and so are the bytes on at least one side, since one
side has 17 bytes or more within the string. Only keys that agree so far in several
places can hold repeats: just their strings are moved, as snippets, sorted by hash.

There a suffix array of the snippets is built with the common prefixes of
neighbours. A scan with a stack visits the tree of their intervals; an interval
whose suffixes are preceded by different bytes is a maximal repeat, and all
suffixes in it are its occurrences. A snippet's ends count as different bytes,
so a long passage comes as a chain of overlapping repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize

LENGTH = 50
HASHED = 16
#: Hashes in a string of LENGTH bytes; also the strings in one snippet at most.
SPAN = LENGTH - HASHED + 1
WIDTH = LENGTH + SPAN - 1
#: Bytes that the smallest hash leaves of a string on its longer side, at least.
BESIDE = SPAN // 2
#: Lower bits of a key: 16 for the bytes before the place of the smallest hash, 16 for those behind.
SIDES = 32
_UPPER = np.uint64(2**64 - 2**SIDES)
#: Documents with a key from which on its strings are moved one by one, each by its own hash.
COMMON = 2000
#: Such strings that a task remembers, so that it moves each only once.
REMEMBERED = 200_000

_random = np.random.default_rng(11)
_BYTES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = [np.uint64(x) for x in _random.integers(0, 2**62, 5, dtype=np.uint64) * np.uint64(4) + np.uint64(3)]


def _hashed(data: np.ndarray) -> np.ndarray:
    """A hash of each string of HASHED bytes; its upper bits are the better ones."""
    hashes = _BYTES[data]
    for i in range(4):  # of 2, 4, 8 and 16 bytes
        hashes = hashes[: -(1 << i)] * _FACTORS[i] + hashes[1 << i :]
    return hashes


def string_keys(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of LENGTH bytes with the same key: first start, last start + 1, and key of each."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3
    hashes = _hashed(np.frombuffer(data, np.uint8))
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _FACTORS[4]
    hashes ^= hashes >> np.uint64(29)
    # With places in the lower half, the first of equal hashes wins, whatever surrounds the string.
    least = (hashes & _UPPER) | np.arange(len(hashes), dtype=np.uint64)
    for i in range(5):  # the smallest of 2, 4, 8, 16 and 32 neighbours, and of all from two runs of 32
        least = np.minimum(least[: -(1 << i)], least[1 << i :])
    least = np.minimum(least[: -(SPAN - 32)], least[SPAN - 32 :])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    place = (least[starts] & ~_UPPER).astype(np.int64)
    # The bytes beside the place lie in two strings of HASHED bytes. Beyond the text's ends anything will do.
    far_before, before, behind, far_behind = (hashes.take(place + step, mode="clip") for step in (-BESIDE, -1, 1, BESIDE))
    before, behind = ((far * _FACTORS[0] + near) * _FACTORS[1] >> np.uint64(48) for far, near in ((far_before, before), (far_behind, behind)))
    keys = (least[starts] & _UPPER) | before << np.uint64(16) | behind
    return starts, np.append(starts[1:], len(least)), keys.view(np.int64)


def _keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        for i in range(0, len(batch), 1000):
            yield pd.Series([np.unique(string_keys((text or "").encode())[2]) for text in batch.iloc[i : i + 1000]], dtype=object)


def _alike(keys: np.ndarray) -> np.ndarray:
    """Whether another key has the same smallest hash and the same bytes before or behind it."""
    with_before, with_behind = pd.Series(keys >> 16), pd.Series(keys & ~0xFFFF0000)
    return (with_before.duplicated(keep=False) | with_behind.duplicated(keep=False)).to_numpy()


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows, sorted by key, whose key is like another row's; of a smallest hash with more than COMMON rows, all."""
    waiting, common = None, None  # rows whose hash may go on in the next batch; a hash of which all rows are taken
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        keys = rows["key"].to_numpy()
        hashes = keys >> SIDES
        taken, last = _alike(keys) | (hashes == common), hashes == hashes[-1]
        if hashes[-1] == common or last.sum() > COMMON:
            common, waiting = hashes[-1], None
            yield rows[taken | last]
        else:
            waiting = rows[last]
            yield rows[taken & ~last]
    if waiting is not None:
        yield waiting[_alike(waiting["key"].to_numpy())]


def _snippets(batches: Iterator[pd.DataFrame], combine: bool) -> Iterator[pd.DataFrame]:
    """Runs of strings of one key, for the keys that each document shares with others.

    Strings of common keys go alone. With ``combine``, those that a smaller document of
    this task has had before don't go: all that is sent of a stretch of them is its length, in 4 bytes.
    """
    smallest: dict[bytes, int] = {}
    for batch in batches:
        out = []
        for doc_id, text_hash, text, wanted, common in batch.itertuples(index=False):
            data = (text or "").encode()
            starts, ends, keys = string_keys(data)
            chosen = np.isin(keys, wanted)
            single = np.isin(keys, common)[chosen].tolist()
            known: list[list[int]] = []
            for start, end, key, alone in zip(starts[chosen].tolist(), ends[chosen].tolist(), keys[chosen].tolist(), single):
                for a in range(start, end, 1 if alone else SPAN):
                    piece = data[a : a + LENGTH] if alone else data[a : min(a + SPAN, end) + LENGTH - 1]
                    if alone and combine:
                        digest = xxhash.xxh3_128_digest(piece)
                        if smallest.get(digest, doc_id) < doc_id:
                            if known and known[-1][1] >= a:
                                known[-1][1] = a + LENGTH
                            else:
                                known.append([a, a + LENGTH])
                            continue
                        if len(smallest) >= REMEMBERED:
                            smallest.clear()
                        smallest[digest] = doc_id
                    out.append((xxhash.xxh3_64_intdigest(piece) - 2**63 if alone else key >> SIDES, doc_id, text_hash, a, piece))
            out += [(xxhash.xxh3_64_intdigest(data[a : a + LENGTH]) - 2**63 ^ doc_id, doc_id, text_hash, a, (end - a).to_bytes(4, "little")) for a, end in known]
            if len(out) > 20_000:
                yield pd.DataFrame(out, columns=["key", "doc_id", "text_hash", "start", "bytes"])
                out = []
        yield pd.DataFrame(out, columns=["key", "doc_id", "text_hash", "start", "bytes"])


def maximal_repeats(snippets: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length of each maximal repeat of LENGTH bytes or more, and its occurrences' snippets and places in them."""
    sizes = np.array([len(x) for x in snippets])
    begins = np.cumsum(sizes) - sizes
    # No byte of UTF-8 is 255: one more leaves 0 for what lies behind a snippet.
    joined = np.append(np.frombuffer(b"".join(snippets), np.uint8) + np.uint8(1), np.zeros(WIDTH, np.uint8))
    suffixes = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(snippets)), suffixes)
    place = np.arange(suffixes.sum()) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    at = begins[owner] + place
    before = np.where(place > 0, joined[at - 1], 0)
    # All suffixes of an interval begin with the same LENGTH bytes. Where those always follow the same byte,
    # the interval is no maximal repeat, so its suffixes needn't be sorted; nor need those of strings that come once.
    hashes, strings = _hashed(joined), np.zeros(len(at), np.uint64)
    for step in (*range(0, LENGTH - HASHED, HASHED), LENGTH - HASHED):
        strings = strings * _FACTORS[4] + hashes[at + step]
    string, different = pd.factorize(strings)
    usual = np.zeros(len(different), before.dtype)
    usual[string] = before
    several = np.bincount(string, minlength=len(different)) > 1
    several[several] = np.bincount(string, (before != usual[string]) | (before == 0), len(different))[several] > 0
    chosen = several[string]
    at, owner, place, before = at[chosen], owner[chosen], place[chosen], before[chosen]
    rows = np.lib.stride_tricks.sliding_window_view(joined, WIDTH)[at]
    left = sizes[owner] - place
    rows[np.arange(WIDTH) >= left[:, None]] = 0
    order = np.argsort(rows.view(f"S{WIDTH}").ravel(), kind="stable")
    rows, owner, place, left, before = rows[order], owner[order], place[order], left[order], before[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    common[common < LENGTH] = 0
    changes = np.cumsum(np.append(0, (before[1:] != before[:-1]) | (before[1:] == 0)))

    open_intervals: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), 0]):
        begin = i
        while open_intervals and open_intervals[-1][0] > length:
            depth, begin = open_intervals.pop()
            if changes[i] > changes[begin]:
                yield depth, owner[begin : i + 1], place[begin : i + 1]
        if length and (not open_intervals or open_intervals[-1][0] < length):
            open_intervals.append((length, begin))


OCCURRENCES = "repeat_id bigint, doc_id bigint, text_hash bigint, start bigint, end bigint, first_id bigint"
COVERED = "doc_id bigint, text_hash bigint, start bigint, end bigint"


def _scanned(batches: Iterator[pd.DataFrame], every: bool) -> Iterator[pd.DataFrame]:
    """Repeats in snippets that come sorted by key and document, batch by batch.

    Of a key that goes on in the next batch, only snippets with a string that no
    earlier document has are kept for it: a string of very many documents is
    held once. With ``every``, all occurrences are returned, else what repeats of
    documents with smaller ids cover of each snippet.
    """
    kept = None
    for batch in batches:
        lengths = batch["bytes"].map(len)
        if (known := batch[lengths < LENGTH]).size:
            end = known["start"] + known["bytes"].map(lambda length: int.from_bytes(length, "little"))
            yield known.assign(end=end)[["doc_id", "text_hash", "start", "end"]]
            batch = batch[lengths >= LENGTH]
        if not len(batch):
            continue
        rows = batch if kept is None else pd.concat([kept[kept["key"] == batch["key"].iloc[0]], batch], ignore_index=True)
        ids, hashes, starts = (rows[name].to_numpy() for name in ("doc_id", "text_hash", "start"))
        snippets = rows["bytes"].tolist()
        begins = np.cumsum([0, *(len(snippet) + 1 for snippet in snippets)])  # with a gap behind each snippet
        begun, lengths, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty((6, 0), np.int64)]
        for length, owner, place in maximal_repeats(snippets):
            docs = ids[owner]
            later = docs > docs.min()
            if later.any():
                begun.append((begins[owner] + place)[later])
                lengths.append(np.full(len(begun[-1]), length))
                if every:
                    start = starts[owner] + place
                    repeated = snippets[owner[0]][place[0] : place[0] + length]
                    found.append(np.array([np.full(len(docs), xxhash.xxh3_64_intdigest(repeated) - 2**63), docs, hashes[owner], start, start + length, np.full(len(docs), docs.min())]))
        begun, lengths = np.concatenate(begun), np.concatenate(lengths)

        def covered(ends: np.ndarray) -> np.ndarray:
            return np.cumsum(np.bincount(begun, minlength=begins[-1] + 1) - np.bincount(ends, minlength=begins[-1] + 1)) > 0

        if every:
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["repeat_id", "doc_id", "text_hash", "start", "end", "first_id"])
        else:
            inside = np.diff(covered(begun + lengths).astype(np.int8), prepend=0)
            start, end = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
            which = np.searchsorted(begins, start, side="right") - 1
            shift = starts[which] - begins[which]
            yield pd.DataFrame({"doc_id": ids[which], "text_hash": hashes[which], "start": start + shift, "end": end + shift})
        seen = np.add.reduceat(covered(begun + lengths - LENGTH + 1), begins[:-1], dtype=np.int64)
        new = seen < np.diff(begins) - LENGTH
        kept = rows[new & (rows["key"] == rows["key"].iloc[-1]).to_numpy()]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Occurrences of maximal repeats of 50 bytes or more in several documents.

    ``docs`` needs an integer ``doc_id`` and ``text``; rows without an id take no
    part. Returns ``repeat_id`` (a hash of the repeated bytes, the same for all
    occurrences), ``doc_id``, ``text_hash`` (0, or what tells texts of a repeated id apart),
    ``start`` and ``end`` in bytes of UTF-8, and ``first_id``, the smallest id of a
    document that has the passage. Documents whose whole text is that of a
    smaller id are left out: see ``whole_copies``. Of a passage in thousands of documents each string
    of 50 bytes is a repeat of its own.
    """
    texts = _identified(docs)
    found = _sorted_snippets(texts, whole_copies(texts), combine=False).mapInPandas(lambda rows: _scanned(rows, True), OCCURRENCES)
    return found.groupBy("repeat_id", "doc_id", "text_hash", "start", "end").agg(F.min("first_id").alias("first_id"))


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a ``text_hash`` that is only needed, and else 0, where an id has several texts."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    several = texts.groupBy("doc_id").agg(F.min("text_hash").alias("least"), F.max("text_hash").alias("most")).where("least < most")
    several = materialize(several.select("doc_id", F.lit(True).alias("several")), "ids-with-several-texts")
    return texts.join(several, "doc_id", "left").select("doc_id", F.when(F.col("several"), F.col("text_hash")).otherwise(0).alias("text_hash"), "text")


def _sorted_snippets(docs: DataFrame, copies: DataFrame, combine: bool = True) -> DataFrame:
    docs = docs.where("doc_id IS NOT NULL")
    keyed = docs.select("doc_id", F.explode(F.pandas_udf(_keys, "array<bigint>")("text")).alias("key"))
    least = F.shiftright("key", SIDES)
    shared = keyed.repartition(least).sortWithinPartitions("key").mapInPandas(_shared, "doc_id bigint, key bigint")
    # Of an id with several texts one may be a copy and another not, so all of them take part.
    only_copies = copies.where("text_hash = 0").select("doc_id").distinct().join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_anti")
    shared = materialize(shared, "shared-keys").withColumn("least", least)
    common = shared.groupBy("least").count().where(F.col("count") > COMMON).select("least", F.lit(True).alias("is_common"))
    wanted = (
        shared.join(only_copies, "doc_id", "left_anti")
        .join(materialize(common, "common-keys"), "least", "left")
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("is_common"), F.col("key"))).alias("common"))
    )
    columns = "key bigint, doc_id bigint, text_hash bigint, start int, bytes binary"
    snippets = docs.join(wanted, "doc_id").mapInPandas(lambda batches: _snippets(batches, combine), columns)
    return snippets.repartition("key").sortWithinPartitions("key", "doc_id")


def whole_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_bytes`` and ``first_id`` of texts of 50 bytes or more that a smaller id has too."""
    texts = docs.select("doc_id", "text_hash", F.octet_length("text").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256"))
    texts = materialize(texts.where(F.col("n_bytes") >= LENGTH), "text-digests")
    first = materialize(texts.groupBy("sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "first-texts")
    return materialize(texts.join(first, "sha256").where("doc_id > first_id").drop("sha256", "n"), "whole-copies")


def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spans in batches:
        for i in range(0, len(texts), 1000):
            rows = []
            for text, found in zip(texts.iloc[i : i + 1000], spans.iloc[i : i + 1000]):
                data = (text or "").encode()
                edges = np.zeros(len(data) + 2, np.int64)
                if found is not None and len(found):
                    np.add.at(edges, [span["start"] + 1 for span in found], 1)
                    np.add.at(edges, [span["end"] + 1 for span in found], -1)
                removed = np.cumsum(edges) > 0
                rows.append((int(removed.sum()), int((removed[1:] & ~removed[:-1]).sum()), np.frombuffer(data, np.uint8)[~removed[1:-1]].tobytes()))
            yield pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` without the passages of 50 bytes or more that a document with a smaller id has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed
    stretches) and ``kept``, the remaining bytes. Overlapping passages go as a
    whole, and all are found in the texts as given. Null counts as empty. A row
    without an id stays whole.
    """
    texts = _identified(docs)
    copies = whole_copies(texts)
    repeats = _sorted_snippets(texts, copies).mapInPandas(lambda rows: _scanned(rows, False), COVERED)
    copies = copies.select("doc_id", "text_hash", F.lit(0).cast("bigint").alias("start"), F.col("n_bytes").cast("bigint").alias("end"))
    spans = repeats.unionByName(copies).groupBy("doc_id").agg(F.collect_list(F.struct("text_hash", "start", "end")).alias("spans"))
    # Both joins take the same texts by the same id, so Spark moves them once.
    with_spans = texts.where("doc_id IS NOT NULL").join(spans, "doc_id", "left")
    joined = with_spans.unionByName(texts.where("doc_id IS NULL"), allowMissingColumns=True)
    joined = joined.withColumn("spans", F.expr("filter(spans, span -> span.text_hash = text_hash)"))
    cut = F.pandas_udf(_without, "n_removed bigint, n_spans bigint, kept binary")
    return joined.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), cut("text", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without passages that an earlier one has."""
    left = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
