"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

A text is first cut into slices (words with their leading space, numbers,
punctuation, white space, English contractions), then byte pairs are merged
within each slice, lowest rank first.

The cuts are found for many texts at once and without matching a pattern: each
character is a function from the state of an eight-state scanner to its next
state. Functions compose associatively, so numpy computes all running
compositions column by column. They are few enough to be numbered, which makes
a composition one table lookup.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters that are scanned together, and slices whose tokens are remembered, at most.
SCAN_CHARS = 500_000
REMEMBERED = 300_000
#: Rows that a task returns together.
PART_ROWS = 200
#: Bytes from which on a slice is merged with a heap.
LONG_SLICE = 128
NO_RANK = 1 << 40

# What the scanner has open: nothing, letters, digits, other characters, white
# space, a space that joins what follows, and one or two letters of a contraction.
NOTHING, LETTERS, DIGITS, OTHERS, SPACES, JOINING, ONE_LEFT, TWO_LEFT = range(8)
# Kinds of characters. SPACE_IN_RUN has white space or the end behind it;
# LAST_SPACE and JOINING_SPACE (a plain space) have something else behind them.
LETTER, DIGIT, OTHER, SPACE_IN_RUN, JOINING_SPACE, LAST_SPACE, SHORT_FORM, LONG_FORM, TEXT_END = range(9)


def _scanner() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a slice starts, by kind of character and state."""
    after, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, state in ((LETTER, LETTERS), (DIGIT, DIGITS), (OTHER, OTHERS)):
        after[kind] = state
        starts[kind, [state, JOINING]] = False
    after[LETTER, [ONE_LEFT, TWO_LEFT]] = NOTHING, ONE_LEFT
    starts[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    after[SPACE_IN_RUN] = SPACES
    starts[SPACE_IN_RUN, SPACES] = False
    after[JOINING_SPACE] = JOINING
    for kind, state in ((SHORT_FORM, ONE_LEFT), (LONG_FORM, TWO_LEFT)):
        after[kind] = state
        after[kind, [OTHERS, JOINING]] = OTHERS
        starts[kind, [OTHERS, JOINING]] = False
    return after, starts


def _compositions(functions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that ``functions`` compose to, and the number of 'first i, then j' by i and j."""
    known = {tuple(range(8)): 0}
    for f in functions:
        known.setdefault(tuple(f.tolist()), len(known))
    size = 0
    while size < len(known):
        size = len(known)
        for f in list(known):
            for g in functions.tolist():
                known.setdefault(tuple(g[x] for x in f), len(known))
    every = np.array(list(known), np.uint8)
    then = np.array([[known[tuple(g[f].tolist())] for g in every] for f in every], np.uint8)
    return every, then


AFTER, STARTS = _scanner()
FUNCTIONS, THEN = _compositions(AFTER)
NUMBER_OF_KIND = np.array([(FUNCTIONS == f).all(axis=1).argmax() for f in AFTER], np.uint8)


def _running(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """For each position, the number of the composition of all functions up to it."""
    n = len(functions)
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = THEN[out[i - 1], out[i]]
        return out
    rows = -(-n // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = THEN[grid[i - 1], grid[i]]
    before = np.concatenate([np.zeros(1, np.uint8), _running(grid[-1])[:-1]])
    return THEN[before[None, :], grid].T.reshape(-1)[:n]


@lru_cache(1)
def _character_classes() -> np.ndarray:
    """LETTER, DIGIT, SPACE_IN_RUN (any white space) or OTHER by code point.

    Asked of the tokenizer library itself, so that both follow the same version of Unicode.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    single = {bytes([i]): i for i in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE_IN_RUN, r"\s")):
        only = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = bytes(only.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def slice_starts(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts joined, each followed by a line feed, and where slices start; each line feed starts one."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _character_classes()[codes]
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    kinds[ends] = TEXT_END
    following = np.append(kinds[1:], TEXT_END)
    last = (kinds == SPACE_IN_RUN) & (following != SPACE_IN_RUN) & (following != TEXT_END)
    kinds[last] = np.where(codes[last] == ord(" "), JOINING_SPACE, LAST_SPACE)
    quotes = np.flatnonzero(codes == ord("'"))
    second, third = codes[np.minimum(quotes + 1, len(codes) - 1)], codes[np.minimum(quotes + 2, len(codes) - 1)]
    kinds[quotes[np.isin(second, [ord(c) for c in "stmd"])]] = SHORT_FORM
    for form in ("re", "ve", "ll"):
        kinds[quotes[(second == ord(form[0])) & (third == ord(form[1]))]] = LONG_FORM
    running = _running(NUMBER_OF_KIND[kinds])
    before = np.concatenate([[NOTHING], FUNCTIONS[running[:-1], NOTHING]])
    return joined, np.flatnonzero(STARTS[kinds, before])


class BytePairs(dict):
    """Tokens of slices, as packed little-endian 32-bit ids; merges a slice when first asked for it."""

    def __init__(self, rank_lines: bytes) -> None:
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.positions = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.ranks:
            ids = [self.ranks[data]]
        else:
            ids = self._merged(data) if len(data) < LONG_SLICE else self._merged_long(data)
        packed = pack("<%dI" % len(ids), *ids)
        if len(self) < REMEMBERED and len(data) < LONG_SLICE:  # common slices come early, and stay
            self[piece] = packed
        return packed

    def _merged(self, piece: bytes) -> list[int]:
        """Ids after merging the adjacent parts of lowest rank, leftmost first, until no pair has a rank."""
        rank = self.ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], NO_RANK) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) != NO_RANK:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NO_RANK)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NO_RANK)
        return [self.ranks[part] for part in parts]

    def _merged_long(self, piece: bytes) -> list[int]:
        """The same for a long slice, with a heap of pairs: its time stays near the slice's length."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts here; 0: merged away
        pairs = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i : i + 2]) in ranks]
        heapq.heapify(pairs)
        while pairs:
            _, start, stop = heapq.heappop(pairs)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            for left, right in ((before[start], stop), (start, end[stop] if stop < n else 0)):
                if left >= 0 and right and (rank := ranks.get(piece[left:right])) is not None:
                    heapq.heappush(pairs, (rank, left, right))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start : end[start]]])
            start = end[start]
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        group: list[str] = []
        for text in texts:
            if group and sum(map(len, group)) + len(text) > SCAN_CHARS or len(group) >= 1000:
                yield from self._encode_together(group)
                group = []
            group.append(text)
        if group:
            yield from self._encode_together(group)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        joined, starts = slice_starts(texts)
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        first = 0
        for last in np.searchsorted(starts, ends).tolist():
            cuts = starts[first : last + 1].tolist()
            yield b"".join([self[joined[a:b]] for a, b in zip(cuts, cuts[1:])])
            first = last + 1

    def offsets(self, ids: bytes) -> bytes:
        """Where each token ends in the text's bytes, packed as 32-bit integers."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of the tokens, each copied to its place."""
        tokens, ends = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        parts = []
        for i in range(0, len(tokens), SCAN_CHARS):
            some, stop = tokens[i : i + SCAN_CHARS], ends[i : i + SCAN_CHARS]
            lengths = self.lengths[some]
            start = stop - lengths
            shift = np.repeat(self.positions[some] - start, lengths)
            parts.append(self.bytes[np.arange(start[0], stop[-1]) + shift].tobytes())
        return b"".join(parts)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder`` (the environment's ``TOKENIZER_DIR`` if not given), read where this runs."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(1)
def _loaded(rank_lines: bytes) -> BytePairs:
    return BytePairs(rank_lines)


def _parts(batches: Iterator) -> Iterator:
    """Batches in parts of a few rows, so that results, larger than texts, leave a task early."""
    for batch in batches:
        for i in range(0, len(batch), PART_ROWS):
            yield batch.iloc[i : i + PART_ROWS]


def encode_text(rank_lines: bytes, text: Column, decoded: bool = False) -> Column:
    """A struct of ``ids`` (packed 32-bit) and ``offsets`` (packed 32-bit token ends) of each whole text.

    Special tokens are ordinary text. Null counts as the empty text, which has no ids.
    With ``decoded``, the bytes that the ids decode to are a third field: one Python
    worker then does both, and holds the vocabulary once.
    """

    @F.pandas_udf("ids binary, offsets binary" + ", decoded binary" * decoded)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = _loaded(rank_lines)
        for part in _parts(batches):
            ids = list(pairs.encode([text or "" for text in part]))
            offsets = [pairs.offsets(x) for x in ids]
            columns = {"ids": ids, "offsets": offsets}
            if decoded:
                columns["decoded"] = [pairs.decode(i, o) for i, o in zip(ids, offsets)]
            yield pd.DataFrame(columns, dtype=object)

    return encode(text)


def decode_ids(rank_lines: bytes, encoded: Column) -> Column:
    """The bytes of each text from the struct that ``encode_text`` gives."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        pairs = _loaded(rank_lines)
        for part in _parts(batches):
            yield pd.Series([pairs.decode(i, o) for i, o in zip(part["ids"], part["offsets"])], dtype=object)

    return decode(encoded)


def token_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the ids and of the text decoded from them, for each row."""
    encoded = docs.select("doc_id", encode_text(rank_lines, F.col("text"), decoded=True).alias("encoded"))
    return encoded.select(
        "doc_id",
        (F.length("encoded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` encoded and decoded again."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks())
