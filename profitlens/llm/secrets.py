"""Secrets in text: known forms, and tokens that look random.

Three patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings. For other tokens an encoding is inferred (hexadecimal, base
32 or base 64) and a battery of tests asks whether its symbols look drawn at
random: chi-squared for a uniform use of the alphabet, runs above and below its
middle, and correlation of neighbours.

What passes for random depends on length and on the use of capitals, so each
token is compared with ordinary language of its length. The words of each text
are joined without spaces and cut into strings, for every class of length anew
and every other string in capitals. A token's p-value is the share of strings of
its class that look as random. Tokens are then reported with a bounded expected
share of false discoveries, over all classes together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize

#: Kind, pattern, the group that must have a least length, and that length. The first is in either case.
ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = [
    ("assign", re.compile(ASSIGNED, re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
#: Cheaper patterns with the same matches of sufficient length.
LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
#: Random letters nearly always have a capital after another letter; ordinary words, also with hyphens, have none.
UNLIKE_WORDS = re.compile(r"[0-9]|[A-Za-z][A-Z]")
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]*(?![A-Za-z0-9+/_=-])")
#: Alphabets in the order of their values; the first that has all of a token's symbols is its encoding.
ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
]
#: Shortest length of each class of length.
LENGTHS = [16, 20, 24, 32, 40, 64, 128]
#: Expected share of false discoveries among reported tokens.
FALSE_SHARE = 0.01
#: Steps into which the battery's result is divided.
STEPS = 120
CELLS = 2 * len(LENGTHS) * STEPS


def _places() -> np.ndarray:
    """Where each symbol stands in each alphabet, between 0 and 1; negative where it is missing."""
    table = np.full((len(ALPHABETS), 128), -1.0)
    for i, alphabet in enumerate(ALPHABETS):
        table[i, [ord(c) for c in alphabet]] = (np.arange(len(alphabet)) + 0.5) / len(alphabet)
    table[-1, [ord("-"), ord("_")]] = table[-1, [ord("+"), ord("/")]]  # the same values in URLs
    return table


PLACES = _places()
#: A bit for each alphabet that has the symbol, and the first alphabet of each set of bits.
HAVING = ((PLACES >= 0) << np.arange(len(ALPHABETS))[:, None]).sum(axis=0).astype(np.uint8)
FIRST = np.array([(bits & -bits).bit_length() - 1 for bits in range(1 << len(ALPHABETS))])
#: Alphabets whose letters are all capitals.
CAPITALS = np.array([alphabet.isupper() for alphabet in ALPHABETS])
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _cells(codes: np.ndarray, n: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The cell of each of the strings of lengths ``n`` that stand one after another in ``codes``.

    A cell numbers the use of capitals, a class of length, and how far the string
    is from random symbols: Fisher's sum of the three tests' log p-values, in steps from 0.
    """
    if not len(n):
        return np.empty(0, np.int64)
    begin = np.cumsum(n) - n
    encoding = FIRST[np.bitwise_and.reduceat(HAVING[codes], begin)]
    place = PLACES.ravel()[np.repeat(encoding * 128, n) + codes]

    quarter = np.repeat(np.arange(len(n)) * 4, n) + (place * 4).astype(np.int64)
    quarters = np.bincount(quarter, minlength=4 * len(n)).reshape(-1, 4).T
    chi = ((quarters - n / 4) ** 2 / (n / 4)).sum(axis=0)
    uniform = _erfc(np.sqrt(chi / 2)).astype(float) + np.sqrt(2 * chi / np.pi) * np.exp(-chi / 2)

    inner = np.ones(len(codes), bool)
    inner[begin] = False
    high = place > 0.5
    turns = np.add.reduceat(inner & (high != np.roll(high, 1)), begin, dtype=float)
    runs = np.abs(turns - (n - 1) / 2) / np.sqrt((n - 1) / 4)
    centred = place - 0.5
    serial = np.abs(np.add.reduceat(np.where(inner, centred * np.roll(centred, 1), 0), begin)) * 12 / np.sqrt(n - 1)

    p = np.array([uniform, _erfc(runs / math.sqrt(2)).astype(float), _erfc(serial / math.sqrt(2)).astype(float)])
    steps = np.minimum(-np.log(np.maximum(p, 1e-12)).sum(axis=0) * 4, STEPS - 1).astype(np.int64)
    return (CAPITALS[encoding] * len(LENGTHS) + classes) * STEPS + steps


def _token_cells(tokens: list[str]) -> np.ndarray:
    n = np.array([len(token) for token in tokens], np.int64)
    codes = np.frombuffer("".join(tokens).encode("ascii"), np.uint8)
    return _cells(codes, n, np.searchsorted(LENGTHS, n, side="right") - 1)


def _ordinary_cells(texts: list[str]) -> np.ndarray:
    """How many strings of ordinary language are in each cell.

    A text's words are gone through from the start again to fill its last strings,
    so short texts count in every class too.
    """
    joined = [np.frombuffer("".join(WORD.findall(text)).encode("ascii"), np.uint8) for text in texts]
    joined = [codes for codes in joined if len(codes) >= LENGTHS[0]]
    counts = np.zeros(CELLS, np.int64)
    for i, length in enumerate(LENGTHS if joined else []):
        pairs = np.concatenate([np.resize(codes, -(-len(codes) // (2 * length)) * 2 * length) for codes in joined])
        pairs = pairs.reshape(-1, 2, length)
        pairs[:, 1] &= 0xDF  # capitals
        counts += np.bincount(_cells(pairs.ravel(), np.full(2 * len(pairs), length), i), minlength=CELLS)
    return counts


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, exclusive) of known forms, leftmost and without overlap in each kind."""
    found = []
    for kind, pattern, group, least in KNOWN:
        for match in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((kind, match.start(), match.end()))
    return found


SCANNED = "known array<struct<kind:string,start:int,end:int>>, tokens array<struct<start:int,end:int,cell:int>>, ordinary array<struct<cell:int,n:bigint>>"


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 500):
            yield _scan_together([text or "" for text in batch.iloc[i : i + 500]])


def _scan_together(texts: list[str]) -> pd.DataFrame:
    """Known forms, other tokens that are unlike words, and counts of ordinary strings by cell.

    Only the sum of the counts over all rows matters, so the first row has those of all ``texts``.
    """
    known = [known_spans(text) for text in texts]
    tokens = [[] for _ in texts]
    matches = []
    for i, text in enumerate(texts):
        for match in TOKEN.finditer(text):
            if UNLIKE_WORDS.search(match[0]) and any(map(str.isalpha, match[0])):
                if not any(start < match.end() and match.start() < end for _, start, end in known[i]):
                    matches.append((i, match))
    for (i, match), cell in zip(matches, _token_cells([match[0] for _, match in matches]).tolist()):
        tokens[i].append({"start": match.start(), "end": match.end(), "cell": cell})
    counts = _ordinary_cells(texts)
    ordinary = [[{"cell": cell, "n": counts[cell]} for cell in np.flatnonzero(counts).tolist()]] + [[]] * (len(texts) - 1)
    spans = [[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in known]
    return pd.DataFrame({"known": spans, "tokens": tokens, "ordinary": ordinary})


def _reported_cells(scanned: DataFrame, false_share: float) -> list[int]:
    """Cells whose tokens are reported (Benjamini and Hochberg's rule over all tokens of the corpus)."""
    counts = []
    for cell, n in ((F.explode("ordinary"), "cell.n"), (F.explode("tokens"), F.lit(1))):
        count = np.zeros(CELLS)
        for row in scanned.select(cell.alias("cell")).groupBy("cell.cell").agg(F.sum(n).alias("n")).collect():  # a row for each cell at most
            count[row["cell"]] = row["n"]
        counts.append(count.reshape(-1, STEPS))
    ordinary, tokens = counts
    p = ((np.cumsum(ordinary, axis=1) + 1) / (ordinary.sum(axis=1, keepdims=True) + 1)).ravel()
    order = np.argsort(p, kind="stable")
    found = np.cumsum(tokens.ravel()[order])
    good = np.flatnonzero((found > 0) & (p[order] * tokens.sum() <= false_share * found))
    return np.flatnonzero(p <= p[order[good[-1]]]).tolist() if len(good) else []


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs``: an array of kind, start and end, by start and then kind.

    Kinds are assign, access, hex and random. Positions count characters, ends are
    exclusive. Null counts as the empty text, which has no spans. Without
    ordinary words to compare with, no token is reported as random.
    """
    scan = F.pandas_udf(_scan, SCANNED)
    scanned = materialize(docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*"), "secret-scan")
    reported = F.lit(_reported_cells(scanned, false_share) or [-1])
    random = F.transform(
        F.filter("tokens", lambda token: F.array_contains(reported, token.cell)),
        lambda token: F.struct(F.lit("random").alias("kind"), token.start.alias("start"), token.end.alias("end")),
    )
    order = F.array(*(F.lit(kind) for kind in ("assign", "access", "hex", "random")))
    keyed = F.transform(F.concat("known", random), lambda s: F.struct(s.start, F.array_position(order, s.kind), s.kind, s.end))
    ordered = F.transform(F.sort_array(keyed), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return scanned.select("doc_id", ordered.alias("spans"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts of known forms, a digest of their places, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    known = F.filter("spans", lambda s: s.kind != "random")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
