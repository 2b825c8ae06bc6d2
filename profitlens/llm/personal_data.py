"""Personal data in text: patterns propose, check digits confirm, nearby words decide.

Each kind has a pattern, a test of what it matched, a score that a confirmed
match has by itself, and words that make it likelier when they stand close by.
Kinds with a clear form (addresses, cards, account numbers) are certain enough
alone. Numbers that could be anything, such as a telephone number without
country code, are reported only beside a word that says what they are.

The patterns are possessive and start only where a run of their characters
starts, so a text of any length is read in time proportional to it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Score from which on a match is reported, and what a nearby word of its kind adds.
REPORTED, NEARBY = 0.5, 0.3
#: How far nearby words may be from a match, in characters.
NEAR = 40


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of payment cards for the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an international bank account number without spaces has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_card(found: str) -> bool:
    digits = _digits(found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_address(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_social_security(found: str) -> bool:
    area, group, serial = found.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found by their host: the name before it reaches back to the last address at most."""
    end = 0
    at = text.find("@")
    while at >= 0:
        host = _HOST.match(text, at)
        start = at
        while host and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            end = host.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """International account numbers; words in capitals behind one are left out by the check digits."""
    for match in _ACCOUNT.finditer(text):
        for end in range(match.end(), match.start() + 14, -1):
            whole = text[end - 1] != " " and not text[end : end + 1].isalnum()
            if whole and passes_mod_97(match.string[match.start() : end].replace(" ", "")):
                yield match.start(), end
                break


def _matches(pattern: str, confirmed: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text) if confirmed(match[0]))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how to find confirmed matches, their score alone, and words that support them."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    words: re.Pattern


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE)


_PHONE_WORDS = _words("phone", "telephone", "tel", "call", "mobile", "cell", "fax", "telefon", "teléfono", "téléphone")
#: In the order of the result. The first four are reported wherever they are confirmed.
KINDS = [
    Kind("email", _emails, 0.9, _words("mail", "e-?mail", "contact", "correo", "courriel")),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address), 0.6, _words("ip", "host", "server", "address")),
    Kind("card", _matches(r"[0-9](?:[\x20-]?[0-9]){12,}+", _is_card), 0.7, _words("card", "visa", "mastercard", "credit", "karte", "tarjeta", "carte")),
    Kind("phone", _matches(r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(_digits(found)) <= 15), 0.7, _PHONE_WORDS),
    Kind("account", _accounts, 0.9, _words("iban", "account", "konto", "cuenta", "compte")),
    Kind("social", _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _is_social_security), 0.3, _words("ssn", r"social\x20security")),
    Kind("local_phone", _matches(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", bool), 0.3, _PHONE_WORDS),
]
#: Kinds that need no support.
PLAIN = [kind.name for kind in KINDS[:4]]


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (in characters, exclusive) and score of each find, by kind and then start.

    Within a kind finds never overlap, and the further kinds leave out what one of the first four has.
    """
    found: list[tuple[str, int, int, float]] = []
    taken = bytearray(len(text))
    for kind in KINDS:
        for start, end in kind.find(text):
            near = text[max(start - NEAR, 0) : start], text[end : end + NEAR]
            score = min(kind.score + NEARBY * any(map(kind.words.search, near)), 1.0)
            if score >= REPORTED and (kind.name in PLAIN or not any(taken[start:end])):
                found.append((kind.name, start, end, score))
                taken[start:end] = bytes([1]) * (end - start)
    return found


def _scan(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end", "score")
    return pd.Series([[dict(zip(names, span)) for span in personal_spans(text or "")] for text in texts], dtype=object)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs``: an array of kind, start, end and score.

    Kinds come in the order of ``KINDS``, spans of a kind by start. Positions count
    characters, ends are exclusive. Null counts as the empty text, which has no
    spans. Rows are judged one by one, so repeated rows give repeated results.
    """
    scan = F.pandas_udf(_scan, "array<struct<kind:string,start:int,end:int,score:double>>")
    return docs.select("doc_id", scan("text").alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts and a digest of plain kinds, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain = F.filter("spans", lambda s: s.kind.isin(PLAIN))
    # The one-row explode has each text scanned once for all columns below.
    found = found.select("doc_id", F.explode(F.array("spans")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, PLAIN),
        F.sha2(_joined(plain).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
