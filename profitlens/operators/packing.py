"""Many texts as one, for the way between machines.

Spark pads each value of a row to 8 bytes, and each text has 8 more for its place and length. In rows of many short
texts that is a large part of what a shuffle writes, even compressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PACKED, _TEXTS = "_packed", "texts"
_ESCAPE, _BETWEEN = "\x01", "\x02"
_NULL = _ESCAPE + "n"


def _escaped(name: str) -> Column:
    text = F.replace(F.replace(F.col(name), F.lit(_ESCAPE), F.lit(_ESCAPE + "e")), F.lit(_BETWEEN), F.lit(_ESCAPE + "b"))
    return F.coalesce(text, F.lit(_NULL))


def _restored(text: Column) -> Column:
    return F.replace(F.replace(F.nullif(text, F.lit(_NULL)), F.lit(_ESCAPE + "b"), F.lit(_BETWEEN)), F.lit(_ESCAPE + "e"), F.lit(_ESCAPE))


def _texts_in(df: DataFrame) -> dict[str, list[str]]:
    """The packed columns of ``df``, each with the names of its texts."""
    return {f.name: f.metadata[_TEXTS] for f in df.schema if _TEXTS in f.metadata}


def unpacked_columns(df: DataFrame) -> list[str]:
    """Names of the columns of ``df`` once all are unpacked."""
    packages = _texts_in(df)
    return [name for c in df.columns for name in packages.get(c, [c])]


def packed(df: DataFrame, keep: list[str], name: str = _PACKED) -> DataFrame:
    """``df`` with its texts, except those in ``keep`` and those with a collation, in one column; see ``unpacked``.

    Columns that are packed already join the others as they are.
    """
    texts = [f.name for f in df.schema if f.name not in keep and f.dataType == T.StringType()]
    if len(texts) < 2:
        return df
    packages = _texts_in(df)
    together = F.concat_ws(_BETWEEN, *[F.col(c) if c in packages else _escaped(c) for c in texts])
    names = [text for c in texts for text in packages.get(c, [c])]
    return df.select(*[c for c in df.columns if c not in texts], together.alias(name, metadata={_TEXTS: names}))


def unpacked(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``df`` with all packed texts in columns of their own, the given ``columns`` last and in that order."""
    packages = _texts_in(df)
    if not packages:
        return df
    columns = columns or unpacked_columns(df)
    others = [c for c in df.columns if c not in packages]
    values = df.select(*others, *[F.split(c, _BETWEEN, -1).alias(c) for c in packages])
    found = {text: _restored(F.col(c)[i]).alias(text) for c, texts in packages.items() for i, text in enumerate(texts)}
    return values.select(*[c for c in others if c not in columns], *[found.get(c, F.col(c)) for c in columns])
