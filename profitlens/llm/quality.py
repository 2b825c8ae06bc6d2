"""Quality scores from compression with dictionaries of good and of bad text.

One zstandard dictionary is trained on text labelled good, another on text
labelled bad. A text that resembles the good examples gets smaller with the
first than with the second. The difference of both sizes, per byte of text, is
turned into the probability of a good label by a logistic curve.

Texts are compressed in short pieces: within a long text the compressor would
otherwise learn from the text itself and soon ignore its dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize

PIECE_BYTES = 512
DICTIONARY_BYTES = 112_640
#: Labelled rows of each class that a model is fitted on at most, and pieces of each that a dictionary is trained on.
SAMPLE_ROWS = 1500
TRAINING_PIECES = 16
#: A document counts as good from this score on.
GOOD_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def scorer(self):
        """A function from a text to its score; holds the compressors of one task."""
        with_good, with_bad = _compressor(self.good), _compressor(self.bad)

        def score(text: str | None) -> float:
            x = _difference(text, with_good, with_bad)
            return float(1 / (1 + np.exp(-np.clip(self.slope * x + self.intercept, -30, 30))))

        return score


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents of each class (``quality`` 1 or 0).

    The rows with the smallest hashes of their ids are taken, so the sample does
    not depend on file order. Half of them train the dictionaries, with pieces
    picked by hash from all over each text. The other half's whole texts give the
    curve, weighted back to the classes' true shares. Labels that are null,
    repeated or without a document are ignored. If a class has no example, each
    score is the share of good labels (0.5 without any labels).
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"])
    counts = dict(known.groupBy("quality").count().collect())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("quality = 1").orderBy(*order).limit(sample_rows)
    chosen = chosen.unionByName(known.where("quality = 0").orderBy(*order).limit(sample_rows))
    # The sample is bounded by sample_rows, so every executor can hold its ids.
    sample = docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(chosen), "doc_id")
    place = F.row_number().over(Window.partitionBy("quality").orderBy("doc_id", "text"))
    sample = materialize(sample.select("quality", "text", place.alias("place")), "quality-sample")
    total = sum(counts.values())
    share = (counts.get(1, 0) + 1) / (total + 2)
    sampled = dict(sample.groupBy("quality").count().collect())
    if min(sampled.get(0, 0), sampled.get(1, 0)) < 2:
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    picked = F.pandas_udf(_training_pieces, "array<binary>")
    training = sample.where("place % 2 = 1").select("quality", "place", picked("text").alias("pieces")).orderBy("place").collect()
    good, bad = (_dictionary([bytes(piece) for row in training if row.quality == quality for piece in row.pieces]) for quality in (1, 0))

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with_good, with_bad = _compressor(good), _compressor(bad)
        for batch in batches:
            yield pd.Series([_difference(text, with_good, with_bad) for text in batch], dtype="float64")

    held = sample.where("place % 2 = 0").select("quality", "place", difference("text").alias("x")).orderBy("quality", "place").collect()
    y = np.array([row.quality for row in held])
    weight = np.array([counts[quality] / total / (y == quality).sum() for quality in (0, 1)])[y]
    return QualityModel(good, bad, *_logistic(np.array([row.x for row in held]), y, weight * len(y)))


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _training_pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The pieces of each text with the smallest hashes."""
    for batch in batches:
        yield pd.Series([sorted(_pieces(text), key=xxhash.xxh3_64_intdigest)[:TRAINING_PIECES] for text in batch], dtype=object)


def _dictionary(pieces: list[bytes]) -> bytes:
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, pieces)) // 8))
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: they are the dictionary themselves
        return b"".join(pieces)[:size]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": 3, "write_content_size": False, "write_checksum": False}
    if not dictionary:
        return zstandard.ZstdCompressor(**options)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False, **options)


def _difference(text: str | None, with_good: zstandard.ZstdCompressor, with_bad: zstandard.ZstdCompressor) -> float:
    """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for an empty text."""
    pieces = _pieces(text)
    saved = sum(len(with_bad.compress(piece)) - len(with_good.compress(piece)) for piece in pieces)
    return saved / max(1, sum(map(len, pieces)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, by Newton steps with a slight pull towards zero."""
    scale = float(x.std()) or 1.0
    a = np.column_stack([x / scale, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (weight * (y - p)) - 0.1 * w
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def quality_score(model: QualityModel, text: Column) -> Column:
    """The score of each whole text, 0 to 1, higher for better; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for batch in batches:
            yield pd.Series([of(text) for text in batch], dtype="float64")

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def learnt_scores(docs: DataFrame, labels: DataFrame) -> Column:
    """Scores for ``docs``, learnt from the labels that are not held out."""
    return quality_score(fit_quality(docs, labels.where(~is_held_out(F.col("doc_id")))), F.col("text"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``; ``predicted`` is 1 where a document counts as good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), learnt_scores(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
