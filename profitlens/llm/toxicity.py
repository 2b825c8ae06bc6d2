"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, 1 is toxic, 2 is severely toxic. One set of
weights over sparse features (words and beginnings of words) gives a text a
single position on a line, and two ordered thresholds on that line separate the
grades. The expected grade is the severity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize

#: Labelled documents of each class that a model is fitted on at most, and features that it has at most.
SAMPLE_ROWS = 4000
FEATURES = 2000
#: Lengths of the beginnings of words that are features: they catch a stem with any ending.
STEMS = (4, 5, 6)
#: A feature counts when this many labelled documents have it, and it is this many times likelier in toxic ones.
LEAST_DOCUMENTS, LEAST_ODDS = 4, 8.0
#: It must also be in more toxic documents than chance gives, by this many standard deviations.
LEAST_DEVIATIONS = 4.0
WORD = re.compile(r"\w+")
GRADES = 3


def features(text: str | None) -> set[str]:
    """Distinct words in lower case, and their beginnings marked with an asterisk."""
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{word[:n]}*" for word in words for n in STEMS if len(word) >= n}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class SeverityModel:
    """Weights shared by both thresholds; a text of no known feature is at position 0."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: tuple[float, float] = (4.0, 8.0)

    def above(self, text: str | None) -> np.ndarray:
        """Probabilities that the grade is above 0 and above 1."""
        position = sum(self.weights.get(name, 0.0) for name in features(text))
        return _sigmoid(position - np.array(self.thresholds))


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on at most ``sample_rows`` labelled documents of each class (``toxic`` 1 or 0).

    Labels only tell toxic from clean. Toxic examples get the higher grade where
    they have more typical features than the median toxic example. The sample is
    taken by the hash of the id, whatever the order of the files, and weighted
    back to the classes' true shares. Null and
    repeated labels and those without a document are ignored; without toxic
    examples every text is judged clean.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    labelled = dict(known.groupBy("toxic").count().collect())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(sample_rows)
    chosen = chosen.unionByName(known.where("toxic = 0").orderBy(*order).limit(sample_rows))
    named = F.pandas_udf(_all_features, "array<string>")
    # The sample is bounded by sample_rows, so every executor can hold its ids.
    sample = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", named("text").alias("names")), "toxicity-sample"
    )
    counts = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    odds = ((F.col("in_toxic") + 0.1) / (toxic + 0.1)) / ((F.col("in_clean") + 0.1) / (clean + 0.1))
    share = toxic / max(1, toxic + clean)
    documents = F.col("in_toxic") + F.col("in_clean")
    deviations = (F.col("in_toxic") - documents * share) / F.sqrt(documents * share * (1 - share) + 1e-9)
    terms = (
        sample.select("toxic", F.explode("names").alias("name"))
        .groupBy("name")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
        .where((F.col("in_toxic") >= LEAST_DOCUMENTS) & (odds >= LEAST_ODDS) & (deviations >= LEAST_DEVIATIONS))
        .orderBy(F.col("in_toxic").desc(), "name")
        .limit(FEATURES)
    )
    vocabulary = [row.name for row in terms.select("name").collect()]
    if not vocabulary:
        return SeverityModel()
    found = F.array_intersect("names", F.lit(vocabulary))
    rows = sample.select("doc_id", "toxic", found.alias("found")).orderBy("doc_id").collect()
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    place = {name: i for i, name in enumerate(vocabulary)}
    for i, row in enumerate(rows):
        x[i, [place[name] for name in row.found]] = 1
    is_toxic = np.array([row.toxic for row in rows])
    typical = x.sum(axis=1)
    grades = is_toxic * (1 + (typical > np.median(typical[is_toxic == 1])))
    shares = np.array([labelled.get(c, 0) / sum(labelled.values()) / max(1, (is_toxic == c).sum()) for c in (0, 1)])
    weights, thresholds = _ordinal(x, grades, shares[is_toxic] * len(rows))
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), thresholds)


def _ordinal(x: np.ndarray, grades: np.ndarray, counted: np.ndarray, steps: int = 400) -> tuple[np.ndarray, tuple[float, float]]:
    """Weights and ordered thresholds of greatest likelihood, each example ``counted`` so many times, with a slight pull of weights to zero (Adam steps)."""
    free = np.concatenate([np.zeros(x.shape[1]), [1.0, 0.5]])  # the first threshold, and the log of the gap to the next
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        gap = np.exp(free[-1])
        bounds = np.array([-np.inf, free[-2], free[-2] + gap, np.inf])
        position = x @ free[:-2].astype(np.float32)
        low, high = _sigmoid(bounds[grades] - position), _sigmoid(bounds[grades + 1] - position)
        low[grades == 0], high[grades == GRADES - 1] = 0, 1
        likelihood = np.maximum(high - low, 1e-9)
        by_low, by_high = -low * (1 - low) / likelihood * counted, high * (1 - high) / likelihood * counted
        by_first = by_high * (grades == 0) + by_low * (grades == 1)
        by_second = by_high * (grades == 1) + by_low * (grades == 2)
        gradient = np.concatenate([-x.T @ (by_low + by_high).astype(np.float32), [by_first.sum() + by_second.sum(), by_second.sum() * gap]])
        gradient = gradient / len(x) - 1e-4 * np.append(free[:-2], [0, 0])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        free += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return free[:-2], (float(free[-2]), float(free[-2] + np.exp(free[-1])))


def _all_features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([sorted(features(text)) for text in batch], dtype=object)


def severity(model: SeverityModel, text: Column) -> Column:
    """A struct of ``severity`` (the expected grade, 0 to 2) and ``toxic_probability`` of each whole text."""

    @F.pandas_udf("severity double, toxic_probability double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            above = np.array([model.above(text) for text in batch]).reshape(-1, 2)
            yield pd.DataFrame({"severity": above.sum(axis=1), "toxic_probability": above[:, 0]})

    return judge(text)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of all ``documents``; ``toxic`` where a grade above 0 is likelier than not. Null texts are clean."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    judged = docs.select("doc_id", severity(model, F.col("text")).alias("judged")).select("doc_id", "judged.*")
    return judged.withColumn("toxic", F.col("toxic_probability") >= 0.5)
