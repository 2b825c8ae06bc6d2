"""The corpus pipeline on documents made up for this test: every stage decides, and keeps what it should."""

from __future__ import annotations

import random

import corpus_pipeline
from profitlens.operators.workspace import materialize
from tests.llm.test_corpus_operators import _sentence


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(3)
    texts = {i: _sentence(rng, 90) for i in range(400)}
    bad = {i for i in texts if i % 4 == 0}
    for i in bad:
        texts[i] = texts[i].upper().replace(" ", "!! ")
    exact = {1000 + i: i for i in range(1, 400, 40)}
    near = {2000 + i: i for i in range(2, 400, 40)}
    texts |= {copy: f"{texts[i][:9]}{texts[i][9:].replace(' ', '  ')}" for copy, i in exact.items()}
    texts |= {copy: " ".join([*texts[i].split()[:-1], "changed"]) for copy, i in near.items()}
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i not in bad), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    docs, ids = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, scratch_dir), "pipeline-test")
        ids[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        assert name == "tokens" or docs.columns == documents.columns
    assert len(ids["quality"] & bad) <= 5 and len(set(texts) - bad - ids["quality"]) <= 15
    assert ids["quality"] - ids["exact copies"] == {copy for copy, i in exact.items() if {copy, i} <= ids["quality"]}
    assert ids["exact copies"] - ids["near copies"] == {copy for copy, i in near.items() if {copy, i} <= ids["exact copies"]}
    assert ids["tokens"] == ids["mixing"] <= ids["near copies"]
    assert docs.where("NOT decodes OR n_tokens = 0").isEmpty()


def test_near_copies_are_dropped_from_four_fifths_on(spark, scratch_dir):
    rng = random.Random(6)
    texts = {i: _sentence(rng, 94) for i in range(60)}  # 90 shingles
    for i in range(20):  # the last words are changed: 80 of 100 shingles stay common, or 79 of 101
        texts[100 + i] = " ".join([*texts[i].split()[:-10], *(f"new{i}x{k}" for k in range(10))])
        texts[200 + i] = " ".join([*texts[20 + i].split()[:-11], *(f"new{i}x{k}" for k in range(11))])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    kept = {row.doc_id for row in corpus_pipeline.drop_near_copies(spark, docs, scratch_dir).collect()}
    assert set(texts) - kept == {100 + i for i in range(20)}
