"""Corpus operators against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from profitlens.llm import byte_pairs, exact_dedup, fingerprints, mixing, near_dedup, quality, repeats, secrets, toxicity, url_filter

SCHEMA = "doc_id bigint, text string, source string, kept_id string, copies int, score double, quality int, toxic int"


def _sentence(rng, n):
    return " ".join("".join(rng.choice("aeinorstl") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def _rows():
    """Distinct, copied, nearly copied, sharing, empty, null and long texts; columns with names that operators use."""
    rng = random.Random(4)
    texts = [_sentence(rng, 120) for _ in range(12)]
    shared = _sentence(rng, 30)
    near = texts[0].split()
    near[60] = "changed"
    texts += [texts[1], texts[1].replace(" ", "  "), " ".join(near), f"{texts[2][:99]} {shared}", f"ü {shared} é", None, "", " \n", "one two", "one two", "x" * 30_000]
    return [(i, text, None if i % 5 == 0 else f"s{i % 3}", "x", 7, 0.5, None, None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("options", [{}, {"block_bytes": 64, "bucket_bits": 2}])
def test_exact_duplicates_are_those_of_equal_text(docs, rows, options):
    found = exact_dedup.exact_duplicates(docs, **options).collect()
    assert len(found) == len(rows)
    for row in found:
        same = [r[0] for r in rows if _normal(r[1]) == _normal(rows[row.doc_id][1])]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), row.doc_id == min(same))
        assert row.text_sha256 == hashlib.sha256(_normal(rows[row.doc_id][1]).encode()).hexdigest()


def test_repeated_rows_and_missing_ids_leave_one_of_each_text(spark):
    same = [(1, "a b"), (1, "a b"), (1, "c"), (None, "c"), (None, "d")]
    left = exact_dedup.without_exact_copies(spark.createDataFrame(same, "doc_id bigint, text string")).collect()
    assert sorted(map(str, left)) == sorted(["Row(doc_id=1, text='a b')", "Row(doc_id=1, text='c')", "Row(doc_id=None, text='d')"])


def test_near_duplicates_are_those_of_full_shingle_sets(docs, rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, block_shingles=150).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(rows))}
    assert group[14] == 0


def _changed(words, rng, n):
    words = list(words)
    for place in rng.sample(range(len(words)), n):
        words[place] = f"w{rng.random()}"
    return words


@pytest.mark.parametrize("steps", [False, True])
def test_large_families_are_linked_across_blocks(spark, steps):
    """Copies of one text, or a chain in which only neighbours are alike, in blocks of about three documents."""
    rng = random.Random(9)
    texts = [_sentence(rng, 120).split()]
    for i in range(40):
        texts.append(_changed(texts[-1] if steps else texts[0], rng, 2 if steps or i % 8 else 4))
    rng.shuffle(texts)
    sets = [{tuple(words[i : i + 5]) for i in range(116)} for words in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, block_shingles=350).collect()}
    assert found == dict(enumerate(group))


def test_a_family_of_copies_costs_in_proportion_to_its_size(spark, monkeypatch):
    rng = random.Random(2)
    first = _sentence(rng, 120).split()
    docs = spark.createDataFrame([(i, " ".join(_changed(first, rng, 1) if i else first)) for i in range(160)], "doc_id bigint, text string")
    sent, compared = [], near_dedup._compared

    def counted(docs, units, percent):
        sent[-1] += units.count()
        return compared(docs, units, percent)

    monkeypatch.setattr(near_dedup, "_compared", counted)
    for n in (80, 160):
        sent.append(0)
        assert near_dedup.near_duplicates(docs.where(F.col("doc_id") < n), block_shingles=1200).where("kept").count() == 1
    assert sent[1] < 2.3 * sent[0]


def _strings(text):
    data = (text or "").encode()
    return [data[s : s + 50] for s in range(len(data) - 49)]


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("common", [repeats.COMMON, 1])
def test_repeats_of_fifty_bytes_are_removed(docs, rows, monkeypatch, small_batches, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    first, expected = set(), {}
    for i, text, *_ in rows:
        data, strings = (text or "").encode(), _strings(text)
        gone = {s + k for s, x in enumerate(strings) if x in first for k in range(50)}
        expected[i] = (len(data), len(gone), len([k for k in gone if k - 1 not in gone]), bytes(b for k, b in enumerate(data) if k not in gone))
        first |= set(strings)
    found = repeats.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_texts_of_a_repeated_id_are_judged_apart(spark):
    rng = random.Random(8)
    a, b, c = (_sentence(rng, 25) for _ in range(3))
    texts = [(1, a), (2, a), (2, f"{b} {c}"), (2, f"{b} {c}"), (3, f"x {c}"), (None, a)]
    left = repeats.without_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in left)
    assert kept == sorted([(0, a), (1, a), (2, ""), (2, f"{b} {c}"), (2, f"{b} {c}"), (3, "x")])


def test_texts_with_only_short_phrases_in_common_are_not_moved(spark):
    rng = random.Random(21)
    phrases = [_sentence(rng, 9)[:28] for _ in range(10)]
    texts = [" ".join(f"{_sentence(rng, 12)} {phrase}" for phrase in phrases) + f" {_sentence(rng, 12)}" for _ in range(6)]  # made up for this test
    docs = repeats._identified(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert repeats._sorted_snippets(docs, repeats.whole_copies(docs)).count() == 0


@pytest.mark.parametrize("common", [repeats.COMMON, 1])
def test_repeated_passages_are_whole_groups(docs, rows, monkeypatch, small_batches, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    texts = [(r[1] or "").encode() for r in rows]
    found = repeats.repeated_passages(docs).collect()
    copies = [i for i, text in enumerate(texts) if len(text) >= 50 and text in texts[:i]]
    groups, covered = {}, set()
    for r in found:
        passage = texts[r.doc_id][r.start : r.end]
        assert len(passage) >= 50 and groups.setdefault(r.repeat_id, passage) == passage and r.first_id <= r.doc_id
        covered |= {(r.doc_id, r.start + k) for k in range(r.end - r.start - 49)}
    assert len(found) == len({(r.repeat_id, r.doc_id, r.start) for r in found})
    strings = {i: _strings(r[1]) for i, r in enumerate(rows) if i not in copies}
    shared = {(i, s) for i, own in strings.items() for s, x in enumerate(own) if any(x in strings[j] for j in strings if j != i)}
    assert shared and shared <= covered


def test_ids_are_those_of_the_tokenizer_library_and_decode():
    import tiktoken

    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["".join(rng.choice("aestrvlmd''  \n\té5٣!?漢😀") for _ in range(rng.randrange(40))) for _ in range(5000)] + ["", "ab" * 3000, " " * 999]
    for text, ids in zip(texts, pairs.encode(texts)):
        assert memoryview(ids).cast("I").tolist() == library.encode_ordinary(text)
        assert pairs.decode(ids, pairs.offsets(ids)) == text.encode()


def test_quality_and_toxicity_are_learnt(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 3 == 0
        text = _sentence(rng, 80)
        text = text.upper().replace(" ", "!! ") if bad else text
        rows.append((i, text + (" blorf grunk" if toxic else ""), int(not bad), int(toxic)))  # made-up insults
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    half = labels.where("doc_id < 200")
    scored = docs.where("doc_id >= 200").withColumn("score", quality.quality_score(quality.fit_quality(docs, half), F.col("text")))
    assert sum((r.score >= 0.7) == (r.doc_id % 4 != 0) for r in scored.collect()) >= 190
    judged = docs.where("doc_id >= 200").withColumn("j", toxicity.severity(toxicity.fit_severity(docs, half), F.col("text")))
    assert all((r.j.toxic_probability >= 0.5) == (r.doc_id % 3 == 0) for r in judged.collect())


def test_quality_is_learnt_from_all_of_a_long_text(spark):
    rng = random.Random(12)
    ends = {1: "careful measured reasoning with sources ", 0: "CLICK HERE!! free $$$ winner now >>> "}
    rows = [(i, _sentence(rng, 1700) + " " + ends[i % 2] * 200, i % 2) for i in range(60)]  # the first 9,000 characters tell nothing
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    score = quality.fit_quality(docs.drop("quality"), docs.drop("text")).scorer()
    assert score(ends[1] * 20) > 0.9 and score(ends[0] * 20) < 0.1


def test_toxicity_does_not_depend_on_the_size_of_the_sample(spark):
    rng = random.Random(14)
    toxic = [f"{_sentence(rng, 5)} {'vile' if i < 40 else ''}" for i in range(60)]
    clean = [f"{_sentence(rng, 5)} {'vile' if i < 10 else ''}" for i in range(900)]
    rows = [(i, text, int(i < 60)) for i, text in enumerate(toxic + clean)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    part, whole = (toxicity.fit_severity(docs.drop("toxic"), docs.drop("text"), n).above("so it is")[0] for n in (60, 1000))
    assert abs(part - whole) < 0.02


def test_sketches_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(2000)]
    table = spark.createDataFrame([(1, " ".join(words[:1500])), (1, " ".join(words[500:])), (2, None)], "g int, text string")
    sketched = fingerprints.with_sketches(table, sketch="text")
    a, b, empty = (r.sketch for r in sketched.orderBy("g", F.length("text"), "text").collect())
    assert empty == []
    pair = spark.createDataFrame([(a, b)], "a array<bigint>, b array<bigint>").select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
        fingerprints.distinct_shingles(F.col("a")), fingerprints.merged(F.col("a"), F.col("b")),
    ).first()
    assert abs(pair[0] - 0.5) < 0.2 and abs(pair[1] - 0.667) < 0.25 and abs(pair[2] - 1496) < 500
    assert [r.sketch for r in fingerprints.merge_sketches(sketched, "g").collect()] == [pair[3]]


def test_mixing_reaches_the_target_shares(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'same length' AS text", "IF(id % 10 = 0, 'small', 'large') AS source", "1 AS copies")
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0), ("absent", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = dict(mixed.groupBy("source").count().collect())
    assert all(abs(n - 10_000) < 600 for n in counts.values()) and mixed.columns == [*docs.columns, "copy_number"]


@pytest.mark.parametrize("rate", [0.01, 1.0, 30.0, 1_000_000.0])
def test_copies_follow_a_poisson_distribution(rate):
    begun = time.monotonic()
    (first, steps), = mixing._cumulative_poisson(pd.Series([rate])).itertuples(index=False)
    assert time.monotonic() - begun < 1
    share = np.diff(np.append(0, steps))
    counts = first + np.arange(len(steps))
    mean = (share * counts).sum()
    assert mean == pytest.approx(rate, rel=1e-6) and (share * (counts - mean) ** 2).sum() == pytest.approx(rate, rel=1e-4)
    assert steps[-1] == pytest.approx(1, abs=1e-7) and (first == 0 or steps[0] < 1e-12)


def test_a_long_host_has_no_more_keys_than_rules_have_labels(spark):
    url = "http://" + "a." * 5000 + "example.com/en/x"
    pages = spark.createDataFrame([(1, url), (2, None), (2, None)], "page_id int, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()] == [("example.com/en/", "block"), (None, "allow"), (None, "allow")]
    host, path = url_filter.host_and_path(F.col("url"))
    assert pages.select(F.size(url_filter.candidate_keys(host, path, [1, 4], 3)).alias("n")).first().n == 6


def test_few_keys_among_very_many_are_told_apart_by_the_first_filter(spark):
    keys = spark.range(200_000).selectExpr("concat('k', id) AS key")
    cascade = url_filter.BloomCascade(keys.where("key IN ('k1', 'k7')"), keys)
    assert {r.key for r in keys.where(cascade.contains(F.col("key"))).collect()} == {"k1", "k7"}
    assert keys.where(cascade.levels[0].passes(F.col("key"))).count() <= 6


def test_the_cascade_is_exact_and_the_longest_rule_wins(spark):
    keys = spark.range(20_000).selectExpr("concat('k', id) AS key")
    listed = F.expr("hash(key) % 20 = 0")
    cascade = url_filter.BloomCascade(keys.where(listed), keys)
    assert keys.where(cascade.contains(F.col("key")) != listed).isEmpty()
    urls = ["http://WWW.example.com/en/1?x", "https://example.com/en/", "http://a.net/es/x", "http://a.net", "//none", None, "x://com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = [(r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("www.example.com", "www.example.com/en/", "allow"), ("example.com", "example.com/en/", "block"), ("a.net", "net/es/", "block"),
        ("a.net", None, "allow"), ("", None, "allow"), ("", None, "allow"), ("com", "com/", "allow"),
    ]


def test_secrets_of_known_form_and_random_tokens_are_found(spark):
    rng = random.Random(8)
    token = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(60))  # made up for this test
    texts = [f"see {token} there", 'é API_KEY = "abcdefghijkl"', "AKIA" + "A1" * 8, "0123456789abcdef0", None, "password: short"]
    texts += [" ".join("".join(rng.choice("etaoinshr") for _ in range(60)) for _ in range(40)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert {i: spans for i, spans in found.items() if spans} == {
        0: [("random", 4, 64)], 1: [("assign", 2, 25)], 2: [("access", 0, 20)], 3: [("hex", 0, 17)],
    }


@pytest.mark.parametrize("length", [32, 40, 64, 128])
def test_long_random_tokens_are_found_in_prose(spark, length):
    rng = random.Random(length)
    token = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(length))  # made up for this test
    texts = [f"see {token} there", *(_sentence(rng, 300) for _ in range(60)), "the report-of-2024-for-all-regions is here"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found.where("size(spans) > 0").collect()}
    assert spans == {0: [("random", 4, 4 + length)]}


@pytest.mark.parametrize("before", ["AWS_SECRET_ACCESS_KEY=", "signature=", "https://host/a?sig=", "x=="])
def test_random_tokens_behind_an_equals_sign_are_found(spark, before):
    rng = random.Random(before)
    token = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))  # made up for this test
    texts = [f"see {before}{token} there", *(_sentence(rng, 300) for _ in range(60))]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).where("doc_id = 0").first()
    assert ("random", 4 + len(before), 44 + len(before)) in [tuple(s) for s in found.spans]


def test_known_forms_are_those_of_the_plain_patterns():
    rng = random.Random(9)
    plain = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
    ]
    parts = ["password", "api_key", "TOKEN", "=", ": ", "'", '"', "AKIA", "0a1b2c3d", "ABCD1234", " ", "é", ".", "=="]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        expected = [(kind, *m.span()) for kind, p, group, least in plain for m in p.finditer(text) if len(m[group]) >= least]
        assert secrets.known_spans(text) == expected, text


def test_random_tokens_of_letters_only_are_found(spark):
    rng = random.Random(2)
    tokens = ["".join(rng.choice(letters) for _ in range(40)) for letters in (string.ascii_letters, string.ascii_uppercase)]  # made up for this test
    texts = [*tokens, *(_sentence(rng, 300) for _ in range(200)), "INTERNATIONALIZATION of getElementsByClassName and state-of-the-art-methods"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id for r in found.where("size(spans) > 0").collect()} == {0, 1}


def test_no_rows_give_no_rows(nothing):
    for result in (
        exact_dedup.exact_duplicates(nothing), near_dedup.near_duplicates(nothing), repeats.without_repeats(nothing),
        secrets.find_secrets(nothing), mixing.mix_sources(nothing, mixing.flattened_weights(nothing)),
        nothing.select(quality.quality_score(quality.fit_quality(nothing, nothing), F.col("text"))),
        nothing.select(toxicity.severity(toxicity.fit_severity(nothing, nothing), F.col("text"))),
    ):
        assert result.count() == 0


def test_near_duplicates_leave_texts_outside_families_behind(spark, monkeypatch):
    rng = random.Random(12)
    text = _sentence(rng, 60)
    texts = [text, text + " end", *(_sentence(rng, 60) for _ in range(5))]  # made up for this test
    sent, compared = [], near_dedup._compared
    monkeypatch.setattr(near_dedup, "_compared", lambda docs, *rest: sent.append(docs.count()) or compared(docs, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert near_dedup.near_duplicates(docs).where("NOT kept").count() == 1
    assert sent == [2]


def test_only_strings_that_can_begin_a_maximal_repeat_are_sorted(monkeypatch):
    rng = np.random.default_rng(3)
    shared = bytes(rng.integers(97, 123, 70, dtype=np.uint8))  # made-up text
    snippets = [b"1" + shared + b"2", b"3" + shared + b"4", bytes(rng.integers(97, 123, 84, dtype=np.uint8))]
    sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda values, **options: sizes.append(len(values)) or argsort(values, **options))
    found = [(length, sorted(owner.tolist()), place.tolist()) for length, owner, place in repeats.maximal_repeats(snippets)]
    assert found == [(70, [0, 1], [1, 1])]
    assert sizes == [2]
