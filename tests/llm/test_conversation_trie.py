"""The tree of conversations against one built turn by turn, on chats made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from profitlens.llm import conversation_trie as ct

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth int"


def _expected(turns, ids):
    talks = {i: [] for i in ids if i is not None}
    for i, _, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        if i is not None:
            talks[i].append((role or "", text or ""))
    members = defaultdict(list)
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(i)
    out = []
    for node, of in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = lambda m: [x for x in members if len(x) == len(m) + 1 and x[:-1] == m]
        ends = ",".join(map(str, sorted(i for i in of if len(talks[i]) == len(node))))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        out.append((
            min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children(node)),
            sum(not children(m) for m in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=lambda r: r[:2])


def _found(spark, turns, ids):
    rows = spark.createDataFrame([(*r, "x", 9) for r in turns], SCHEMA).repartition(3)
    nodes = ct.prefix_trie(rows, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    return sorted(map(tuple, nodes.collect()), key=lambda r: r[:2])


def _talks(n, seed):
    rng = random.Random(seed)
    turns = []
    for i in range(n):
        first = None if i % 9 == 0 else 0
        lines = [("user", "hello there"), *((rng.choice(["user", "bot", None]), rng.choice(["a b", "a", " ", None, "é  ü\tx"])) for _ in range(rng.randrange(5)))]
        turns += [(i * 7 % n, first if k == 0 else k, *line) for k, line in enumerate(lines[i % 5 == 0 :])]
    return turns


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nodes_are_those_of_a_tree_built_turn_by_turn(spark, seed):
    turns = _talks(80, seed)
    ids = [r[0] for r in turns] + [500, 501, 502, 502, None]
    assert _found(spark, turns + [(None, 1, "user", "lost")], ids) == _expected(turns, ids)


def test_roles_and_texts_are_told_apart(spark):
    turns = [(1, 0, "us", "er"), (2, 0, "user", ""), (3, 0, "", "user"), (4, 0, None, "user")]
    found = _found(spark, turns, [1, 2, 3, 4])
    assert found == _expected(turns, [1, 2, 3, 4]) and len(found) == 4


def test_repeated_turns_stay_and_nothing_gives_nothing(spark):
    assert _found(spark, [], []) == []
    turns = [(1, 0, "user", "a b")] * 3 + [(2, 0, "user", "a b")]
    assert _found(spark, turns, [1, 2]) == _expected(turns, [1, 2])


def test_one_long_conversation(spark):
    turns = [(1, k, "user", "word " * 3) for k in range(30_000)]
    found = _found(spark, turns, [1])
    assert len(found) == 30_001 and all(r[6] == 0 and r[5] == 1 for r in found)


def test_end_lists_of_any_length_have_the_same_digest(spark):
    ends = [(bytes([i % 3]), i) for i in range(200)]
    lists = ct.end_lists(spark.createDataFrame(ends, "node binary, conv_id bigint").repartition(4), length=7)
    assert max(len(r.conv_ids) for r in lists.collect()) == 7
    found = {bytes(r.node): r.ends_sha256 for r in ct.end_digests(lists).collect()}
    assert found == {bytes([k]): hashlib.sha256(",".join(map(str, range(k, 200, 3))).encode()).hexdigest() for k in range(3)}
