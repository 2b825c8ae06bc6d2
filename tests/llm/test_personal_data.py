"""Personal data in texts made up for these tests; none of it belongs to anyone."""

from __future__ import annotations

import random
import re
import time

import pytest

from profitlens.llm import personal_data as pd_

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    digits = lambda found: re.sub("[^0-9]", "", found)
    right = {
        "email": lambda f: True,
        "ip": lambda f: all(int(x) <= 255 for x in f.split(".")),
        "card": lambda f: 13 <= len(digits(f)) <= 19 and _luhn(digits(f)),
        "phone": lambda f: 9 <= len(digits(f)) <= 15,
    }
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if right[kind](m[0])]


@pytest.mark.parametrize("symbols", ["ab.@_ ", "0123.@a-", "+0123456789() .-", "0127 -.", "4+@.1 -a_"])
def test_plain_kinds_are_those_of_the_simple_patterns(symbols):
    rng = random.Random(symbols)
    for _ in range(4000):
        text = "".join(rng.choice(symbols) for _ in range(rng.randrange(60)))
        assert [s[:3] for s in pd_.personal_spans(text) if s[0] in pd_.PLAIN] == _plain(text), text


@pytest.mark.parametrize("text, kind", [
    ("Pay to GB82 WEST 1234 5698 7654 32 NOW PLEASE", "account"),
    ("IBAN DE89370400440532013000.", "account"),
    ("her SSN is 219-09-9999 as stated", "social"),
    ("call (212) 555-0147 after six", "local_phone"),
])
def test_further_kinds_need_check_digits_or_words(text, kind):
    (found,) = pd_.personal_spans(text)
    assert found[0] == kind and found[3] >= pd_.REPORTED
    unlike = text.replace("WEST", "WESX").replace("DE89", "DE88").replace("SSN", "part").replace("call", "item")
    assert pd_.personal_spans(unlike) == []


def test_words_nearby_raise_the_score():
    assert pd_.personal_spans("server 10.0.0.7")[0][3] > pd_.personal_spans("about 10.0.0.7")[0][3]


@pytest.mark.parametrize("text", ["a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "a@" * 1_000_000, "+1 " * 700_000, "AB12 " * 400_000, "+1" + "(" * 2_000_000])
def test_time_grows_with_the_length_of_a_text(text):
    begun = time.monotonic()
    pd_.personal_spans(text)
    assert time.monotonic() - begun < 30


def test_every_row_has_a_result(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "write to a.b@example.com", "x"), (3, "write to a.b@example.com", "x"), (None, "none", "x")]
    schema = "doc_id bigint, text string, spans string"
    found = [(r.doc_id, [tuple(s)[:3] for s in r.spans]) for r in pd_.find_personal_data(spark.createDataFrame(rows, schema)).collect()]
    mail = [("email", 9, 24)]
    assert found == [(1, []), (2, []), (3, mail), (3, mail), (None, [])]
    assert pd_.find_personal_data(spark.createDataFrame([], schema)).collect() == []
