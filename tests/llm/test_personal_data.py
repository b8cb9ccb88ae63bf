"""Spans of the four base kinds against plain regular expressions, the added kinds by example.

All addresses, numbers and account names here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from llm import samples
from wardrobe.llm import personaldata


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(only_digits(t)) <= 19 and luhn(only_digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(only_digits(t)) <= 15),
}


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, (pattern, ok) in RULES.items() for m in re.finditer(pattern, text or "") if ok(m[0])]


def expected(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    out = []
    for doc_id, text in texts:
        spans = base_spans(text)
        counts = [sum(s[0] == kind for s in spans) for kind in RULES]
        out.append((doc_id, *counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_on_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    found = personaldata.personal_data_report(spark, path)
    assert samples.rows(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected(texts)


def test_random_strings():
    draw, automaton = random.Random(1), personaldata.anchors()
    for _ in range(20_000):
        text = "".join(draw.choice("0123456789..--+@@a( )Z\n") for _ in range(draw.randrange(60)))
        assert [s for s in personaldata.find_spans(text, automaton) if s[0] in RULES] == base_spans(text), text


@pytest.mark.parametrize("text, kind, span", [
    ("see https://jane:pw@files.example.org/home now", "url", "https://jane:pw@files.example.org/home"),
    ("IBAN: GB82 WEST 1234 5698 7654 32 please", "account", "GB82 WEST 1234 5698 7654 32"),
    ("Account number: 99120-883", "account", "99120-883"),
    ("token=" + "ab12" * 16 + " expires", "account", "ab12" * 16),
    ("token: " + "abcd" * 15 + "2024.", "account", "abcd" * 15 + "2024"),
])
def test_added_kinds(text, kind, span):
    found = [text[a:b] for k, a, b in personaldata.find_spans(text, personaldata.anchors()) if k == kind]
    assert found == [span]


def test_plain_prose_has_no_added_kinds():
    text = "On account of the weather the token gesture was to login later. Accounting for 2020, https://example.org/page?x=1"
    assert personaldata.find_spans(text, personaldata.anchors()) == []


def test_long_words_full_of_cues():
    text = "token" * 100_000 + "no: 4711-0815"
    assert [text[a:b] for k, a, b in personaldata.find_spans(text, personaldata.anchors()) if k == "account"] == ["4711-0815"]


def test_odd_rows(spark):
    found = personaldata.personal_data(samples.with_clashing_columns(samples.odd(spark)))
    assert found.count() == len(samples.TEXTS)
    assert personaldata.personal_data(samples.table(spark, [])).collect() == []
