"""Shared lines against a plain Python version."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from llm import samples
from wardrobe.llm import linededup

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key_of(x)) < 20 or len(holders[k]) < 3
                or max(holders[k]) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_on_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert samples.rows(linededup.shared_line_report(spark, path)) == expected(texts)


def test_odd_rows(spark):
    found = linededup.drop_repeated_lines(samples.with_clashing_columns(samples.odd(spark)))
    by_text = found.selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256)")
    assert samples.rows(by_text) == expected(samples.TEXTS)
    assert {r["row"] for r in found.select("row").collect()} == {7}


def test_line_in_most_documents_is_kept_in_the_last_only(spark):
    """More documents than slots, so every way of settling a line is met."""
    texts = [(i, f"{samples.LICENCE}\nown line of {i}\n{'rare line of two documents' if i in (5, 90) else ''}") for i in range(400)]
    found = linededup.drop_repeated_lines(samples.table(spark, texts))
    assert samples.rows(found.selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256)")) == expected(texts)


def test_long_document_uses_several_bitmap_words(spark):
    many = "\n".join(f"this is the shared line number {i % 150}" for i in range(1000))
    texts = [(i, many) for i in range(3)]
    found = linededup.drop_repeated_lines(samples.table(spark, texts))
    assert samples.rows(found, "doc_id", "n_dropped") == [(0, 1000), (1, 1000), (2, 0)]


def test_empty_table(spark):
    assert linededup.drop_repeated_lines(samples.table(spark, [])).collect() == []
