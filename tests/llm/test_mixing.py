"""Mixes near their targets, whatever the lengths of the documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from llm import samples
from wardrobe.llm import mixing


def plain_targets(sizes: dict, weights: dict, budget: float, most: int) -> dict:
    """Each source's share, with what is above its limit shared again."""
    limited: dict = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in limited}
        left = budget - sum(limited.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in share if share[s] > most * sizes[s]]
        if not over:
            return limited | share
        limited |= {s: most * sizes[s] for s in over}


def table(spark, sizes: dict[str | None, list[int]]):
    rows = [(s, n) for s, group in sizes.items() for n in group]
    return spark.createDataFrame([(i, f"{i} " * n, None, s, 0) for i, (s, n) in enumerate(rows)], samples.SCHEMA)


def weights(spark, by_source: dict):
    return spark.createDataFrame(list(by_source.items()), "source string, weight double")


def test_report(spark, small_dir):
    docs = {r.doc_id: (r.source, len(r.text.split()) if r.text else 0) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    sizes, taken, longest = Counter(), Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    rows = mixing.mixed_source_report(spark, small_dir).collect()
    targets = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))}, sum(sizes.values()), 3)
    for r in rows:
        source, size = docs[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and r.taken in (0, size, 2 * size, 3 * size)
        assert r.target == pytest.approx(targets[source])
        taken[source] += r.taken
        longest[source] = max(longest[source], size)
    assert len(rows) == len(docs)
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 for s in sizes)
    assert sorted(map(tuple, mixing.mixed_source_report(spark, small_dir).collect())) == sorted(map(tuple, rows))


def test_long_documents_limits_and_missing_sources(spark):
    draw = random.Random(5)
    sizes = {"few": [40], "long": [9000, *draw.choices(range(1, 60), k=300)], None: draw.choices(range(20), k=200), "": [0, 0], "unweighed": [7] * 9}
    share = {"few": 50.0, "long": 1.0, None: 2.0, "": 1.0}
    docs = table(spark, sizes)
    rows = mixing.mix_counts(samples.with_clashing_columns(docs), weights(spark, share), budget=8000).collect()
    wanted = plain_targets({s: sum(sizes[s]) for s in share}, share, 8000, 3)
    source_of = {i: s for i, s in enumerate(s for s, group in sizes.items() for _ in group)}
    taken = Counter()
    for r in rows:
        taken[source_of[r.doc_id]] += r.times * r.size
        assert r.times <= 3 and r.target == pytest.approx(wanted.get(source_of[r.doc_id], 0))
    assert taken["few"] == 120 and taken["unweighed"] == taken[""] == 0
    assert all(abs(taken[s] - wanted[s]) < 30 for s in ("long", None))


def test_larger_budgets_only_add_documents(spark):
    docs = table(spark, {"a": list(range(1, 80)), "b": [5] * 50})
    before: dict[int, int] = {}
    for budget in (500, 1000, 2000, 6000):
        times = {r.doc_id: r.times for r in mixing.mix_counts(docs, weights(spark, {"a": 1.0, "b": 1.0}), budget, fills=1).collect()}
        # The document at a threshold may be taken for a small budget only because it came nearest.
        assert sum(times[i] < n for i, n in before.items()) <= 2
        before = times


def test_mixed_rows(spark):
    docs = samples.with_clashing_columns(samples.odd(spark))
    share = weights(spark, {"test": 1.0})
    twice = mixing.mixed(docs, share, budget=2 * docs.select(mixing.word_count(docs["text"]).alias("n")).agg({"n": "sum"}).first()[0])
    assert twice.columns == docs.columns
    assert samples.rows(twice, "doc_id", "text", "spans") == samples.rows(docs.union(docs), "doc_id", "text", "spans")
    assert mixing.mixed(docs.limit(0), share).collect() == [] == mixing.mix_counts(docs, weights(spark, {}), 0).filter("times > 0").collect()
