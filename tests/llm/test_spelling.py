"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from llm import samples
from wardrobe.llm import spelling



def plain(n: dict[str, int], factor: int = 10) -> list[tuple]:
    holders = defaultdict(set)
    for word in n:
        for i in range(len(word)):
            holders[word[:i] + "*" + word[i + 1:]].add(word)
    near = defaultdict(set)
    for word in n:
        for i in range(len(word)):
            near[word] |= holders[word[:i] + "*" + word[i + 1:]] - {word}
            shorter = word[:i] + word[i + 1:]
            if shorter in n:
                near[word].add(shorter)
                near[shorter].add(word)
    form = {}
    for word in n:
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= factor * n[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


@pytest.mark.parametrize("letters,lengths", [("ab", (5, 9)), ("abcdeéÿ", (3, 6)), ("abcdefghijklmnopqrstuvwxyz", (1, 3))])
def test_crowded_words_in_many_cells(spark, letters, lengths):
    """Few letters give many anagrams and many near words; small cells split them over many tasks."""
    draw = random.Random(letters)
    words = {"".join(draw.choices(letters, k=draw.randint(*lengths))): draw.choice([1, 2, 15, 15, 200, 3000]) for _ in range(700)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: (r.near, r.best_n, r.best) for r in spelling.near_words(table, cell=20, sample=300).collect()}
    wanted = {}
    holders = defaultdict(list)
    for w, *_ in plain(words):
        holders[w] = [v for v in words if v != w and abs(len(v) - len(w)) < 2 and one_slip(*sorted((v, w), key=len))]
        if holders[w]:
            best = min(holders[w], key=lambda v: (-words[v], v))
            wanted[w] = (len(holders[w]), words[best], best)
    assert found == wanted
    assert sorted(map(tuple, spelling.spelling_groups(table).collect())) == plain(words)


def one_slip(short: str, long: str) -> bool:
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_odd_texts(spark):
    docs = samples.with_clashing_columns(samples.odd(spark))
    words = {r.word: r.n for r in spelling.counted(spelling.words_of(docs, 4)).collect()}
    assert words["word"] == 60_000 and words["notice"] == 6 and "grüße" not in words
    long = samples.table(spark, [(1, "a" * 50_000 + " " + "a" * 49_999), (2, "a" * 50_000), (3, "a" * 49_999), (4, None)])
    found = spelling.spelling_groups(spelling.counted(spelling.words_of(long, 7))).collect()
    assert sorted((len(r.word), r.n_near) for r in found) == [(49_999, 1), (50_000, 1)]
    nothing = spelling.spelling_groups(spelling.counted(spelling.words_of(docs.limit(0), 7)))
    assert nothing.collect() == []


@pytest.mark.parametrize("longer", [0, 1])
def test_search_in_a_deep_tree(monkeypatch, longer):
    monkeypatch.setattr(spelling, "LEAF", 8)
    draw = random.Random(longer)
    stored, asking = [list({"".join(draw.choices("abcdeé", k=k)) for _ in range(600)}) for k in (6, 6 + longer)]
    found = {(asking[q], stored[s]) for rows in spelling._search(spelling._letters(stored), spelling._letters(asking)) for q, s in zip(*rows)}
    assert found == {(a, b) for a in asking for b in stored if one_slip(b, a)}
