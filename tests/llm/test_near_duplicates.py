"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from llm import samples
from wardrobe.llm import neardup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int) -> set[tuple]:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts: list[tuple[int, str | None]], size: int, percent: int) -> list[tuple]:
    sets = [shingles(text, size) for _, text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and common and 100 * common >= percent * (len(a) + len(sets[j]) - common) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest: dict[int, int] = {}
    for (doc_id, _), g in zip(texts, group):
        smallest[g] = min(doc_id, smallest.get(g, doc_id))
    return sorted([(doc_id, len(s), smallest[g]) for (doc_id, _), s, g in zip(texts, sets, group)], key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_on_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    found = neardup.near_duplicate_report(spark, path)
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert samples.rows(found, "doc_id", "n_shingles", "component_id") == expected(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.collect())


def test_chains_of_edited_texts(spark):
    """Each text changes some words of the one before, so groups hang together by neighbours only."""
    draw = random.Random(5)
    texts = []
    for chain in range(12):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([6, 20, 60, 300]))]
        for _ in range(12):
            texts.append((len(texts), " ".join(words)))
            for _ in range(max(1, len(words) // 50)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(3000)}"
    found = neardup.near_duplicate_groups(samples.table(spark, texts))
    assert samples.rows(found, "doc_id", "n_shingles", "component_id") == expected(texts, 5, 80)


def test_one_of_each_group_stays(spark):
    texts = [t for t in samples.TEXTS if t[0] != 12]
    kept = neardup.keep_one_of_each_group(samples.with_clashing_columns(samples.table(spark, texts)))
    assert samples.rows(kept, "doc_id", "text") == sorted({t for t in texts if t[0] != 11}, key=repr)
    assert "_letters" in kept.columns


def test_texts_that_share_an_id_or_have_none(spark):
    """Only copies go, whatever the ids: each unrelated text stays once."""
    prose = [" ".join(f"{word}{i}" for word in range(40)) for i in range(6)]
    texts = [(1, prose[0]), (None, prose[0] + " more"), (None, prose[1]), (None, prose[2]), (None, prose[2] + " more"),
             (7, prose[3]), (7, prose[4]), (7, prose[4] + " more"), (8, prose[3] + " more"), (9, prose[5])]
    kept = samples.rows(neardup.keep_one_of_each_group(samples.table(spark, texts)), "doc_id", "text")
    assert sorted(text.removesuffix(" more") for _, text in kept) == sorted(prose)
    assert sorted(str(doc_id) for doc_id, _ in kept) == ["1", "7", "7", "9", "None", "None"]


def test_empty_table(spark):
    assert neardup.keep_one_of_each_group(samples.table(spark, [])).collect() == []


#: Of these words' first 8, 9 and 14 and the last 20, only the first two texts are near, but the third is the hub of every list.
CHAIN = """w784236 w674587 w785779 w971939 w277534 w457990 w390841 w822523 w241756 w56843 w107465 w625915 w540256 w539152
w536166 w170984 w136026 w306244 w967354 w50672 w927233 w71623 w228847 w3325 w705100 w64799 w443486""".split()


def linked(texts: list[str], shingle: int, percent: int) -> list[int]:
    """The first text of each one's group, by comparing all pairs."""
    sets = [shingles(text, shingle) for text in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_hubs_that_resemble_no_text_of_their_list(spark):
    """Overlapping texts of growing length: a list's hub is often too long to pair with anything."""
    corpora = [[CHAIN[:8], CHAIN[:9], CHAIN[:14], CHAIN[7:]]]
    draw = random.Random(7)
    for n in range(40):
        line = [f"{n}x{i}" for i in range(40)]
        corpora.append([line[a:a + draw.randint(6, 24)] for a in draw.choices(range(4), k=7)])
    # Corpora share no words, so all are searched at once.
    texts, wanted = [], []
    for corpus in corpora:
        part = [" ".join(t) for t in corpus]
        wanted += [len(texts) + g for g in linked(part, 3, 85)]
        texts += part
    found = neardup.near_duplicate_groups(samples.table(spark, enumerate(texts)), shingle=3, percent=85)
    assert [g for _, g in sorted((r.doc_id, r.component_id) for r in found.collect())] == wanted


def test_only_the_four_texts(spark):
    texts = [" ".join(part) for part in (CHAIN[:8], CHAIN[:9], CHAIN[:14], CHAIN[7:])]
    found = neardup.near_duplicate_groups(samples.table(spark, enumerate(texts, 1)), shingle=3, percent=85)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 3), (4, 4)]
