"""Repeated passages against a plain Python version."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from llm import samples
from wardrobe.llm import passagededup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts: list[tuple[int | None, str | None]], width: int = 20) -> list[tuple]:
    seen: dict[tuple, tuple] = {}
    out = []
    for doc_id, text in sorted(texts, key=lambda t: (-1 if t[0] is None else t[0])):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - width + 1):
            place = (doc_id, at)
            if seen.setdefault(tuple(words[at:at + width]), place) != place:
                gone.update(range(at, at + width))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_on_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert samples.rows(passagededup.repeated_passage_report(spark, path)) == expected(texts)


def removed(spark, texts, **options):
    found = passagededup.remove_repeated_passages(samples.with_clashing_columns(samples.table(spark, texts)), **options)
    return samples.rows(found.selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256)"))


def test_odd_rows(spark):
    assert removed(spark, samples.TEXTS) == expected(samples.TEXTS)


@pytest.mark.parametrize("seed", range(3))
def test_random_texts_of_few_words(spark, seed):
    draw = random.Random(seed)
    texts = [(i, " ".join(draw.choice("ab") for _ in range(draw.randrange(60)))) for i in range(80)]
    assert removed(spark, texts, width=6) == expected(texts, width=6)


def test_empty_table(spark):
    assert removed(spark, []) == []


def test_memory_of_a_batch_and_of_a_bucket():
    """Neither cutting texts into windows nor comparing a bucket's windows takes many times the text."""
    draw = random.Random(5)
    vocabulary = [f"{draw.randrange(1 << 40):x}" for _ in range(50_000)]
    texts = [" ".join(draw.choices(vocabulary, k=1000)).encode() for _ in range(360)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts)), pa.int64()), "tag": pa.array([0] * len(texts), pa.int32()), "text": texts})

    def peak(work) -> tuple:
        tracemalloc.start()
        try:
            return work(), tracemalloc.get_traced_memory()[1] / sum(map(len, texts))
        finally:
            tracemalloc.stop()

    _, packing = peak(lambda: list(passagededup._pack(16, 20)(iter([batch]))))
    bucket = list(passagededup._pack(1, 20)(iter([batch])))
    spans, comparing = peak(lambda: passagededup._unpack(20)(pa.Table.from_batches(bucket * 2)))
    assert spans.num_rows == 0  # repeated rows are no copies of themselves
    assert packing < 25 and comparing < 60, (packing, comparing)
