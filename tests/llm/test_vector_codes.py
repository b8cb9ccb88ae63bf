"""Vector codes against a plain fit that compares everything."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from wardrobe.llm import vectorcodes


def plain(rows: list[tuple[int, list]], parts: int, entries: int, rounds: int, scale: int = 1024):
    """Codes, errors and codebooks by integer arithmetic over all entries."""
    rows = sorted((i, [math.floor(scale * float(x)) for x in v]) for i, v in rows)
    x = np.array([v for _, v in rows], np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for number in range(rounds + 1):
        squared = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        near = squared.argmin(axis=2)
        if number < rounds:
            for part in range(parts):
                for entry in set(near[:, part].tolist()):
                    books[part, entry] = x[near[:, part] == entry, part].sum(axis=0) // (near[:, part] == entry).sum()
    codes = {i: ("".join(f"{c:02x}" for c in code), int(e)) for (i, _), code, e in zip(rows, near, squared.min(axis=2).sum(axis=1))}
    return codes, books


def test_report(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    codes, books = plain([(r.vec_id, r.embedding) for r in table], 4, 256, 4)
    by_label = defaultdict(int)
    for r in table:
        by_label[r.label] += codes[r.vec_id][1]
    sha = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    wanted = sorted((r.vec_id, *codes[r.vec_id], by_label[r.label], sha) for r in table)
    assert sorted(map(tuple, vectorcodes.compressed_embeddings(spark, small_dir).collect())) == wanted


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_many_rounds_with_ties(spark, seed):
    """Entries that move far, equal vectors, and coordinates on a coarse grid, so that distances tie."""
    draw = np.random.default_rng(seed)
    rows = [(i, (draw.integers(-3, 4, 8) + 20 * (i % 5)).tolist()) for i in range(600)] + [(i, [1] * 8) for i in range(600, 700)]
    table = spark.createDataFrame([(i, "a", [float(x) for x in v]) for i, v in rows], "vec_id long, label string, vector array<double>")
    codes, books = vectorcodes.compress(table.repartition(3), parts=2, entries=40, rounds=7, scale=1, closest=6)
    wanted, entries = plain(rows, 2, 40, 7, 1)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == wanted
    assert (books.entries == entries).all()
    back = {r.vec_id: r.vector for r in vectorcodes.decompress(codes, books).collect()}
    assert all(sum((a - b) ** 2 for a, b in zip(v, back[i])) == wanted[i][1] for i, v in rows)


def test_odd_vectors(spark):
    schema = "vec_id long, label string, vector array<double>, codes int, slot string"
    bad = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [(i, None, v, 1, "x") for i, v in enumerate([*bad, [0.5, -0.5], [0.5, -0.5]])] + [(None, "b", [9.0, 9.0], 1, "x")]
    codes, books = vectorcodes.compress(spark.createDataFrame(rows, schema), parts=2, entries=2, rounds=1)
    # All three start at entry 0, whose mean is then (3413, 2730); entry 1 stays where the two equal vectors are.
    far = (9216 - 3413) ** 2 + (9216 - 2730) ** 2
    assert sorted(map(tuple, codes.collect()), key=repr) == [(4, None, "0101", 0), (5, None, "0101", 0), (None, "b", "0000", far)]
    nothing, books = vectorcodes.compress(spark.createDataFrame(rows[:4], schema))
    assert nothing.collect() == [] and books.text() == ""
    with pytest.raises(Exception, match="length"):
        mixed = [(1, "a", [1.0, 2.0], 1, ""), (2, "a", [1.0, 2.0, 3.0, 4.0], 1, "")]
        vectorcodes.compress(spark.createDataFrame(mixed, schema), parts=2, entries=1)[0].collect()
