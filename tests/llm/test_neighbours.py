"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np

from wardrobe.llm import neighbours


def expected(queries: dict[int, list], candidates: dict[int, list], k: int) -> list[tuple]:
    out = []
    for q, v in queries.items():
        scores = sorted((-float(np.dot(v, w)), i) for i, w in candidates.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def close(found: list[tuple], wanted: list[tuple]) -> bool:
    return [r[:3] for r in found] == [r[:3] for r in wanted] and np.allclose([r[3] for r in found], [r[3] for r in wanted], rtol=1e-12)


def test_report(spark, small_dir):
    vectors = {r.vec_id: np.array(r.embedding, np.float64) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    wanted = expected({i: v for i, v in vectors.items() if i % 20 == 0}, vectors, 20)
    assert close(sorted(map(tuple, neighbours.nearest_embeddings(spark, small_dir).collect())), wanted)


def test_odd_vectors_ties_and_blocks(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-3, 4, 4).astype(float).tolist() for i in range(300)}
    vectors |= {i: [1.0, 2.0, 3.0, 3.0] for i in range(300, 360)}  # many equal vectors: ties go to the smaller id
    vectors = {i: v for i, v in vectors.items() if any(v)}
    bad = [(1000, None), (1001, [0.0] * 4), (1002, [1.0, None, 1.0, 1.0]), (1003, [float("nan"), 1.0, 1.0, 1.0]),
           (1004, [float("inf"), 1.0, 1.0, 1.0]), (None, [9.0] * 4), (300, vectors[300])]
    rows = spark.createDataFrame([*vectors.items(), *bad], "id long, vector array<double>")
    rows = rows.selectExpr("*", "1 AS q", "2 AS c", "'x' AS score")
    found = neighbours.nearest(rows.filter("id % 3 = 0"), rows, k=7, query_block=30, candidate_block=50)
    assert close(sorted(map(tuple, found.collect())), expected({i: v for i, v in vectors.items() if i % 3 == 0}, vectors, 7))


def test_fewer_candidates_than_asked_for_and_none(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 1.0])], "id long, vector array<double>")
    assert sorted(map(tuple, neighbours.nearest(rows, rows).collect())) == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert neighbours.nearest(rows.limit(0), rows).collect() == []
    assert neighbours.nearest(rows, rows.limit(0)).collect() == []


def test_vectors_of_several_lengths_stay_apart(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, [1.0, 2.0, 3.0]), (4, [1.0, 1.0, 1.0]), (5, [9.0])], "id long, vector array<double>")
    found = neighbours.nearest(rows, rows).select("query_id", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(1, 2), (2, 1), (3, 4), (4, 3)]
