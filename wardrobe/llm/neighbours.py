"""Exact nearest neighbours by inner product, with a quantised first pass over blocks.

Queries and candidates are dealt into blocks of bounded size; every pair of blocks is
one task's work. There each vector is rounded to int8 with its own scale, and one matrix
product gives all inner products at once, each within a known error bound. A candidate
survives for a query if its upper bound reaches the k-th best lower bound so far;
survivors are recomputed in double precision from the original vectors and kept in a
heap per query. The blocks' lists are then merged.

Vectors that are null, zero, or hold null or non-finite components take no part, nor do
rows without an id. Vectors are compared with those of their own length only. Ties go to the smaller id; a row
is never its own neighbour, and repeated ids are one row if their vectors are equal.
"""

from __future__ import annotations

from heapq import heappushpop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a candidate block compared at once; bounds the product matrix.
TILE = 2048


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 vectors, their scales, the norms of what rounding lost, and the norms of the vectors."""
    scale = np.abs(x).max(axis=1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(x - small * scale[:, None], axis=1), np.linalg.norm(x, axis=1)


def _first_copies(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Of equal vectors, only the ``keep`` smallest ids can be among the nearest."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, group.ravel()))
    group = group.ravel()[order]
    nth = np.arange(len(order)) - np.searchsorted(group, group)
    return np.sort(order[nth < keep])


def _nearest(k: int):
    def block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(queries))]
        query_ids = queries.column("id").to_numpy()
        if len(queries) and len(candidates):
            q, c, ids = _matrix(queries.column("vector")), _matrix(candidates.column("vector")), candidates.column("id").to_numpy()
            first = _first_copies(ids, c, k + 1)
            c, ids = c[first], ids[first]
            q8, q_scale, q_lost, q_norm = _quantised(q)
            floor = np.full(len(q), -np.inf)
            for at in range(0, len(c), TILE):
                tile, tile_ids = c[at:at + TILE], ids[at:at + TILE]
                t8, t_scale, t_lost, t_norm = _quantised(tile)
                # Products of int8 sums are whole numbers that float32 holds exactly up to 1,040 components.
                exact = np.float32 if q.shape[1] <= 1040 else np.float64
                near = (q8.astype(exact) @ t8.astype(exact).T) * q_scale[:, None] * t_scale
                error = (q_lost[:, None] * t_norm + (q_norm + q_lost)[:, None] * t_lost) * (1 + 1e-6) + 1e-6 * q_norm[:, None] * t_norm
                near[query_ids[:, None] == tile_ids] = -np.inf
                if near.shape[1] > k:
                    floor = np.maximum(floor, np.partition(near - error, -k, axis=1)[:, -k])
                rows, columns = np.nonzero((near + error >= floor[:, None]) & (near > -np.inf))
                for low in range(0, len(rows), 100_000):
                    r, t = rows[low:low + 100_000], columns[low:low + 100_000]
                    for row, score, i in zip(r.tolist(), (q[r] * tile[t]).sum(axis=1).tolist(), tile_ids[t].tolist()):
                        heap = heaps[row]
                        if len(heap) < k:
                            heappush(heap, (score, -i))
                        else:
                            heappushpop(heap, (score, -i))
                floor = np.maximum(floor, [heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
        sizes = [len(heap) for heap in heaps]
        found = [x for heap in heaps for x in heap]
        return pa.table({"query_id": np.repeat(query_ids, sizes), "vec_id": np.array([-i for _, i in found], np.int64),
                         "score": np.array([s for s, _ in found], np.float64)})

    return block


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, query_block: int = 4096,
            candidate_block: int = 16384) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products for each query; both inputs hold (id, vector)."""
    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return (rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
                .filter(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False))).dropDuplicates().withColumn("length", F.size("vector")))

    def blocks(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    queries, candidates = usable(queries), usable(candidates)
    q_blocks, c_blocks = blocks(queries, query_block), blocks(candidates, candidate_block)
    q = (queries.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(q_blocks)))
         .withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)).cast("array<bigint>"))))
    c = (candidates.withColumn("c", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(c_blocks)))
         .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)).cast("array<bigint>"))))
    lists = q.groupBy("q", "c", "length").cogroup(c.groupBy("q", "c", "length")).applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (lists.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows.filter(F.col("id") % 20 == 0), rows, k=20)
