"""Compressing vectors to short codes, with codebooks fitted by bounded distances.

Vectors become integers (floor of ``scale`` times each component) and are cut into equal
parts. Every part position has a codebook of up to 256 entries, so a part is stored as one
byte. The codebooks start as the parts of the first vectors by id; each round assigns every
part to its nearest entry and moves the entries to the floor of their parts' mean.

Entries soon move little, so most parts keep their entry. Each part therefore carries its
closest entries from the last time they were compared, each with a lower bound of its
distance, and one bound for all others. When entries move, the bounds drop by as much. If
the distance to the part's entry stays below all bounds, nothing else is compared; if not,
its closest entries are, and only if that is undecided, all are. How many closest entries
are carried shrinks to what nearly all parts needed. Distances are compared as integers,
so results are exact: ties go to the lower entry.

Every round is written to the shared work folder with the sums that move the entries, so
what comes back to the driver is the size of the codebooks, however many vectors there are.

Vectors that are missing or hold missing or non-finite components take no part. All others
must have one length, a multiple of ``parts``, and squared distances below 2 ** 53; anything
else raises an error. Repeated rows count as often as they occur, and a missing id comes last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.rows import broadcast_if_small
from wardrobe.sources.storage import new_work_folder

#: Bounds are kept as 32-bit floats; this share of a distance is more than rounding can lose.
SLACK = 1e-5
#: A round's table: vectors with their codes and bounds, and rows of sums in which ``slot`` is set.
STATE = ("vec_id long, label string, vector array<bigint>, codes binary, near binary, bounds binary, "
         "error long, slot int, sums array<bigint>")


@dataclass
class Codebooks:
    """``entries[part, entry]`` is an integer vector."""

    entries: np.ndarray

    def text(self) -> str:
        """All components by part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    return rows.filter(F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), whole.alias("vector"))


def _squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` to every entry; whole numbers, exact in float64 below 2 ** 53."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)


def _closest(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(squared distance to the nearest entry, the ``keep`` closest entries, their distances and that of the next one)."""
    squared = _squared(x, entries)
    order = np.argsort(squared, axis=1, kind="stable")[:, :keep + 1]
    ranked = np.take_along_axis(squared, order, axis=1)
    bounds = np.full((len(x), keep + 1), np.inf)
    bounds[:, :order.shape[1]] = np.sqrt(ranked)
    return ranked[:, 0], order[:, :keep].astype(np.uint8), bounds


def _assign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray,
            bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries after each entry ``moved`` so far, as (squared distance, near, bounds, needed).

    ``near`` lists each row's closest entries, its own first; ``bounds`` holds a lower bound of
    the distance to each, and last one for all other entries. ``needed`` is how many of the
    listed entries were in doubt, or one more than are listed if all entries were compared.
    """
    keep = near.shape[1]
    bounds = bounds.astype(np.float64) * (1 - SLACK)
    bounds[:, :keep] -= moved[near]
    bounds[:, keep] -= moved.max()
    own = ((x - entries[near[:, 0]]) ** 2).sum(axis=1)
    distance = np.sqrt(own)
    doubtful = bounds[:, 1:] <= distance[:, None]
    needed = np.where(doubtful.any(axis=1), keep - np.argmax(doubtful[:, ::-1], axis=1), 0)
    bounds[:, 0] = distance
    unsure = np.flatnonzero(needed)
    if len(unsure):
        # The integer distances to the listed entries decide, unless an unlisted one may be as near.
        listed = near[unsure].astype(np.int64)
        squared = np.stack([((x[unsure] - entries[listed[:, i]]) ** 2).sum(axis=1) for i in range(keep)], axis=1)
        order = np.lexsort((listed, squared), axis=1)
        near[unsure] = np.take_along_axis(listed, order, axis=1)
        squared = np.take_along_axis(squared, order, axis=1)
        bounds[unsure, :keep] = np.sqrt(squared)
        own[unsure] = squared[:, 0]
        open_ = unsure[np.sqrt(squared[:, 0]) >= bounds[unsure, keep]]
        needed[open_] = keep + 1
        if len(open_):
            own[open_], near[open_], bounds[open_] = _closest(x[open_], entries, keep)
    return own, near, bounds, needed


def _round(books: np.ndarray, moved: np.ndarray | None, keep: int, held: int):
    """One assignment of all vectors; ``held`` is how many closest entries the table carries, ``keep`` how many from now on."""
    parts, count, width = books.shape
    entries = books.astype(np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, width + 1), np.int64)
        needed = np.zeros(held + 2, np.int64)
        schema = None
        for batch in batches:
            schema, n = batch.schema, len(batch)
            if not n:
                continue
            lists = batch.column("vector")
            if len(lists.flatten()) != n * parts * width or (lists.value_lengths().to_numpy() != parts * width).any():
                raise ValueError("vectors differ in length")
            vectors = lists.flatten().to_numpy().reshape(n, parts, width)
            if 4 * width * max(np.abs(vectors).max(initial=0), np.abs(books).max(initial=0)).item() ** 2 >= 1 << 53:
                raise ValueError("components are too large for exact distances")
            x = vectors.astype(np.float64)
            codes, error = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
            near, bounds = np.zeros((n, parts, keep), np.uint8), np.zeros((n, parts, keep + 1), np.float32)
            if moved is not None:
                old_near = np.frombuffer(b"".join(batch.column("near").to_pylist()), np.uint8).reshape(n, parts, held)
                old_bounds = np.frombuffer(b"".join(batch.column("bounds").to_pylist()), np.float32).reshape(n, parts, held + 1)
            for part in range(parts):
                if moved is None:
                    own, listed, low = _closest(x[:, part], entries[part], keep)
                else:
                    own, listed, low, used = _assign(x[:, part], entries[part], moved[part], old_near[:, part].copy(), old_bounds[:, part])
                    needed += np.bincount(used, minlength=held + 2)
                codes[:, part] = listed[:, 0]
                error += own.astype(np.int64)
                near[:, part] = listed[:, :keep]
                bounds[:, part, :keep] = low[:, :keep]
                bounds[:, part, keep] = low[:, keep:].min(axis=1)
                sums[part, :, width] += np.bincount(codes[:, part], minlength=count)
                np.add.at(sums[part, :, :width], codes[:, part], vectors[:, part])
            packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (codes, near, bounds)]
            empty = [pa.nulls(n, schema.field(c).type) for c in ("slot", "sums")]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("vec_id", "label", "vector")], *packed, pa.array(error), *empty], schema=schema)
        if schema is not None:
            rows = [(i, r.tolist()) for i, r in enumerate(sums.reshape(-1, width + 1)) if r[width]] + [(-1, needed.tolist())]
            columns = {"slot": [i for i, _ in rows], "sums": [r for _, r in rows]}
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(rows), f.type)
                                              for f in schema], schema=schema)

    return assign


def _totals(table: DataFrame) -> dict[int, dict[int, int]]:
    """The tables' sums by slot and position, added up by Spark: as many numbers as the codebooks hold."""
    sums = (table.filter("slot IS NOT NULL").select("slot", F.posexplode("sums").alias("at", "value"))
            .groupBy("slot", "at").agg(F.sum("value").alias("value")).collect())
    totals: dict[int, dict[int, int]] = {}
    for row in sums:
        totals.setdefault(row["slot"], {})[row["at"]] = row["value"]
    return totals


def _moved_books(books: np.ndarray, totals: dict[int, dict[int, int]]) -> np.ndarray:
    """The codebooks with every used entry at the floor of its parts' mean."""
    after = books.copy()
    parts, count, width = books.shape
    for slot, sums in totals.items():
        if slot >= 0:
            after[divmod(slot, count)] = [sums[i] // sums[width] for i in range(width)]
    return after


def _enough(needed: dict[int, int], held: int) -> int:
    """How many closest entries would have decided 98 of 100 parts, at least 2 and at most as many as now."""
    total, seen = sum(needed.values()), 0
    for places in range(held + 1):
        seen += needed.get(places, 0)
        if seen >= 0.98 * total:
            return min(held, max(2, places + 1))
    return held


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
             closest: int = 16) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors`` (vec_id, label, vector) as (vec_id, label, code, error), and the codebooks.

    ``code`` has two hexadecimal digits for each part; ``error`` is the squared distance
    between the integer vector and what the code stands for. ``entries`` may be up to 256.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook holds 1 to 256 entries")
    spark, folder = vectors.sparkSession, new_work_folder(vectors.sparkSession, "vector_codes")
    rows = _usable(vectors, scale)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    lengths = {len(row["vector"]) for row in first}
    if len(lengths) > 1 or any(n % parts or not n for n in lengths):
        raise ValueError(f"vectors of one length, a multiple of {parts}, are needed; found {sorted(lengths)}")
    if not first:
        return rows.selectExpr("vec_id", "label", "'' AS code", "0L AS error"), Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    missing = [c for c in spark.createDataFrame([], STATE).schema if c.name not in rows.columns]
    table = rows.select("*", *[F.lit(None).cast(c.dataType).alias(c.name) for c in missing])
    held = keep = min(closest, len(first))
    moved = None
    for number in range(rounds + 1):
        path = f"{folder}/{number}"
        last = number == rounds
        table.mapInArrow(_round(books, moved, 0 if last else keep, held), STATE).write.parquet(path)
        stored = spark.read.schema(STATE).parquet(path)
        table = stored.filter("slot IS NULL")
        if not last:
            totals = _totals(stored)
            after = _moved_books(books, totals)
            moved = np.sqrt(((after - books).astype(np.float64) ** 2).sum(axis=2))
            books, held = after, keep
            if number:
                keep = _enough(totals.get(-1, {}), held)
    return table.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"), Codebooks(books)


def decompress(codes: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, vector): the integer vectors that the codes stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), np.uint8).reshape(len(batch), -1)
            vectors = books.entries[np.arange(places.shape[1]), places].reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(vectors.tolist(), pa.list_(pa.int64()))], names=["vec_id", "vector"])

    return codes.select("vec_id", "code").mapInArrow(decode, "vec_id long, vector array<bigint>")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding with its error, that of its label, and a hash of the codebooks."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", F.col("embedding").alias("vector"))
    codes, books = compress(rows)
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(books.text().encode()).hexdigest()).alias("codebooks_sha256")))
