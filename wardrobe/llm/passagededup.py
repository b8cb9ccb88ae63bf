"""Removing word sequences that occurred earlier in the corpus.

A window is ``width`` consecutive words of one document. Every word covered by a window
whose words also start earlier (in a smaller document id, or earlier in the document) is
removed; windows are judged on the input texts.

A window belongs to the bucket of its minimiser, the smallest hash of ``SEED`` words in
a row inside it. Neighbouring windows mostly share it and travel together as one packed
string (a super-k-mer), so a word is sent about three times, not ``width`` times. In its
bucket, sorting brings equal windows together, and all but the first are removed. Before
anything is sent, each task removes the windows that it has seen already, so a passage
that fills a third of the corpus reaches its bucket once per batch, not once per copy.

Null and empty texts have no words. Repeated rows are one document and are treated alike.
A missing id counts as -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.rows import documents
from wardrobe.llm.wordtable import in_batches

SEED = 3
BATCH_BYTES = 8_000_000
HASHED_BYTES = 1 << 18
PACKED = "bucket int, n int, size long, packed binary"
SPANS = "doc_id long, tag int, first int, last int"

_BYTE_BASE, _WORD_BASES = 0x9E3779B97F4A7C15, (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _range_hashes(values: np.ndarray, first: np.ndarray, after: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes of values[first:after], for many ranges at once."""
    powers = np.ones(len(values) + 1, np.uint64)
    powers[1:] = base
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    back = np.ones(len(values) + 1, np.uint64)
    back[1:] = pow(base, -1, 1 << 64)
    np.cumprod(back, out=back)
    return _mixed((sums[after] - sums[first]) * back[first])


def _word_hashes(text: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hashes of the words text[first:after], a stretch of text at a time: hashing takes many times its bytes."""
    hashes, low = np.empty(len(first), np.uint64), 0
    while low < len(first):
        start = first[low]
        high = max(low + 1, int(np.searchsorted(after, start + HASHED_BYTES, side="right")))
        hashes[low:high] = _range_hashes(_BYTES[text[start:after[high - 1]]], first[low:high] - start, after[low:high] - start, _BYTE_BASE)
        low = high
    return hashes


class Words:
    """The words of texts laid end to end, each text followed by a blank."""

    def __init__(self, texts: list[bytes]):
        self.bytes = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        blank = (self.bytes == 32) | ((self.bytes >= 9) & (self.bytes <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).view(np.int8)))
        self.first, self.after = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.owner = np.searchsorted(text_ends, self.first, side="right")
        self.place = np.arange(len(self.first)) - np.searchsorted(self.owner, np.arange(len(texts)))[self.owner]
        self.hashes = _word_hashes(self.bytes, self.first, self.after)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of each window's first word, and two independent hashes of the window."""
        n = len(self.first)
        at = np.flatnonzero(self.owner[width - 1:] == self.owner[:max(0, n - width + 1)])
        return at, *(_range_hashes(self.hashes, at, at + width, base) for base in _WORD_BASES)

    def minimisers(self, at: np.ndarray, width: int) -> np.ndarray:
        seed = min(SEED, width)
        lowest = _range_hashes(self.hashes, np.arange(len(self.first) - seed + 1), np.arange(seed, len(self.first) + 1), _BYTE_BASE)
        covered, wanted = 1, width - seed + 1
        while covered < wanted:
            step = min(covered, wanted - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        return lowest[at]


def _later_copies(h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows (by index) equal to an earlier one, and the index of the first equal one."""
    order = np.argsort(h1, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = (h1[order[1:]] != h1[order[:-1]]) | (h2[order[1:]] != h2[order[:-1]])
    lead = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))] if len(order) else order
    return order[~fresh], lead[~fresh]


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of runs in which the first key counts up and the others stay."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.diff(keys[0]) != 1
    for key in keys[1:]:
        new |= key[1:] != key[:-1]
    cuts = np.flatnonzero(new)
    return np.concatenate(([0], cuts + 1)), np.concatenate((cuts, [len(keys[0]) - 1]))


def _pack(buckets: int, width: int):
    """Batches of (doc_id, tag, text) to packed strings by bucket; bucket -1 - b has spans to remove."""

    def row(bucket: int, ids, tags, firsts, counts, text: bytes) -> dict:
        data = b"".join([ids.astype("<i8").tobytes(), *(x.astype("<i4").tobytes() for x in (tags, firsts, counts)), text])
        return {"bucket": bucket, "n": len(ids), "size": len(data), "packed": pa.compress(data, codec="zstd", asbytes=True)}

    def packed(ids: np.ndarray, tags: np.ndarray, texts: list[bytes]) -> Iterator[dict]:
        _, kept = np.unique(np.stack([ids, tags]), axis=1, return_index=True)  # in order; repeated rows once
        ids, tags, texts = ids[kept], tags[kept], [texts[i] for i in kept]
        words = Words(texts)
        at, h1, h2 = words.windows(width)
        if not len(at):
            return
        again = np.zeros(len(at), bool)
        again[_later_copies(h1, h2)[0]] = True
        seen = at[again]
        first, last = _runs(seen, words.owner[seen])
        if len(first):
            owner = words.owner[seen[first]]
            yield row(-1 - int(ids[owner[0]] % buckets), ids[owner], tags[owner], words.place[seen[first]], last - first + 1, b"")
        at = at[~again]
        lowest = words.minimisers(at, width)
        first, last = _runs(at, words.owner[at], lowest)
        bucket = (_mixed(lowest[first]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first, last, bucket = at[first[order]], at[last[order]], bucket[order]
        start, length = words.first[first], words.after[last + width - 1] - words.first[first] + 1
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(bucket)]):
            part, owner = slice(low, high), words.owner[first[low:high]]
            ends = np.cumsum(length[part])
            text = words.bytes[np.repeat(start[part] - (ends - length[part]), length[part]) + np.arange(ends[-1])]  # with the blank behind
            yield row(int(bucket[low]), ids[owner], tags[owner], words.place[first[part]], last[part] - first[part] + 1, text.tobytes())

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("size", pa.int64()), ("packed", pa.binary())])
        for batch in source:
            ids, tags = batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy()
            texts = batch.column("text").to_pylist()
            for part in in_batches(texts, BATCH_BYTES):
                if rows := list(packed(ids[part], tags[part], texts[part])):
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return batches


def _unpack(width: int):
    """All packed strings of a bucket to the spans of words to remove.

    Of each text only the hashes of its windows are kept, so that a bucket takes little memory.
    """

    def window_hashes(text: bytes, counts: np.ndarray) -> list[np.ndarray]:
        words = Words([text])
        skipped = np.repeat(np.arange(len(counts)) * (width - 1), counts)  # words at the end of a string start no window
        at = np.arange(len(skipped)) + skipped
        return [_range_hashes(words.hashes, at, at + width, base) for base in _WORD_BASES]

    def spans(table: pa.Table) -> pa.Table:
        parts: list[list[np.ndarray]] = [[], [], [], []]
        hashes = []
        to_compare = table.column("bucket")[0].as_py() >= 0
        for packed, size, n in zip(table.column("packed"), table.column("size").to_pylist(), table.column("n").to_pylist()):
            data = pa.decompress(packed.as_buffer(), size, codec="zstd", asbytes=True)
            parts[0].append(np.frombuffer(data[:n * 8], "<i8"))
            for i in range(3):
                parts[i + 1].append(np.frombuffer(data[n * (8 + 4 * i):n * (12 + 4 * i)], "<i4"))
            if to_compare:
                hashes.append(window_hashes(data[n * 20:], parts[3][-1]))
        ids, tags, firsts, counts = map(np.concatenate, parts)
        if to_compare:
            h1, h2 = map(np.concatenate, zip(*hashes))
            hashes.clear()
            starts = np.cumsum(counts) - counts
            order = np.lexsort((firsts, tags, ids))
            counts = counts[order]
            string = np.repeat(order, counts)
            within = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = starts[string] + within
            later, lead = _later_copies(h1[at], h2[at])
            place = firsts[string] + within
            # A repeated row sends the same windows again; these are not copies of themselves.
            other = (ids[string[later]] != ids[string[lead]]) | (tags[string[later]] != tags[string[lead]]) | (place[later] != place[lead])
            later = np.sort(later[other])
            string, place = string[later], place[later]
            first, last = _runs(place, ids[string], tags[string])
            ids, tags, firsts, counts = ids[string[first]], tags[string[first]], place[first], last - first + 1
        return pa.table({"doc_id": ids, "tag": tags, "first": firsts.astype(np.int32),
                         "last": (firsts + counts + width - 2).astype(np.int32)})

    return spans


def repeated_spans(docs: DataFrame, width: int = 20, buckets: int | None = None) -> DataFrame:
    """(doc_id, tag, first, last): spans of words, by number, that repeat earlier text.

    ``docs`` holds doc_id, tag (a hash telling apart texts under one id) and text as
    binary. Without ``buckets`` there are four for each shuffle partition.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.mapInArrow(_pack(buckets, width), PACKED)
            .groupBy("bucket").applyInArrow(_unpack(width), SPANS))


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """(doc_id, text, n_words, n_removed): texts of the words that stay, joined by one blank."""
    named = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("id"), F.hash("doc_id", "text").alias("tag"),
                        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = (repeated_spans(named.select(F.col("id").alias("doc_id"), "tag", "text"), width)
             .groupBy(F.col("doc_id").alias("id"), "tag").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for text, first, last in zip(*(batch.column(c).to_pylist() for c in ("text", "first", "last"))):
                words = text.split()  # bytes split at ASCII white space only
                total.append(len(words))
                if first:
                    depth = np.zeros(len(words) + 1, np.int32)
                    np.add.at(depth, first, 1)
                    np.add.at(depth, np.array(last) + 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                gone.append(total[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(total, pa.int64()),
                                              pa.array(gone, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return (named.join(spans, ["id", "tag"], "left").select("doc_id", "text", "first", "last")
            .mapInArrow(removed, "doc_id long, text string, n_words long, n_removed long"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat earlier passages, and the hash of what stays."""
    return (remove_repeated_passages(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
