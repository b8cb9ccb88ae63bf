"""Token ids of a corpus as binary shards with Elias-Fano document boundaries.

A shard is one row of a Parquet folder: the ids of its documents, in ascending document
id, as one little-endian array of the narrowest width that fits, and two monotone
sequences in Elias-Fano form, the document ids and where each document ends. Parquet
gives atomic, restartable writes to any store that Spark reaches; the binary columns are
the format.

An Elias-Fano sequence of n numbers below u keeps log2(u / n) low bits of each number
packed, and the high bits in unary in at most 3n bits. ``select`` finds the i-th number:
a sample of the positions of every 256th set bit leads near it, and counting bits in the
words from there ends on it. No table of 64-bit offsets exists.

Null texts are empty documents, which still hold their end id. Missing document ids come
first, as -1. Documents with equal ids lie side by side in the order of their text's
hash.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.llm.rows import documents
from wardrobe.llm.wordtable import in_batches, shared_table
from wardrobe.sources.storage import new_work_folder

SAMPLE = 256
SHARD = ("shard long, piece int, n_docs long, n_tokens long, width int, tokens binary, "
         "id_base long, ids binary, ends binary")


class EliasFano:
    """A non-decreasing sequence of non-negative numbers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.int64)
        n = len(numbers)
        top = int(numbers[-1]) + 1 if n else 1
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (numbers[:, None] >> np.arange(low_bits)) & 1
        ones = (numbers >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype(np.uint32))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at >> 3
        word = int(self.high[byte]) >> (at & 7) << (at & 7)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first >> 3:(first + self.low_bits + 7) >> 3].tobytes(), "little")
        return (one - i) << self.low_bits | (packed >> (first & 7)) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """The whole sequence at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        bits = np.unpackbits(self.low, bitorder="little", count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        return ((ones - np.arange(self.n)) << self.low_bits) | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low), len(self.high)], "<i8")
        return b"".join(x.tobytes() for x in (head, self.low, self.high, self.samples.astype("<u4")))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, low, high = map(int, np.frombuffer(data, "<i8", 4))
        at = 32
        return cls(n, low_bits, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low),
                   np.frombuffer(data, "<u4", -1, at + low + high))


def _load(tokenizer: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer)


class _ModelSpelling(dict):
    """How the tokenizer's model spells a letter; None if it isn't kept as one piece. For str.translate."""

    def __init__(self, tokenizer):
        super().__init__()
        self._pieces, self._normal = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.normalizer.normalize_str

    def __missing__(self, point: int) -> str:
        pieces = self._pieces(chr(point))
        self[point] = pieces[0][0] if len(pieces) == 1 and self._normal(chr(point)) == chr(point) else ""
        return self[point]


def _word_encoder(tokenizer: str):
    """Encodes distinct words. Most are plain Latin letters, perhaps with a comma or full stop behind. If the
    tokenizer only lower-cases such words and splits off the sign, they go straight to its model."""
    loaded = _load(tokenizer)
    encode = getattr(loaded, "encode_batch_fast", loaded.encode_batch)
    letters = "abcdefghijklmnopqrstuvwxyzäéß"
    direct = (loaded.normalizer is not None and loaded.pre_tokenizer is not None
              and loaded.normalizer.normalize_str(letters[:-1].upper() + "ß,") == letters + ","
              and all(len(loaded.pre_tokenizer.pre_tokenize_str(letters + sign)) == 2 for sign in ",."))
    model, spelling = loaded.model, _ModelSpelling(loaded) if direct else {}
    signs = {sign: encode([sign], add_special_tokens=False)[0].ids for sign in ",."}

    def words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[list[int]] = [[]] * len(words)
        other = []
        for i, word in enumerate(words):
            stem, sign = (word[:-1], word[-1]) if word[-1:] in signs else (word, "")
            if direct and stem.isalpha() and max(stem) <= "\u00ff":
                ids[i] = [t.id for t in model.tokenize(stem.lower().translate(spelling))] + signs.get(sign, [])
            else:
                other.append(i)
        for i, found in zip(other, encode([words[i] for i in other], add_special_tokens=False)):
            ids[i] = found.ids
        return np.array([i for word in ids for i in word], np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    return words


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_tokens: int = 2_000_000) -> None:
    """Encode (doc_id, text) with a tokenizer file and write the shards to ``folder``.

    Only for tokenizers that drop white space, where a text's ids are its words' ids in
    turn. Documents are range-partitioned by id; a partition is written as pieces of about
    ``shard_tokens`` ids, so a task holds one piece at a time.
    """
    kind = np.dtype("<u2" if max(_load(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_table(("tokenizer", tokenizer), lambda: _word_encoder(tokenizer))
        piece, ids, tokens, counts = 0, [], [], []

        def flush() -> pa.RecordBatch:
            doc_ids, sizes = np.concatenate(ids), np.concatenate(counts)
            row = {"shard": shard, "piece": piece, "n_docs": len(doc_ids), "n_tokens": int(sizes.sum()), "width": kind.itemsize,
                   "tokens": np.concatenate(tokens).tobytes(), "id_base": int(doc_ids[0]),
                   "ids": EliasFano.of(doc_ids - doc_ids[0]).to_bytes(), "ends": EliasFano.of(np.cumsum(sizes)).to_bytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int64()), ("piece", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()),
                ("tokens", pa.binary()), ("id_base", pa.int64()), ("ids", pa.binary()), ("ends", pa.binary())]))

        for batch in batches:
            shard = batch.column("shard")[0].as_py() if batch.num_rows else 0
            texts, doc_ids = batch.column("text").to_pylist(), batch.column("doc_id").to_numpy()
            for part in in_batches(texts):
                # Blanks and line feeds are white space to every such tokenizer; it splits at the others itself.
                words = [text.replace("\n", " ").split(" ") for text in texts[part]]
                found, sizes = table.ids(words)
                whole = np.insert(found.astype(kind), np.cumsum(sizes), end_id)
                ids.append(doc_ids[part])
                tokens.append(whole)
                counts.append(sizes + 1)
                if sum(map(len, tokens)) >= shard_tokens:
                    yield flush()
                    piece, ids, tokens, counts = piece + 1, [], [], []
        if ids:
            yield flush()

    ordered = (docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
               .withColumn("shard", F.spark_partition_id().cast("long")))
    ordered.mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(folder)


def read_documents(spark: SparkSession, folder: str, with_tokens: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, crc32[, tokens]): each stored document.

    ``start`` counts the ids of all documents before it; ``crc32`` is the unsigned checksum of
    its ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(SHARD).parquet(folder)
    # One row per stored piece, without its ids: a running total over this list places the pieces.
    order = Window.orderBy("id_base", "shard", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.select("shard", "piece", "id_base", "n_tokens")
              .select("shard", "piece", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.frombuffer(row["tokens"], f"<u{row['width']}")
                ends = EliasFano.from_bytes(row["ends"]).all()
                ids = EliasFano.from_bytes(row["ids"]).all() + row["id_base"]
                first = np.concatenate(([0], ends[:-1]))
                for at in range(0, len(ids), 1000):
                    part = slice(at, at + 1000)
                    low, high = first[part][0], ends[part][-1]
                    found = tokens[low:high].astype("<u4")
                    offsets = np.append(first[part], high) - low
                    checks = [zlib.crc32(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                    columns = {"doc_id": ids[part], "start": first[part] + row["start"], "n_tokens": np.diff(offsets), "crc32": pa.array(checks, pa.int64())}
                    if with_tokens:
                        columns["tokens"] = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found.astype(np.int32)))
                    yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, crc32 long" + ", tokens array<int>" * with_tokens
    return stored.join(starts, ["shard", "piece"]).mapInArrow(unpack, schema)


def stored_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus' token ids and reports, from the files, where each document lies."""
    folder = new_work_folder(spark, "tokens")
    write_tokens(documents(spark, data_dir), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_documents(spark, folder, with_tokens=False).withColumnRenamed("crc32", "ids_crc32")
