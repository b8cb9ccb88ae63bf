"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Pieces never reach across the blank that starts a word, so each distinct word is encoded
once. Long words, as in scripts without blanks, are first cut between characters that no
piece holds side by side. Words of equal length advance together: for every end position, the hashes of all
substrings that end there probe the sorted hashes of the pieces, and a vectorised maximum
picks the last piece, whose start is the way back.

What the maximum ranks depends on the model. A unigram model adds up the pieces' scores.
A BPE model is defined by its merges instead: there a piece may follow another exactly if
merging their joined text would leave the two as they are, and one candidate at each
position passes that test. Either way the ids are those of the SentencePiece library.

Only models without their own text normalisation are taken. Characters that no piece
covers become byte pieces, or the unknown piece in a model without these. Null and empty
texts have no ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.rows import documents
from wardrobe.llm.wordtable import in_batches, shared_table

BASE = 0x9E3779B97F4A7C15
BLANK = "▁"
NEVER = np.iinfo(np.int32).max
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


@dataclass
class Pieces:
    """A model's pieces. ``rank`` orders the merges; ``left`` and ``right`` are what a piece is merged from."""

    bpe: bool
    unknown: int
    bytes: dict[int, int]
    texts: list[bytes]
    known: dict[str, int]
    score: np.ndarray
    rank: np.ndarray
    left: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    right: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))


def load_pieces(path: str) -> Pieces:
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return pieces_of(model)


def pieces_of(model) -> Pieces:
    rules, kind = model.normalizer_spec, model.trainer_spec.model_type
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or kind not in (1, 2):
        raise ValueError("only unigram and BPE models that leave the text as it is are supported")
    known = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
    if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in known):
        raise ValueError("pieces that reach across words are not supported")
    score = np.array([p.score for p in model.pieces])
    rank = np.searchsorted(np.unique(-score), -score).astype(np.int32)
    numbers = {int(p.piece[3:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
    texts = [p.piece.replace(BLANK, " ").encode() if p.type in (NORMAL, USER_DEFINED) else b"" for p in model.pieces]
    for byte, i in numbers.items():
        texts[i] = bytes([byte])
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
    texts[unknown] = model.trainer_spec.unk_surface.encode()
    pieces = Pieces(kind == 2, unknown, numbers, texts, known, score, rank)
    if pieces.bpe:
        pieces.left, pieces.right = np.full((2, len(texts)), -1, np.int32)
        for piece, i in known.items():
            if len(piece) > 1:
                parts = merge(list(piece), pieces, stop=2)
                if len(parts) == 2 and all(p in known for p in parts):
                    pieces.left[i], pieces.right[i] = known[parts[0]], known[parts[1]]
                else:  # no order of merges makes this piece
                    pieces.left[i] = -2
    return pieces


def merge(parts: list[str], pieces: Pieces, stop: int = 1) -> list[str]:
    """Merge neighbours, the best-ranked piece first and the leftmost of equals, down to ``stop`` parts."""
    while len(parts) > stop:
        ranks = [pieces.rank[i] if (i := pieces.known.get(a + b)) is not None else NEVER for a, b in zip(parts, parts[1:])]
        best = min(range(len(ranks)), key=ranks.__getitem__)
        if ranks[best] == NEVER:
            break
        parts = [*parts[:best], parts[best] + parts[best + 1], *parts[best + 2:]]
    return parts


class Cutter:
    """Cuts words where no piece can reach across, which changes no ids."""

    def __init__(self, pieces: Pieces, longest: int = 24):
        self.longest = longest
        self.pairs = np.array(sorted({ord(a) << 21 | ord(b) for piece in pieces.known for a, b in zip(piece, piece[1:])} | {0}), np.int64)

    def cut(self, words: list[str]) -> list[str]:
        """The words in turn, those over ``longest`` characters in parts."""
        if max(map(len, words), default=0) <= self.longest:
            return words
        out: list[str] = []
        for word in words:
            if len(word) <= self.longest:
                out.append(word)
                continue
            points = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
            pairs = points[:-1] << 21 | points[1:]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            cuts = [0, *(np.flatnonzero(self.pairs[at] != pairs) + 1).tolist(), len(word)]
            out += [word[a:b] for a, b in zip(cuts, cuts[1:])]
        return out


class Encoder:
    """Encodes distinct words; one per task."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.longest = max(map(len, pieces.known), default=1)
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, BASE, np.uint64)])
        self.hash = np.zeros(len(pieces.texts), np.uint64)
        self.length = np.zeros(len(pieces.texts), np.int64)
        for piece, i in pieces.known.items():
            self.length[i] = len(piece)
            self.hash[i] = sum(ord(c) * pow(BASE, len(piece) - 1 - n, 1 << 64) for n, c in enumerate(piece)) % (1 << 64)
        usable = np.array([i for i in pieces.known.values() if not pieces.bpe or pieces.left[i] != -2], np.int64)
        usable = usable[np.argsort(self.hash[usable])]
        self.keys, self.ids = self.hash[usable], usable
        self.pairs = np.full(1 << 20, -1, np.int64)  # pairs tested lately, times two, plus the answer

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """The ids of the pieces with these hashes, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.ids[at], -1)

    def follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces a and b together leaves exactly these two."""
        code = a * len(self.hash) + b
        slot = ((code.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(44)).astype(np.int64)
        answer = self.pairs[slot]
        new = np.flatnonzero(answer >> 1 != code)
        if len(new):
            answer[new] = code[new] * 2 + self._stay_apart(a[new], b[new])
            self.pairs[slot[new]] = answer[new]
        return (answer & 1).astype(bool)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Go back in time from the finished pieces: at each moment, the parts that touch must not have merged."""
        apart, rows = np.ones(len(a), bool), np.arange(len(a))
        left, right, rank = self.pieces.left, self.pieces.right, self.pieces.rank
        until_a, until_b = np.full((2, len(a)), NEVER)
        while len(rows):
            joined = self.probe(self.hash[a] * self.powers[np.minimum(self.length[b], self.longest)] + self.hash[b])
            when = np.where((joined >= 0) & (self.length[a] + self.length[b] <= self.longest), rank[joined], NEVER)
            merged = (when < until_a) & (when <= until_b) & (when < NEVER)
            apart[rows[merged]] = False
            made_a, made_b = (np.where(left[x] >= 0, rank[x], -1) for x in (a, b))
            go = ~merged & (np.maximum(made_a, made_b) >= 0)
            undo = made_a > made_b
            until_a, until_b = np.where(undo, made_a, until_a)[go], np.where(undo, until_b, made_b)[go]
            a, b, rows = np.where(undo, right[a], a)[go], np.where(undo, b, left[b])[go], rows[go]
        return apart

    def equal_length(self, words: list[str]) -> list[np.ndarray]:
        """Viterbi over words of one length; returns the pieces from the last to the first, -1 as filler."""
        size = len(words[0])
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size).T.astype(np.uint64)
        n, unknown, rows = len(words), self.pieces.unknown, np.arange(len(words))
        last = np.full((size + 1, n), -1, np.int64)
        back = np.ones((size + 1, n), np.int64)
        best = np.zeros((size + 1, n))
        lowest = self.pieces.score.min() - 10
        for end in range(1, size + 1):
            hashes, value = np.zeros(n, np.uint64), np.full(n, -np.inf)
            for length in range(1, min(end, self.longest) + 1):
                start = end - length
                hashes = hashes + points[start] * self.powers[length - 1]
                piece = self.probe(hashes)
                if length == 1:
                    piece[piece < 0] = unknown
                open_ = np.flatnonzero(piece >= 0)
                ids = piece[open_]
                if self.pieces.bpe:
                    before = last[start][open_]
                    free = (ids == unknown) | (before == unknown) | (before < 0)
                    free[~free] = self.follows(before[~free], ids[~free])
                    offer = np.where(free, 0.0, -np.inf)
                else:
                    offer = best[start][open_] + np.where(ids == unknown, lowest, self.pieces.score[ids])
                better = (offer >= value[open_]) & (offer > -np.inf)  # of equals, the longer last piece
                chosen = open_[better]
                value[chosen], last[end, chosen], back[end, chosen] = offer[better], ids[better], length
            best[end] = value
        steps, at = [], np.full(n, size)
        while (at > 0).any():
            steps.append(np.where(at > 0, last[at, rows], -1))
            at = np.maximum(at - back[at, rows], 0)
        return steps

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in one array, and how many each has."""
        out: list[np.ndarray | list[int]] = [[]] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if self.pieces.bpe and word.startswith(BLANK * 2):  # blanks in a row have equal ranks, so their order decides
                out[i] = [x for part in merge(list(word), self.pieces) for x in self.ids_of(part)]
            else:
                by_length.setdefault(len(word), []).append(i)
        for length, group in by_length.items():
            if not length:
                continue
            found = np.stack(self.equal_length([words[i] for i in group])[::-1], axis=1)
            odd = (found == self.pieces.unknown).any(axis=1).tolist()
            sizes = (found >= 0).sum(axis=1)
            for i, ids, strange in zip(group, np.split(found[found >= 0], np.cumsum(sizes)[:-1]), odd):
                out[i] = self.spelled(words[i], ids.tolist()) if strange else ids
        counts = np.fromiter(map(len, out), np.int64, len(out))
        return np.concatenate([*out, []]).astype(np.int32), counts

    def ids_of(self, part: str) -> list[int]:
        """A piece's id; for a character without one, its bytes."""
        i = self.pieces.known.get(part)
        if i is not None:
            return [i]
        return [self.pieces.bytes[b] for b in part.encode("utf-8", "replace")] if self.pieces.bytes else [self.pieces.unknown]

    def spelled(self, word: str, ids: list[int]) -> list[int]:
        out, at = [], 0
        for i in ids:
            length = 1 if i == self.pieces.unknown else int(self.length[i])
            out += self.ids_of(word[at]) if i == self.pieces.unknown else [i]
            at += length
        return out


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, ids): each text's piece ids."""
    words = re.compile(f"{BLANK}*[^{BLANK}\n]+|\n|{BLANK}+" if not any("\n" in p for p in pieces.known) else f"{BLANK}*[^{BLANK}]+|{BLANK}+")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(pieces)
        table = shared_table(("pieces", zlib.crc32(b"|".join(pieces.texts)), pieces.bpe), lambda: Encoder(pieces).encode)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in in_batches(texts):
                ids, counts = table.ids([cutter.cut(words.findall(BLANK + text.replace(" ", BLANK))) if text else [] for text in texts[part]])
                offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.start:part.stop],
                                                  pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """All columns of ``encoded`` with ``text``, the text that ``ids`` stand for."""
    columns = [c for c in encoded.columns if c != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sizes = np.frombuffer(b"".join(pieces.texts), np.uint8), np.array([len(t) for t in pieces.texts])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = part.column("ids").flatten().to_numpy()
                ends = np.cumsum(sizes[ids])
                places = np.repeat(starts[ids] - ends + sizes[ids], sizes[ids]) + np.arange(ends[-1] if len(ids) else 0)
                spelled = letters[places].tobytes()
                counts = part.column("ids").value_lengths().fill_null(0).to_numpy()
                cuts = np.r_[0, ends][np.r_[0, np.cumsum(counts)]].tolist()
                texts = [spelled[a + 1:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]  # without the blank put in front
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], pa.array(texts, pa.string())], names=[*columns, "text"])

    return encoded.select(*columns).mapInArrow(decode, encoded.select(*columns).withColumn("text", F.lit("")).schema)


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piece ids, their number, and the hash of the text decoded from them."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = decode_texts(encode_texts(documents(spark, data_dir), pieces), pieces)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), F.sha2("text", 256).alias("text_sha256"))
