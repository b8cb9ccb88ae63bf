"""Language identification by cross-parsing entropy.

A suffix automaton per language recognises every substring of that language's sample
text. A document is parsed against each automaton into the longest phrases the sample
contains; the language that needs the fewest phrases, each costing the logarithm of its
sample's length, wins. Texts are parsed as UTF-8 bytes, so scripts with thousands of letters
need no larger tables than others; a byte that the sample lacks is a phrase of its own. The
automata are flat transition tables, so many pieces of text advance through them together.

The sample is the only thing learned, and it is bounded: ``sample_rows`` documents per
language, chosen by a hash of their text, with up to ``text_chars`` characters of each and
``sample_bytes`` bytes together. Every document is then parsed whole, in pieces of ``PIECE`` bytes.

Null texts and texts without a letter get ``und`` and score 0. Without labelled text,
every text does. Ties go to the language first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.llm.rows import documents

PIECE = 256
#: Characters parsed at once; bounds the arrays a task holds.
BATCH_CHARS = 4_000_000


@dataclass
class Model:
    """``symbols`` numbers the bytes: 0 for ASCII other than letters, 1 for bytes in no sample.
    ``steps[language]`` maps state * symbols + symbol to the next state * symbols, or, where a
    phrase ends, to minus that of the next phrase."""

    symbols: np.ndarray
    languages: list[str]
    steps: list[np.ndarray]
    phrase_bits: np.ndarray

    def __getstate__(self) -> dict:
        """Few steps continue a phrase; only these are sent to tasks, with one row of those that end it."""
        width = int(self.symbols.max()) + 1
        sparse = [(len(s) // width, -np.maximum(s[:width], 0) - 1, np.flatnonzero(s > 0).astype(np.int32), s[s > 0]) for s in self.steps]
        return {**self.__dict__, "steps": sparse}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, steps=[np.tile(ends, states) for states, ends, _, _ in state["steps"]])
        for steps, (_, _, at, to) in zip(self.steps, state["steps"]):
            steps[at] = to


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)


def _numbered(samples: list[np.ndarray]) -> np.ndarray:
    """The symbol of each byte value."""
    symbols = np.ones(256, np.uint8)
    seen = np.unique(np.concatenate([*samples, np.array([], np.uint8)]))
    letters = [b for b in seen.tolist() if b >= 128 or chr(b).isalpha()]
    symbols[letters] = np.arange(2, len(letters) + 2)
    symbols[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return symbols


def _automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``symbols``, as described at ``Model.steps``."""
    longest, link, following = [0], [-1], [{}]
    last = 0
    for symbol in symbols:
        state = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        following.append({})
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            after = following[at][symbol]
            if longest[after] == longest[at] + 1:
                link[state] = after
            else:  # split the state whose longest string is too long to be a suffix here
                split = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[after])
                following.append(dict(following[after]))
                while at >= 0 and following[at].get(symbol) == after:
                    following[at][symbol] = split
                    at = link[at]
                link[after] = link[state] = split
        last = state
    steps = np.zeros((len(longest), width), np.int32)
    for state, after in enumerate(following):
        for symbol, target in after.items():
            steps[state, symbol] = target * width
    first = np.where(steps[0] > 0, steps[0], np.int32(0))
    return np.where(steps > 0, steps, -first - 1).ravel().astype(np.int32)


def learn(labelled: DataFrame, sample_rows: int = 400, text_chars: int = 4000, sample_bytes: int = 60_000) -> Model:
    """Build the automata from (text, lang); rows where either is missing are not used."""
    rows = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    first = Window.partitionBy("lang").orderBy("order", "text")
    sample = (rows.select("lang", F.xxhash64("text").alias("order"), F.substring("text", 1, text_chars).alias("text"))
              .withColumn("n", F.row_number().over(first)).filter(F.col("n") <= sample_rows)
              .orderBy("lang", "n").collect())
    texts: dict[str, str] = {}
    for row in sample:
        texts[row["lang"]] = (texts.get(row["lang"], "") + "\n" + row["text"])[:sample_bytes]
    samples = [_bytes(text)[:sample_bytes] for text in texts.values()]
    symbols = _numbered(samples)
    steps = [_automaton(_squeezed(symbols[sample]).tolist(), int(symbols.max()) + 1) for sample in samples]
    bits = np.log2([max(2, len(sample)) for sample in samples])
    return Model(symbols, list(texts), steps, bits)


def _squeezed(symbols: np.ndarray) -> np.ndarray:
    """Runs of gaps become one gap."""
    return symbols[(symbols != 0) | (np.concatenate(([1], symbols[:-1])) != 0)]


def phrase_counts(texts: list[str], model: Model) -> np.ndarray:
    """Phrases that each text (row) needs in each language (column)."""
    counts = np.zeros((len(texts), len(model.languages)), np.int64)
    start = 0
    while start < len(texts):
        end, chars = start, 0
        while end < len(texts) and (end == start or chars + len(texts[end]) <= BATCH_CHARS):
            chars += len(texts[end])
            end += 1
        parts = [_squeezed(model.symbols[_bytes(text)]) for text in texts[start:end]]
        pieces = np.array([-(-len(p) // PIECE) for p in parts])
        # One column per piece; the longest first, so that each step works on a block of columns.
        flat = np.concatenate([*parts, np.zeros(PIECE, np.uint8)])
        owner = np.repeat(np.arange(start, end), pieces)
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(starts, pieces) + within * PIECE
        length = np.minimum(PIECE, np.repeat([len(p) for p in parts], pieces) - within * PIECE)
        order = np.argsort(-length, kind="stable")
        begin, owner, length = begin[order], owner[order], length[order]
        active = np.searchsorted(-length, -np.arange(PIECE), side="left")
        columns = [flat[begin[:n] + i] for i, n in enumerate(active) if n]
        for language, steps in enumerate(model.steps):
            state = np.zeros(len(begin), np.int32)
            phrases = np.ones(len(begin), np.int32)
            for symbols in columns:
                n = len(symbols)
                after = steps[state[:n] + symbols]
                ended = after < 0
                phrases[:n] += ended
                state[:n] = np.where(ended, -after - 1, after)
            counts[:, language] += np.bincount(owner, phrases, len(texts)).astype(np.int64)
        start = end
    return counts


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` with lang_pred and score (0 to 1: how far the next language is behind)."""
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*columns).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            best = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            rows = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
            if rows and model.languages:
                cost = phrase_counts([texts[i] for i in rows], model) * model.phrase_bits
                ranked = np.sort(cost, axis=1)
                best[rows] = cost.argmin(axis=1)
                score[rows] = 1 - ranked[:, 0] / ranked[:, 1] if cost.shape[1] > 1 else 1.0
            names = pa.array([model.languages[i] if i >= 0 else "und" for i in best], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], names, pa.array(score)],
                                             names=[*columns, "lang_pred", "score"])

    return docs.select(*columns).mapInArrow(predict, schema)


def held_out() -> Column:
    """A quarter of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = documents(spark, data_dir)
    model = learn(docs.filter(~F.coalesce(held_out(), F.lit(False))).select("text", "lang"))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"))
