"""Token ids of texts from those of their distinct words.

Tokenizers that never join characters across white space give a text the ids of its
words in turn. Words repeat, so each distinct word is encoded once and its ids are kept
in flat arrays, from which the ids of many texts are gathered together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice, repeat

import numpy as np


class WordTable:
    """Keeps the ids of the first ``limit`` words met; later ones, and those over ``longest`` characters, only while a batch needs them."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 600_000, longest: int = 40):
        self._encode, self._limit, self._longest = encode, limit, longest
        self._known: dict[str, int] = {}
        self._ids, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (given as lists of words) in one array, and how many each text has."""
        words = list(chain.from_iterable(texts))
        found = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        ids, counts = self._ids, self._counts
        missing = np.flatnonzero(found < 0)
        if len(missing):
            distinct = sorted(dict.fromkeys(words[i] for i in missing), key=lambda word: len(word) > self._longest)  # long ones last
            new = {word: i for i, word in enumerate(distinct, len(counts))}
            found[missing] = [new[words[i]] for i in missing]
            more, lengths = self._encode(distinct)
            keep = len(counts) + sum(len(word) <= self._longest for word in distinct)
            ids, counts = np.concatenate([ids, more]), np.concatenate([counts, lengths])
            if keep <= self._limit:
                self._known.update(islice(new.items(), keep - len(self._counts)))
                self._ids, self._counts = ids[:counts[:keep].sum()].copy(), counts[:keep].copy()
        starts = np.cumsum(counts) - counts
        each = counts[found]
        before = np.cumsum(each) - each
        out = ids[np.repeat(starts[found] - before, each) + np.arange(int(each.sum()))]
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        return out, np.bincount(owner, each, len(texts)).astype(np.int64)


_TABLES: dict[object, WordTable] = {}


def shared_table(key: object, encoder: Callable[[], Callable[[list[str]], tuple[np.ndarray, np.ndarray]]]) -> WordTable:
    """The table of ``key``, kept by the worker process from task to task; the last one only."""
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = WordTable(encoder())
    return _TABLES[key]


def in_batches(texts: list[str | None], chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of about ``chars`` characters each; a longer text stands alone, a missing one counts as empty."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text or "") > chars:
            yield slice(start, i)
            start, total = i, 0
        total += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))
