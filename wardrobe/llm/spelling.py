"""Spelling variants: rare words one slip away from a frequent one.

Two words are near if one letter added, left out or replaced turns one into the other. Such
a slip changes the counts of a word's letters by two in all at most, so near words are close
as vectors of letter counts, where a k-d tree finds them. Words of one length make one tree,
and every word searches the trees of its own and both neighbouring lengths. Boxes of the tree
that are further away than two are left out, and the letters of what remains are compared in
order.

The upper part of each tree deals the words out to tasks. It splits the words of a length
until a cell holds about ``cell`` of them, judged by a sample of ``sample`` words, chosen by
hash; the sample only decides where the cuts are. A word is stored in one cell and sent to
all cells within reach. Each cell answers how many near words it holds and which is the most
frequent, so no pairs of words are ever stored.

A word's form is its most frequent near word if that occurs at least ``factor`` times as often.
Forms may have forms of their own; following them to the end gives the word's root.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF. Missing and empty texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrobe.llm.rows import ascii_lower, broadcast_if_small
from wardrobe.sources.storage import checkpointed

#: Letters are counted in this many classes, a-z apart and the others by their code.
CLASSES = 32
#: Words of a node that are compared without a further split, and comparisons made at once.
LEAF, PAIRS = 512, 1 << 20


def words_of(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, word): every occurrence of a word of at least ``min_length`` letters, A-Z in lower case."""
    found = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def counted(words: DataFrame, min_count: int = 2) -> DataFrame:
    """(word, n): the words that occur at least ``min_count`` times."""
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


# --------------------------------------------------------------------------- letter counts and trees

def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each class of letters."""
    places = np.arange(len(letters))[:, None] * CLASSES + letters % CLASSES
    return np.bincount(places.ravel(), minlength=len(letters) * CLASSES).reshape(-1, CLASSES).astype(np.int32)


def _split(counts: np.ndarray) -> tuple[int, int] | None:
    """The class and count at which words part most evenly: those above it go to the right."""
    best, evenness = None, 0
    for letter in np.argsort(-counts.var(axis=0), kind="stable")[:4].tolist():
        middle = int(np.median(counts[:, letter]))
        for cut in (middle - 1, middle):
            right = int((counts[:, letter] > cut).sum())
            if min(right, len(counts) - right) > evenness:
                best, evenness = (letter, cut), min(right, len(counts) - right)
    return best


def _cells(counts: np.ndarray, most: float) -> list:
    """A tree as nested [class, cut, left, right], whose leaves hold at most ``most`` of ``counts`` and are empty lists."""
    split = _split(counts) if len(counts) > most else None
    if split is None:
        return []
    right = counts[:, split[0]] > split[1]
    return [*split, _cells(counts[~right], most), _cells(counts[right], most)]


def _reached(tree: list, counts: np.ndarray, rows: np.ndarray, gaps: np.ndarray, reach: int, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows within ``reach`` of it) for all cells; ``gaps`` says how far each row is from this one in each class."""
    if not tree:
        yield name, rows
        return
    letter, cut, *sides = tree
    for side, away in enumerate((counts[rows, letter] - cut, cut + 1 - counts[rows, letter])):
        there = gaps.copy()
        there[:, letter] = np.maximum(there[:, letter], away)
        near = there.sum(axis=1) <= reach
        if near.any():
            yield from _reached(sides[side], counts, rows[near], there[near], reach, 2 * name + side)


# --------------------------------------------------------------------------- searching one cell

def _one_slip(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` is one slip from the same row of ``b``, which is as long or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    differs = a != b[:, :-1]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])
    return ((a == b[:, 1:]) | (np.arange(a.shape[1]) < first[:, None])).all(axis=1)


def _search(stored: np.ndarray, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of ``asking``, rows of ``stored``) that are one slip apart."""
    # Counts are whole numbers, which 32 bits hold exactly, squares included, up to 2,000 letters.
    exact = np.float32 if stored.shape[1] <= 2000 else np.float64
    held, asked = _counts(stored).astype(exact), _counts(asking).astype(exact)
    one = np.ones((len(stored), 1), exact), np.ones((len(asking), 1), exact)
    # The product of these is the squared distance.
    points = np.hstack([held, (held * held).sum(axis=1, keepdims=True), one[0]])
    queries = np.hstack([-2 * asked, one[1], (asked * asked).sum(axis=1, keepdims=True)])
    reach = 2 if stored.shape[1] == asking.shape[1] else 1
    todo = [(np.arange(len(stored)), np.arange(len(asking)))]
    while todo:
        node, rows = todo.pop()
        low, high = held[node].min(axis=0), held[node].max(axis=0)
        # A box is as far away as the counts lie outside it.
        away = np.maximum(low - asked[rows], 0).sum(axis=1) + np.maximum(asked[rows] - high, 0).sum(axis=1)
        rows = rows[away <= reach]
        if not len(rows):
            continue
        split = _split(held[node]) if len(node) > LEAF else None
        if split:
            right = held[node, split[0]] > split[1]
            todo += [(node[~right], rows), (node[right], rows)]
            continue
        step = max(1, PAIRS // len(node))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            # Anagrams can't be told apart by their counts, so a node may be large.
            for start in range(0, len(node), PAIRS):
                part = node[start:start + PAIRS]
                # Between words of these lengths, squared distances are within reach just where the L1 distances are.
                q, s = np.divmod(np.flatnonzero(queries[some] @ points[part].T <= reach), len(part))
                q, s = some[q], part[s]
                short, long = (asking[q], stored[s]) if asking.shape[1] <= stored.shape[1] else (stored[s], asking[q])
                near = _one_slip(short, long)
                yield q[near], s[near]


def _answers(cell: pa.Table) -> pa.Table:
    """(word, near, best_n, best): what this cell's stored words say about each word that reaches it."""
    words, n = np.array(cell.column("word").to_pylist(), object), cell.column("n").to_numpy()
    own, length = cell.column("own").to_numpy(zero_copy_only=False), np.array([len(w) for w in words])
    stored = np.flatnonzero(own)
    # In order of how good a form they are, so that the first near word is the best.
    stored = stored[sorted(range(len(stored)), key=lambda i: (-n[stored[i]], words[stored[i]]))]
    out = []
    for size in np.unique(length).tolist() if len(stored) else []:
        asking = np.flatnonzero(length == size)
        near, best = np.zeros(len(asking), np.int64), np.full(len(asking), len(stored))
        for q, s in _search(_letters(words[stored].tolist()), _letters(words[asking].tolist())):
            near += np.bincount(q, minlength=len(asking))
            np.minimum.at(best, q, s)
        some = np.flatnonzero(near)
        found = stored[best[some]]
        out.append(pa.table({"word": pa.array(words[asking[some]], pa.string()), "near": near[some],
                             "best_n": n[found], "best": pa.array(words[found], pa.string())}))
    return pa.concat_tables(out) if out else pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.int64()),
                                                       "best_n": pa.array([], pa.int64()), "best": pa.array([], pa.string())})


def near_words(words: DataFrame, cell: int = 20_000, sample: int = 50_000) -> DataFrame:
    """(word, near, best_n, best): each word of (word, n) with near words, how many, and the most frequent of them.

    Ties go to the word first in code-point order. Words must be distinct.
    """
    some = words.select("word").orderBy(F.xxhash64("word")).limit(sample).collect()
    share = len(some) / max(1, words.count())
    by_length: dict[int, list[str]] = {}
    for row in some:
        by_length.setdefault(len(row["word"]), []).append(row["word"])
    trees = {length: _cells(_counts(_letters(group)), cell * share) for length, group in by_length.items()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
            length = np.array([len(w) for w in texts], np.int64)
            for size in np.unique(length).tolist():
                rows = np.flatnonzero(length == size)
                counts = _counts(_letters(texts[rows].tolist()))
                for other in (size - 1, size, size + 1):
                    start = (np.arange(len(rows)), np.zeros_like(counts))
                    home = np.zeros(len(rows), np.int64)
                    if other == size:
                        for name, there in _reached(trees.get(other, []), counts, *start, reach=0):
                            home[there] = name
                    for name, there in _reached(trees.get(other, []), counts, *start, reach=2 if other == size else 1):
                        picked = rows[there]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(there), other)), pa.array(np.full(len(there), name)), pa.array(texts[picked], pa.string()),
                             pa.array(n[picked]), pa.array(home[there] == name)], names=["length", "cell", "word", "n", "own"])

    sent = words.select("word", "n").mapInArrow(send, "length long, cell long, word string, n long, own boolean")
    answers = sent.groupBy("length", "cell").applyInArrow(_answers, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    return (answers.groupBy("word").agg(F.sum("near").alias("near"), best)
            .select("word", "near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best")))


# --------------------------------------------------------------------------- forms and roots

def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the end of each chain. Each turn doubles how far a word looks along it."""
    reached, open_ = forms.toDF("word", "root"), 1
    while open_:
        further = reached.toDF("_word", "_root")
        reached = checkpointed(reached.join(further, F.col("root") == F.col("_word"), "left")
                               .select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")))
        open_ = reached.filter("moved").limit(1).count()
        reached = reached.drop("moved")
    return reached


def spelling_groups(words: DataFrame, factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in (word, n)."""
    words = checkpointed(words)
    near = words.join(near_words(words), "word", "left")
    form = F.when(F.col("best_n") >= factor * F.col("n"), F.col("best"))
    near = checkpointed(near.select("word", form.alias("form"), "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
                                    F.when(form.isNotNull(), F.col("best_n")).alias("form_n")))
    roots = _roots(checkpointed(near.filter("form IS NOT NULL").select("word", "form")))
    return (near.join(broadcast_if_small(roots), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
