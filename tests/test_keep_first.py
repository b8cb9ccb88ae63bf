"""Repeated-key resolution against a brute-force version on rows built here.

The rows include a hot key holding most of the input, many exact copies of one row,
ties on the ordering columns, nulls in ordering columns and keys that never repeat.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import support
from wardrobe.operators.validation import row_checks
from wardrobe.plans.loading import keep_first, keep_first_of_few, with_rules
from wardrobe.sources.schemas import RAW_SCHEMAS


def brute_force(rows: list[tuple], order_positions: list[int]) -> tuple[list[tuple], list[tuple]]:
    """First row per key in ascending order (nulls first), and every other row."""
    def sort_key(r):
        return tuple((r[i] is not None, r[i]) for i in order_positions)

    by_key: dict[int, list[tuple]] = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    accepted, rest = [], []
    for group in by_key.values():
        group = sorted(group, key=sort_key)
        accepted.append(group[0])
        rest.extend(group[1:])
    return accepted, rest


def _rows() -> list[tuple]:
    rng = random.Random(11)
    rows = [(1, rng.choice(["b", "a", None]), rng.randrange(5)) for _ in range(300)]  # hot key
    rows += [(2, "same", 7)] * 50                                                      # exact copies
    rows += [(3, "x", 1), (3, "x", 1), (3, "x", 0), (3, None, 9)]                      # ties and a null
    rows += [(k, f"v{k}", k) for k in range(10, 40)]                                   # no repeats
    rng.shuffle(rows)
    return rows


def test_keep_first_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, name string, n long").repartition(7)
    accepted, rest = keep_first(df, ["k"], ["name", "n"])
    want_accepted, want_rest = brute_force(rows, [1, 2])
    assert Counter(support.rows_of(accepted)) == Counter(want_accepted)
    assert Counter(support.rows_of(rest)) == Counter(want_rest)


@pytest.mark.parametrize("parts", [1, 5])
def test_keep_first_whole_row_key(spark, parts):
    rows = _rows()
    df = spark.createDataFrame([(k, n) for k, _, n in rows], "k long, n long").repartition(parts)
    accepted, rest = keep_first(df, ["k", "n"], [])
    distinct = Counter((k, n) for k, _, n in rows)
    assert Counter(support.rows_of(accepted)) == Counter(distinct.keys())
    assert Counter(support.rows_of(rest)) == distinct - Counter(distinct.keys())


@pytest.mark.parametrize("most", [0, 3])
def test_keep_first_of_few_matches_brute_force(spark, most):
    rows, held = _rows(), []
    df = spark.createDataFrame(rows, "k long, name string, n long").repartition(7)
    accepted, rest = keep_first_of_few(df, ["k"], ["name", "n"], held, most)
    want_accepted, want_rest = brute_force(rows, [1, 2])
    assert Counter(support.rows_of(accepted)) == Counter(want_accepted)
    assert Counter(support.rows_of(rest)) == Counter(want_rest)
    assert sorted(r.k for r in held[0].collect()) == [1, 2, 3]


def test_rules_are_checked_in_generated_code(spark):
    rentals = spark.createDataFrame([(None, "2021-02-30", None, "", "1.5", 1, None, None)], RAW_SCHEMAS["rentals"])
    checked = with_rules(rentals, row_checks("rentals"))
    assert sorted(checked.first().reject_rules) == ["parse", "required"]
    assert checked._jdf.queryExecution().executedPlan().toString().startswith("*(1) Project")


def test_keep_first_of_pairs_is_hashed_and_moves_few_rows(spark):
    rng = random.Random(5)
    rows = [(k, p, rng.choice([None, 1, 2, 3])) for k in range(40) for p in range(3) for _ in range(1 + (k == 7) * 20 + (k % 9 == 0))]
    df = spark.createDataFrame(rows, "k long, p long, n long").repartition(7, "k")
    held = []
    accepted, rest = keep_first(df, ["k", "p"], ["n"], held)
    pairs = [((k, p), n) for k, p, n in rows]
    want_accepted, want_rest = brute_force(pairs, [1])
    assert Counter(((k, p), n) for k, p, n in support.rows_of(accepted)) == Counter(want_accepted)
    assert Counter(((k, p), n) for k, p, n in support.rows_of(rest)) == Counter(want_rest)
    assert {r.k for r in held[0].collect()} == {k for k in range(40) if k == 7 or k % 9 == 0}
    assert "SortAggregate" not in accepted._jdf.queryExecution().executedPlan().toString()
