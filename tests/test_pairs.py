"""Pairs within groups: the blocked self-join against a brute-force pairing.

Block sizes far below the group sizes force hot groups to be split, so the copied
and re-keyed rows are exercised on small inputs.
"""

from __future__ import annotations

import itertools
import os
import random

import pytest

import support
from golden import golden
from wardrobe.operators.pairs import pairs_within_groups
from wardrobe.plans import matching
from wardrobe.sources.tables import Tables


def brute_force(rows: list[tuple[str, int]]) -> list[tuple]:
    by_group: dict[str, set[int]] = {}
    for g, m in rows:
        by_group.setdefault(g, set()).add(m)
    return [(g, a, b) for g, ms in by_group.items() for a, b in itertools.combinations(sorted(ms), 2)]


@pytest.mark.parametrize("block_size", [1, 2, 3, 7, 4096])
def test_pairs_match_brute_force(spark, block_size):
    rng = random.Random(7)
    # One hot group with most members, a few mid-sized ones, singletons and an empty string key.
    rows = [("hot", i) for i in range(60)]
    rows += [(f"g{k}", rng.randrange(200)) for k in range(10) for _ in range(rng.randrange(1, 9))]
    rows += [("", 5), ("", 900), ("solo", 1)]
    members = spark.createDataFrame(sorted(set(rows)), "g string, m long")
    got = support.rows_of(pairs_within_groups(members, "g", "m", "a", "b", block_size))
    ok, why = support.same_multiset(got, brute_force(sorted(set(rows))))
    assert ok, why


def test_copied_members_are_not_broadcast(spark):
    """Members exploded from a few rows look small to the planner, which would gather them in the driver."""
    few = spark.range(20).selectExpr("id AS m", "explode(sequence(id, id + 50)) AS g")
    pairs = pairs_within_groups(few.distinct(), "g", "m", "a", "b")
    assert pairs.count() == sum(51 - (b - a) for a, b in itertools.combinations(range(20), 2))
    pairs.collect()
    joins = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "_x" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_block_size_must_be_positive(spark):
    members = spark.createDataFrame([("x", 1)], "g string, m long")
    with pytest.raises(ValueError):
        pairs_within_groups(members, "g", "m", "a", "b", 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matching_jobs_with_small_blocks_match_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = support.duck(path)
    t = Tables.from_folder(spark, path)
    support.assert_same(matching.duplicate_customer_candidates(t, block_size=2), con,
                        matching.DUPLICATE_CUSTOMER_CANDIDATES_SQL)
    support.assert_same(matching.product_co_rental_pairs(t, 5, block_size=2), con,
                        matching.PRODUCT_CO_RENTAL_PAIRS_SQL)


def test_slips_of_the_pen(spark):
    """Made-up names: a letter added, left out, replaced or swapped; two slips, or one in each name, are no match."""
    names = [(1, "Jana", "Novák"), (2, "JANA", "novak "), (3, "Jana", "Nvoák"), (4, "Jna", "Novák"), (5, "Jna", "Nováková"), (6, "Jana", "Novok"),
             (7, "Jan", "Nova"), (1, "Jana", "Novák"), (2, "Jana", "Novákk"), (8, "J", "Li"), (9, "K", "Li"), (10, "Jana", None), (11, "-", "Novák")]
    rows = [(i, first, last, None, None, None, None, "Brno", None, None) for i, first, last in names]
    pairs = matching.misspelt_customer_pairs(golden(spark, customers=rows), block_size=2)
    assert sorted(map(tuple, pairs.collect())) == [(1, 2, 0), (1, 3, 1), (1, 4, 1), (1, 6, 1), (2, 3, 1), (2, 4, 1), (2, 6, 1), (8, 9, 1)]
