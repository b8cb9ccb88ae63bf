"""Jobs whose answer is an estimate, a sample or a model, checked against exact values.

Estimates are compared with exact DuckDB results within their stated bounds; the
sample by its bounds and determinism; the kind model by held-out accuracy; the
segments by the exact figures they are built from.
"""

from __future__ import annotations

import bisect
import math
import os
from collections import Counter, defaultdict

import pytest

import support
from wardrobe.plans import analytics
from wardrobe.plans.sql_parts import CURRENT_RENTALS_SQL, CURRENT_TYPED_RENTALS_SQL
from wardrobe.sources.tables import Tables

FOLDERS = ("sf0.01", "odd")


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customer_estimate_within_five_percent(spark, folder):
    t = Tables.from_folder(spark, _folder(folder))
    got = {r["month"]: r for r in analytics.approx_distinct_customers_monthly(t).collect()}
    exact = support.duck(_folder(folder)).execute(analytics.APPROX_DISTINCT_CUSTOMERS_MONTHLY_SQL).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, rows, customers in exact:
        assert got[month]["row_count"] == rows
        assert abs(got[month]["customers_estimate"] - customers) <= 0.05 * customers


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_meet_rank_bound(spark, folder):
    t = Tables.from_folder(spark, _folder(folder))
    got = {r["event_name"]: r for r in analytics.approx_price_quantiles(t).collect()}
    prices = defaultdict(list)
    sql = f"SELECT event_name, price FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE price IS NOT NULL"
    for event, price in support.duck(_folder(folder)).execute(sql).fetchall():
        prices[event].append(price)
    assert set(got) == set(prices)
    for event, values in prices.items():
        values.sort()
        n = len(values)
        row = got[event]
        assert row["rentals"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert first <= last, f"{value} does not occur in {event!r}"
            # Some rank of the value lies within the bound.
            nearest = min(max(q * n, first), last)
            assert abs(nearest - q * n) <= 0.01 * n + 1


def test_stratified_sample_bounds_and_determinism(spark):
    folder = _folder("sf0.01")
    t = Tables.from_folder(spark, folder)
    sample = analytics.stratified_rental_sample(t, 0.01, seed=7)
    rows = support.rows_of(sample)
    current = Counter(support.sql_rows(support.duck(folder), CURRENT_RENTALS_SQL))
    assert all(current[r] > 0 for r in rows)
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))
    strata = Counter(r[3] for r in current.elements())
    chosen = Counter(r[3] for r in rows)
    for event, n in strata.items():
        assert abs(chosen[event] - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 2, event
    again = support.rows_of(analytics.stratified_rental_sample(Tables.from_folder(spark, folder), 0.01, seed=7))
    assert Counter(again) == Counter(rows)
    other = support.rows_of(analytics.stratified_rental_sample(t, 0.01, seed=8))
    assert Counter(other) != Counter(rows)
