"""Copies for bookings, and figures that are kept current from new rentals."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

import support
from golden import T0, golden
from wardrobe import jobs
from wardrobe.operators.current import current_rentals
from wardrobe.plans import history, incremental, planning
from wardrobe.sources.storage import new_work_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copies(spark, folder):
    """Every booking gets the lowest copy that is free, and products need as many as are out at once."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    plan = defaultdict(list)
    for r in jobs.booking_copy_plan(spark, path).collect():
        plan[r.product_id].append((r.from_day, r.rental_id, r.to_day, r.copy_no))
    for bookings in plan.values():
        last: dict[int, dt.date] = {}
        for start, _, end, copy in sorted(bookings):
            assert copy == next(n for n in range(1, len(last) + 2) if n not in last or last[n] < start)
            last[copy] = end
    peaks = {r.product_id: r.peak_rentals for r in jobs.product_peak_concurrency(spark, path).collect()}
    assert {p: max(b[3] for b in bookings) for p, bookings in plan.items()} == peaks


def test_equal_products_stay_and_one_may_win_elsewhere(spark):
    day = dt.datetime(2018, 1, 1)
    products = spark.createDataFrame([(1, Decimal(5), 4, day), (2, Decimal(5), 4, day), (3, Decimal(5), 3, day), (4, Decimal(4), None, day),
                                      (5, Decimal(9), 5, day), (6, Decimal(5), 4, day - dt.timedelta(1))],
                                     "product_id long, price decimal(10,2), rating int, made_at timestamp_ntz")
    links = spark.createDataFrame([*[(i, "masks") for i in range(1, 7)], (3, "hats"), (6, "hats")], "product_id long, category_name string")
    found = planning.unbeaten_products(products, links, parts=2)
    assert sorted((r.category_name, r.product_id) for r in found.collect()) == [("hats", 3), ("hats", 6), ("masks", 1), ("masks", 2), ("masks", 5)]


def test_customer_totals_over_several_runs(spark, tmp_path):
    day = dt.timedelta(days=1)
    row = lambda rental, price, customer, n: (rental, "2021-06-01", None, "gala", price, 10, customer, T0 + n * day)
    rows = [row(1, "5,00", 201, 0), row(2, "7,00", 201, 0), row(1, "5,00", 202, 2), row(2, "abc", 201, 3), row(3, "1,50", None, 3), row(2, "7,00", 201, 4),
            row(2, "7,00", 201, 4)]
    rentals = golden(spark, rentals=rows).rentals
    stepwise, at_once = (incremental.CustomerTotals(spark, f"{tmp_path}/{name}") for name in "ab")
    changed = [sorted(tuple(map(float, r)) for r in stepwise.refresh(rentals, T0 + n * day).collect()) for n in range(5)]
    assert changed == [[(201, 0, 12, 0, 2)], [], [(201, 12, 7, 2, 1), (202, 0, 5, 0, 1)], [(201, 7, 0, 1, 0)], [(201, 0, 7, 0, 1)]]
    at_once.refresh(rentals, T0 + 4 * day)
    assert support.rows_of(stepwise.totals().orderBy("customer_id")) == support.rows_of(at_once.totals().orderBy("customer_id"))
    with pytest.raises(ValueError):
        stepwise.refresh(rentals, T0)


def test_a_failed_run_is_repeated(spark, tmp_path, monkeypatch):
    rentals = golden(spark).rentals
    totals = incremental.CustomerTotals(spark, str(tmp_path))
    totals.refresh(rentals, T0 + dt.timedelta(days=1))
    with monkeypatch.context() as patched:
        patched.setattr(totals.spark, "createDataFrame", None)  # fails after everything but the mark is written
        with pytest.raises(TypeError):
            totals.refresh(rentals, T0 + dt.timedelta(days=3))
    totals.refresh(rentals, T0 + dt.timedelta(days=9))
    assert {r.customer_id: (float(r.total), r.rentals) for r in totals.totals().collect()} == {201: (15.5, 2), 202: (9.0, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_active_customers(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = dict(support.duck(path).execute(incremental.ACTIVE_CUSTOMERS_BY_DAY_SQL).fetchall())
    found = {r.day: r.customers_estimate for r in jobs.active_customers_by_day(spark, path).collect()}
    assert found.keys() == exact.keys() and all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())


def test_rentals_as_of_a_past_moment(spark, small_dir):
    """The history answers what the feed would have said then, and late versions fall into place."""
    rentals = jobs._t(spark, small_dir).rentals
    kept = history.RentalHistory(spark, new_work_folder(spark, "history"))
    late = rentals["rental_id"] % 3 == rentals["customer_id"] % 3
    kept.load(rentals.filter(~late | late.isNull()), "0001")
    kept.load(rentals.filter(late), "0002")
    moment = dt.datetime(2020, 3, 1, 12)
    then = current_rentals(rentals.filter(rentals["received_at"] <= moment))
    columns = [c for c in rentals.columns if c != "received_at"]
    assert support.same_multiset(*[support.rows_of(df.select(*columns)) for df in (kept.as_of(moment), then)]) == (True, "")
