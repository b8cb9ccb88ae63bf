"""A store after repeated, corrected, later and empty loads, and after returns."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import T0, customers_rows, employees_rows, golden
from wardrobe.plans import loading as ld


def counts(df) -> dict[str, tuple]:
    return {r.table_name: (r.rows_read, r.rows_accepted, r.rows_rejected) for r in df.collect()}


def test_corrected_and_later_loads(spark, tmp_path):
    store = ld.RentalStore(spark, str(tmp_path))
    unnamed = (None, "", *customers_rows()[0][2:])
    new = (14, "Quin", "Tarn", "no phone", "tarn@example.net")
    first = golden(spark, employees=[*employees_rows(), new], customers=[*customers_rows(), unnamed], categories=[])
    assert counts(ld.nightly_load(first, store)) == {
        "employees": (5, 4, 1), "customers": (5, 4, 1), "categories": (0, 0, 0), "products": (6, 5, 1),
        "product_categories": (6, 0, 6), "rentals": (6, 3, 3), "rental_items": (5, 3, 2)}
    # The quarantine holds the row as it came, not the id it would have been given.
    assert [(r.customer_id, r.reject_rules) for r in store.rejected("customers", "0001").collect()] == [(None, ["required"])]

    corrected = golden(spark, employees=[*employees_rows(), (*new[:3], "0900111222", new[4])])
    expected = {"employees": (5, 5, 0), "customers": (4, 4, 0), "categories": (3, 2, 1), "products": (6, 5, 1),
                "product_categories": (6, 6, 0), "rentals": (6, 3, 3), "rental_items": (5, 3, 2)}
    assert counts(ld.nightly_load(corrected, store)) == expected

    later = counts(ld.nightly_load(corrected, store, "0002"))
    assert later == {name: (read, 0, read) for name, (read, _, _) in expected.items()}
    with pytest.raises(ld.LaterLoadExists):
        ld.nightly_load(corrected, store, "0001")


def test_returns_free_products(spark, tmp_path):
    back = dt.datetime(2021, 6, 10, 9, 30)
    day = dt.timedelta(days=1)
    returns = [(301, None, T0), (301, back, T0 + day), (301, back + day, T0), (999, back, T0)]
    t, store = golden(spark, rental_returns=returns), ld.RentalStore(spark, str(tmp_path))
    ld.load_tables(t, store, "0001")
    for _ in range(2):
        # Rental 302 is still out with product 104.
        assert sorted(map(tuple, ld.returns_load(t, store, "0002").collect())) == [(101, 1), (102, 1), (103, 1), (104, 0), (105, 1)]
        assert [tuple(r) for r in store.clean("rental_returns").collect()] == [(301, back + day, T0)]
        rejected = store.rejected("rental_returns", "0002").collect()
        assert sorted((r.rental_id, *r.reject_rules) for r in rejected) == [(301, "primary_key"), (301, "required"), (999, "foreign_key")]
