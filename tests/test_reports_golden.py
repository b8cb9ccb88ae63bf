"""Standing reports on a small shop, with the results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import AS_OF, T0, golden, rentals_rows
from wardrobe.plans import reports as r
from wardrobe.plans import storing as st

REMINDER = "Reminder for rental %d: the rental period ends in 5 days."
OVERDUE = "Overdue notice for rental %d: the rental period has ended."


def rows(df):
    return [tuple(x) for x in df.collect()]


def bag(df):
    return sorted(rows(df), key=repr)


@pytest.fixture(scope="module")
def shop(spark):
    return golden(spark)


def test_products(shop):
    assert bag(r.products_of_employee(shop, 11)) == [("feather boa",), ("monocle",)]
    assert rows(r.products_of_employee(shop, 99)) == []
    assert bag(r.products_in_category(shop, "stage", "costume")) == [("astronaut", "white suit"), ("sailor", "striped shirt")]


def test_customers(shop):
    assert bag(r.served_customers(shop)) == [("Nora Pike", "Rita Moss"), ("Nora Pike", "Sven Lark"),
                                             ("Nora Pike", "Tara Finch"), ("Otis Reed", "Rita Moss")]
    assert rows(r.customer_totals(shop)) == [(201, "Rita", "Moss", Decimal("15.50"), 2), (202, "Sven", "Lark", Decimal("9.00"), 2),
                                             (203, "Tara", "Finch", None, 0)]
    assert rows(r.single_event_customers(shop, "premiere")) == [("Rita", "Moss")] * 2
    assert rows(r.single_event_customers(shop, "wedding")) == []


def test_employees(spark, shop):
    assert rows(r.idle_employees(shop)) == [("Pia", "Sole")]
    assert len(rows(r.idle_employees(golden(spark, products=[])))) == 4
    assert bag(r.employee_workload(shop)) == [("Nora", "Pike", 3), ("Otis", "Reed", 2)]


def test_categories(shop):
    assert bag(r.category_sizes(shop)) == [("space", 1), ("stage", 5)]
    assert bag(r.category_breakdown_all(shop)) == [("attic", 0, 0, 0), ("space", 1, 0, 1), ("stage", 4, 2, 2)]
    assert rows(r.category_breakdown(shop, "stage")) == [("stage", 4, 2, 2)]
    assert rows(r.category_report(shop, "stage")) == [
        (1, 'Products in category "stage": 4'), (2, 'Accessories in category "stage": 2'), (3, 'Costumes in category "stage": 2')]
    with pytest.raises(r.EmptyCategoryError) as error:
        r.category_report(shop, "attic")
    assert (error.value.code, str(error.value)) == (-20000, "Category attic is empty.")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Bratislava", "America/Lima"])
def test_notices_in_any_session_zone(spark, shop, zone):
    expected = [(301, "reminder", REMINDER % 301)] * 2 + [(302, "overdue", OVERDUE % 302), (304, "overdue", OVERDUE % 304)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert bag(r.return_notices(shop, AS_OF)) == expected
        assert bag(r.return_notices_range(shop, AS_OF, AS_OF)) == [(AS_OF, *x) for x in expected]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_notices_with_other_offsets(shop):
    assert bag(r.return_notices(shop, dt.date(2021, 6, 10), 5, -1)) == [
        (301, "overdue", OVERDUE % 301), (301, "overdue", OVERDUE % 301), (302, "reminder", REMINDER % 302), (304, "reminder", REMINDER % 304)]


def test_price_list_and_availability(shop):
    assert rows(r.price_list(shop.products)) == [
        (None, Decimal("12.000")), ("astronaut", Decimal("64.000")), ("feather boa", Decimal("9.900")),
        ("monocle", Decimal("3.000")), ("plague mask", Decimal("18.500")), ("sailor", Decimal("42.250"))]
    marked = st.mark_rented(shop.products, shop.rental_items)
    assert {p.product_id: p.available for p in marked.collect()} == {101: 0, 102: 0, 103: 1, 104: 0, 105: 0, 106: 1}


def test_extract_resumes_and_is_never_overwritten(shop, tmp_path):
    def ids(until):
        return sorted(x.rental_id for x in st.extract_since_last_mark(shop.rentals, str(tmp_path), until, first_since=T0).collect())

    day = dt.timedelta(days=1)
    assert ids(T0 + 2 * day) == [302, 303]
    assert ids(T0 + 2 * day) == [302, 303]
    assert ids(T0 + 5 * day) == [304, 305, 306]
    with pytest.raises(ValueError):
        ids(T0 + 3 * day)
    assert len(rentals_rows()) == 6
