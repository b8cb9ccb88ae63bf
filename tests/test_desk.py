"""Reminder calls, booking calendar, price corrections and the live list of rentals out, worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from golden import T0, customers_rows, golden
from wardrobe.plans import desk
from wardrobe.plans.matching import shared_phone_groups

DAY = dt.timedelta(days=1)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_overdue_customers(spark):
    """On 15 June: 301 came back on the 16th, 303 and 304 aren't past their day, 305 has none."""
    t = golden(spark, rental_returns=[(301, dt.datetime(2021, 6, 8), T0), (301, dt.datetime(2021, 6, 16), T0 + DAY), (301, None, T0 + 2 * DAY)],
               customers=[*customers_rows(), (201, "Rita", "Moss", "+1", *[None] * 6), (201, "Rita", "Moss", "", *[None] * 6)])
    assert rows(desk.overdue_rentals_by_customer(t, dt.date(2021, 6, 15))) == [(201, 1, dt.date(2021, 6, 9), ["+1", "+421900111222"])]


def test_free_periods(spark):
    """Products 101 and 102 are out on 1-9 June, 104 on 2-15 June; 304 is out from the 3rd to the 15th with 105."""
    found = rows(desk.product_free_periods(golden(spark), dt.date(2021, 6, 2), dt.date(2021, 6, 12)))
    june = lambda day: dt.date(2021, 6, day)
    assert found == [(101, june(10), june(12)), (102, june(10), june(12)), (103, june(2), june(12)),
                     (105, june(2), june(2)), (106, june(2), june(12))]


def test_price_corrections(spark):
    def version(rental, price, day):
        return (rental, "2021-06-01", None, "gala", price, 10, 201, T0 + day * DAY)

    t = golden(spark, rentals=[version(1, "4,5", 0), version(1, "4,50", 1), version(2, "9,00", 2), version(2, "7,25", 1),
                               version(3, "1,00", 0), version(3, "n/a", 1), version(4, "1,00", 0), version(4, "2,00", 1), version(4, "1,00", 2)])
    assert rows(desk.rental_corrections(t)) == [(2, Decimal("7.25"), Decimal("9.00"), Decimal("1.75")), (3, Decimal("1.00"), None, None),
                                                (4, Decimal("1.00"), Decimal("1.00"), Decimal("0.00"))]


def test_shared_phones(spark):
    def customer(i, phone):
        return (i, *customers_rows()[0][1:3], phone, *customers_rows()[0][4:])

    t = golden(spark, customers=[customer(1, "+421900000001"), customer(2, "0900 000 001"), customer(2, "00421900000001"),
                                 customer(3, "+"), customer(4, "+"), customer(None, "0900000002"), customer(5, "0900000002")])
    assert rows(shared_phone_groups(t)) == [("0900000001", 2)]
