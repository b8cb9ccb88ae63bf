"""A small shop for hand-worked results; each row is there for one rule.

Names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wardrobe.sources.schemas import RAW_SCHEMAS
from wardrobe.sources.tables import Tables

AS_OF = dt.date(2021, 6, 14)
T0 = dt.datetime(2021, 6, 1, 7, 0)


def customers_rows():
    people = [(201, "Rita", "Moss"), (202, "Sven", "Lark"), (203, "Tara", "Finch"), (204, "Ugo", "Wren")]
    return [(i, f, l, "+421900111222", f"{f.lower()}@example.net", "Quay", "12/3", "Harbour", "98765", "Norway")
            for i, f, l in people]


def employees_rows():
    """Two namesakes; Pia looks after nothing."""
    return [(i, f, l, "0900111222", f"{l.lower()}@example.net")
            for i, f, l in [(10, "Nora", "Pike"), (11, "Otis", "Reed"), (12, "Pia", "Sole"), (13, "Nora", "Pike")]]


def products_rows():
    """One without a kind, one without a name whose employee is unknown."""
    rows = [(101, "plague mask", "long beak", "accessory", "18.500", 10), (102, "astronaut", "white suit", "costume", "64.000", 10),
            (103, "feather boa", "pink", None, "9.900", 11), (104, "sailor", "striped shirt", "costume", "42.250", 13),
            (105, "monocle", "one glass", "accessory", "3.000", 11), (106, None, None, "costume", "12.000", 99)]
    return [(i, name, "M", "mixed", "atelier", "felt", text, kind, dt.datetime(2018, 9, i - 100), 4, Decimal(price), 1, employee)
            for i, name, text, kind, price, employee in rows]


def rentals_rows():
    """A junk price, an unknown employee, a missing customer, and due times at both ends of a day."""
    rows = [(301, "2021-06-01", dt.datetime(2021, 6, 9), "premiere", "12,50", 10, 201),
            (302, "2021-06-02", dt.datetime(2021, 6, 15), "premiere", "3,00", 11, 201),
            (303, "2021-06-03", dt.datetime(2021, 6, 20), "wedding", "7,25", 10, 202),
            (304, "2021-06-03", dt.datetime(2021, 6, 15, 23, 59, 59), "gala", "abc", 13, 203),
            (305, "2021-06-05", None, "premiere", "1,75", 99, 202),
            (306, "2021-06-06", dt.datetime(2021, 6, 9), "gala", "2,00", 11, None)]
    return [(*r, T0 + dt.timedelta(days=n)) for n, r in enumerate(rows)]


def golden(spark: SparkSession, **changes: list) -> Tables:
    """The tables; keyword arguments replace a table's rows."""
    rows = {
        "customers": customers_rows(),
        "employees": employees_rows(),
        "products": products_rows(),
        "categories": [("stage", "theatre"), ("space", "premiere"), ("attic", None)],
        "product_categories": [(101, "stage"), (102, "stage"), (103, "stage"), (104, "stage"), (105, "stage"), (102, "space")],
        "rentals": rentals_rows(),
        # Rental 301 has two products, 303 only an unknown one, 305 and 306 none.
        "rental_items": [(101, 301, T0), (102, 301, T0), (104, 302, T0), (777, 303, T0), (105, 304, T0)],
    }
    rows.update(changes)
    frames: dict[str, DataFrame] = {
        name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()
    }
    return Tables(spark, frames)
