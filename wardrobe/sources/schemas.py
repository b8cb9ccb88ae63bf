"""Declared schemas and column rules of the shop tables.

The raw schemas describe the feeds as they arrive (text dates and decimal-comma
prices in ``rentals``); the clean schemas describe the validated, typed tables
that the loading jobs store. Rules (required columns, byte widths, fixed value
sets) are data here so that the validation checks and the loading jobs share
one definition.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    # Every field is nullable so that bad rows can be loaded and reported.
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("phone", S), ("email", S),
        ("street", S), ("house_no", S), ("city", S), ("postal_code", S), ("country", S),
    ),
    "employees": _schema(
        ("employee_id", L), ("first_name", S), ("last_name", S), ("phone", S), ("email", S),
    ),
    "products": _schema(
        ("product_id", L), ("product_name", S), ("size", S), ("color", S), ("manufacturer", S),
        ("material", S), ("description", S), ("kind", S), ("made_at", TS), ("rating", I),
        ("price", DecimalType(12, 3)), ("available", I), ("employee_id", L),
    ),
    "categories": _schema(("category_name", S), ("occasion", S)),
    "product_categories": _schema(("product_id", L), ("category_name", S)),
    "rentals": _schema(
        ("rental_id", L), ("rented_at", S), ("due_at", TS), ("event_name", S), ("price", S),
        ("employee_id", L), ("customer_id", L), ("received_at", TS),
    ),
    "rental_items": _schema(("product_id", L), ("rental_id", L), ("received_at", TS)),
    "rental_returns": _schema(("rental_id", L), ("returned_at", TS), ("received_at", TS)),
}

# Tables in the order a load must respect: parents before children.
LOAD_ORDER: tuple[str, ...] = (
    "employees", "customers", "categories", "products",
    "product_categories", "rentals", "rental_items",
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

CLEAN_SCHEMAS: dict[str, StructType] = {
    **{name: RAW_SCHEMAS[name] for name in ("customers", "employees", "categories", "product_categories")},
    "products": _schema(
        *[(f.name, MONEY if f.name == "price" else f.dataType) for f in RAW_SCHEMAS["products"].fields]
    ),
    "rentals": _schema(
        ("rental_id", L), ("rented_at", TS), ("due_at", TS), ("event_name", S), ("price", MONEY),
        ("employee_id", L), ("customer_id", L), ("received_at", TS),
    ),
    "rental_items": RAW_SCHEMAS["rental_items"],
    "rental_returns": RAW_SCHEMAS["rental_returns"],
}

# Primary key columns of each table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "employees": ("employee_id",),
    "products": ("product_id",),
    "categories": ("category_name",),
    "product_categories": ("product_id", "category_name"),
    "rentals": ("rental_id",),
    "rental_items": ("product_id", "rental_id"),
}

# Required columns (null, or empty text, is a violation).
REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("first_name", "last_name", "phone", "street", "house_no", "city", "postal_code", "country"),
    "employees": ("employee_id", "first_name", "last_name", "phone", "email"),
    "products": (
        "product_id", "product_name", "size", "color", "manufacturer", "material",
        "description", "made_at", "price", "employee_id",
    ),
    "categories": ("category_name", "occasion"),
    "product_categories": ("product_id", "category_name"),
    "rentals": ("rental_id", "rented_at", "due_at", "event_name", "price", "employee_id", "customer_id"),
    "rental_items": ("product_id", "rental_id"),
    "rental_returns": ("rental_id", "returned_at"),
}

# Text width limits in UTF-8 bytes.
WIDTHS: dict[str, dict[str, int]] = {
    "customers": {
        "first_name": 50, "last_name": 50, "phone": 14, "email": 50, "street": 50,
        "house_no": 10, "city": 50, "postal_code": 5, "country": 50,
    },
    "employees": {"first_name": 50, "last_name": 50, "phone": 14, "email": 50},
    "products": {
        "product_name": 50, "size": 3, "color": 20, "manufacturer": 20, "material": 20,
        "description": 255, "kind": 9,
    },
    "categories": {"category_name": 50, "occasion": 50},
    "product_categories": {"category_name": 50},
    "rentals": {"event_name": 50},
}

# Fixed value sets of the product catalogue.
SIZES = ("XS", "S", "M", "L", "XL", "XXL", "UNI")
KINDS = ("accessory", "costume")
RATINGS = (1, 2, 3, 4, 5)
AVAILABILITY = (0, 1)

DOMAINS: dict[str, tuple] = {"size": SIZES, "kind": KINDS, "rating": RATINGS, "available": AVAILABILITY}

# Money limit: NUMBER(10,2) holds absolute values below 10^8.
MONEY_LIMIT = 100000000

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "employee_id", "employees", "employee_id"),
    ("rentals", "employee_id", "employees", "employee_id"),
    ("rentals", "customer_id", "customers", "customer_id"),
    ("product_categories", "product_id", "products", "product_id"),
    ("product_categories", "category_name", "categories", "category_name"),
    ("rental_items", "product_id", "products", "product_id"),
    ("rental_items", "rental_id", "rentals", "rental_id"),
)

# The tables that the register's checks and the nightly load cover; returns are loaded apart.
TABLE_NAMES: tuple[str, ...] = tuple(PRIMARY_KEYS)
