"""Current versions of feed rows and typed views of the rental feed.

The rentals feed re-sends rows and sends corrections, so most analyses work on the
*current* rentals: per ``rental_id`` the latest delivered version. This is computed
with one aggregation (``max`` over a struct whose first field is the delivery time),
which Spark runs as a partial aggregate before the shuffle on ``rental_id`` instead
of a sort-based window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrobe.functions.parsing import parse_day, parse_price

# Version order of rental rows: delivery time first, then the other values in
# ascending order (binary strings, nulls first); the greatest version is current.
RENTAL_VERSION_ORDER = ("received_at", "price", "rented_at", "event_name", "due_at", "employee_id", "customer_id")

RAW_RENTAL_COLUMNS = ("rental_id", "rented_at", "due_at", "event_name", "price",
                      "employee_id", "customer_id", "received_at")

ITEMS_PER_PARTITION = 500_000


def current_rentals(rentals: DataFrame) -> DataFrame:
    """One row per ``rental_id``: the version with the greatest ``received_at``.

    Ties on delivery time go to the version greatest in ascending order of
    (price, rented_at, event_name, due_at, employee_id, customer_id). Values are
    returned unchanged (raw text for ``rented_at`` and ``price``).
    """
    latest = F.max(F.struct(*RENTAL_VERSION_ORDER)).alias("v")
    return (rentals.groupBy("rental_id").agg(latest)
            .select("rental_id", *[F.col(f"v.{c}").alias(c) for c in RAW_RENTAL_COLUMNS[1:]]))


def typed_rentals(rentals: DataFrame) -> DataFrame:
    """Rentals with ``rented_at`` parsed to a timestamp and ``price`` to ``decimal(10,2)``.

    Failed or null values become null; use ``parse_error`` to tell them apart.
    """
    return rentals.select(
        "rental_id",
        parse_day("rented_at").alias("rented_at"),
        "due_at",
        "event_name",
        parse_price("price").alias("price"),
        "employee_id",
        "customer_id",
        "received_at",
    )


def current_typed_rentals(rentals: DataFrame) -> DataFrame:
    """Current rentals, parsed."""
    return typed_rentals(current_rentals(rentals))


def distinct_items(rental_items: DataFrame) -> DataFrame:
    """Distinct (product_id, rental_id) pairs of the item feed.

    Hashing on both columns spreads a hot product over all partitions.
    """
    return rental_items.select("product_id", "rental_id").distinct()


def item_partitions(rental_items: DataFrame) -> int:
    """How many partitions to deal rows made from the item feed out over, so that none grows with the feed."""
    return max(rental_items.sparkSession.sparkContext.defaultParallelism, rental_items.count() // ITEMS_PER_PARTITION)


def distinct_links(product_categories: DataFrame) -> DataFrame:
    """Distinct (product_id, category_name) pairs of the category links."""
    return product_categories.select("product_id", "category_name").distinct()
