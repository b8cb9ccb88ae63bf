"""Planning stock and recommendations: copies for bookings, and products that none beats."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.functions.parsing import day_of
from wardrobe.operators.current import current_typed_rentals, distinct_items
from wardrobe.plans.loading import ACCEPTED_PRODUCT_CATEGORIES_SQL, ACCEPTED_PRODUCTS_SQL
from wardrobe.sources.schemas import RATINGS
from wardrobe.sources.tables import Tables


# --------------------------------------------------------------------------- copies for bookings

def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add copy_no to (product_id, rental_id, from_day, to_day), sorted by product, start and rental.

    Only the copies of the product at hand are remembered: those out, by the day they come
    back, and the numbers of those that are free.
    """
    product, out, free, copies = None, [], [], 0
    for batch in batches:
        numbers = []
        days = [batch.column(c).cast(pa.int32()).to_pylist() for c in ("from_day", "to_day")]
        for item, start, end in zip(batch.column("product_id").to_pylist(), *days):
            if item != product:
                product, out, free, copies = item, [], [], 0
            while out and out[0][0] < start:
                heappush(free, heappop(out)[1])
            if free:
                number = heappop(free)
            else:
                number = copies = copies + 1
            heappush(out, (end, number))
            numbers.append(number)
        yield pa.RecordBatch.from_arrays([batch.column("product_id"), batch.column("rental_id"), pa.array(numbers, pa.int32()),
                                          batch.column("from_day"), batch.column("to_day")],
                                         names=["product_id", "rental_id", "copy_no", "from_day", "to_day"])


def booking_copy_plan(t: Tables) -> DataFrame:
    """Which copy of a product serves which booking: the lowest number that is free on all its days.

    Bookings are served by start day, then rental id. Each depends on the ones before, so a
    product's bookings pass through one task in that order, but are streamed, not gathered:
    memory holds the copies in use, however many bookings there are.
    """
    rentals = (current_typed_rentals(t.rentals)
               .select("rental_id", day_of("rented_at").alias("from_day"), day_of("due_at").alias("to_day"))
               .filter(F.col("from_day") <= F.col("to_day")))
    bookings = distinct_items(t.rental_items).join(rentals, "rental_id").select("product_id", "rental_id", "from_day", "to_day")
    return (bookings.repartition("product_id").sortWithinPartitions("product_id", "from_day", "rental_id")
            .mapInArrow(_copies, "product_id long, rental_id long, copy_no int, from_day date, to_day date"))


# --------------------------------------------------------------------------- products that none beats

def _unbeaten(rows: DataFrame, *groups: str) -> DataFrame:
    """Rows (price, rating, made_at, ...) that no row of their group beats."""
    newest_first = Window.partitionBy(*groups).orderBy(F.col("made_at").desc())
    # Among rows at least as new and rated at least k: the lowest price, and the newest row at it.
    best = {k: F.max(F.when(F.col("rating") >= k, F.struct((-F.col("price")).alias("value"), F.col("made_at").alias("made")))).over(newest_first)
            for k in RATINGS}
    seen = rows.withColumns({f"_best{k}": column for k, column in best.items()})
    beaten = F.lit(False)
    for k in RATINGS:
        same, higher = F.col(f"_best{k}"), F.col(f"_best{k + 1}") if k + 1 in RATINGS else None
        worse = (-same["value"] < F.col("price")) | ((-same["value"] == F.col("price")) & (same["made"] > F.col("made_at")))
        if higher is not None:
            worse = worse | F.coalesce(-higher["value"] <= F.col("price"), F.lit(False))
        beaten = F.when(F.col("rating") == k, worse).otherwise(beaten)
    return seen.filter(~beaten).select(*rows.columns)


def unbeaten_products(products: DataFrame, links: DataFrame, parts: int = 32) -> DataFrame:
    """Per category, the rated products that no other beats in price, rating and newness.

    A category is first reduced in ``parts`` parts, by a hash of the product, so that a large
    one isn't sorted by one task; what is beaten in a part is beaten in the category.
    """
    rated = products.filter("rating IS NOT NULL").select("product_id", "price", "rating", "made_at")
    rows = links.join(rated, "product_id").withColumn("_part", F.pmod(F.xxhash64("product_id"), F.lit(parts)))
    return (_unbeaten(_unbeaten(rows, "category_name", "_part"), "category_name")
            .select("category_name", "product_id", "price", "rating", "made_at"))


UNBEATEN_PRODUCTS_SQL = f"""
WITH rows AS (
  SELECT category_name, product_id, price, rating, made_at
  FROM ({ACCEPTED_PRODUCT_CATEGORIES_SQL}) l JOIN ({ACCEPTED_PRODUCTS_SQL}) p USING (product_id) WHERE rating IS NOT NULL
)
SELECT * FROM rows a WHERE NOT EXISTS (
  SELECT 1 FROM rows b WHERE b.category_name = a.category_name AND b.price <= a.price AND b.rating >= a.rating AND b.made_at >= a.made_at
    AND (b.price < a.price OR b.rating > a.rating OR b.made_at > a.made_at))
"""
