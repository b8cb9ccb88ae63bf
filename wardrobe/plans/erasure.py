"""Erasing the personal data of customers who ask for it from a loaded store.

A customer's row stays, with nothing but its id, so that rentals keep their customer and
the accounts still add up. Quarantined rows with the same id lose the same values.

Only loads that still hold values of these customers are rewritten, in two steps. Their
rows without the values are first written beside the store and marked as complete; then
they replace the stored ones. An erasure that stops during the second step has its rows
at hand, and the next one finishes it first. Run the erasure again before the next load.

The feeds are not part of the store: a load that reads the same customers again puts
them in quarantine as repeated ids, values included, until the next erasure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardrobe.plans.loading import ACCEPTED_CUSTOMERS_SQL, RentalStore, quarantine_schema
from wardrobe.sources.schemas import CLEAN_SCHEMAS
from wardrobe.sources.storage import checkpointed, replace_partitions, write_table
from wardrobe.sources.tables import read_table

PERSONAL = tuple(c for c in CLEAN_SCHEMAS["customers"].fieldNames() if c != "customer_id")
#: Where the store keeps rows of customers.
KINDS = {kind: StructType([*schema.fields, StructField("load_id", StringType())])
         for kind, schema in (("clean", CLEAN_SCHEMAS["customers"]), ("quarantine", quarantine_schema("customers")))}
_MARK = StructType([StructField("id", LongType())])


def _mark(store: RentalStore, complete: bool) -> None:
    """Record whether the rows beside the store are complete and have yet to replace stored ones."""
    write_table(store.spark.range(0, int(complete), 1, 1), store.path("erasure", "complete"))


def _prepare(store: RentalStore, kind: str, requested: DataFrame) -> None:
    """Write the loads that hold values of ``requested`` customers beside the store, without these values."""
    stored = store.read_loads(kind, "customers", StructType(KINDS[kind].fields[:-1]))
    if stored is None:
        stored = store.spark.createDataFrame([], KINDS[kind])
    named = stored.filter(F.coalesce(*PERSONAL).isNotNull()).join(requested, "customer_id", "left_semi")
    loads = [r.load_id for r in named.select("load_id").distinct().collect()]
    rows = stored.filter(F.col("load_id").isin(loads)).join(requested.withColumn("_asked", F.lit(True)), "customer_id", "left")
    kept = [F.when(F.col("_asked").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in KINDS[kind].fieldNames()]
    write_table(rows.select(*kept), store.path("erasure", kind))


def _finish(store: RentalStore) -> None:
    """Replace stored loads by the rows beside the store, if these are complete."""
    mark = store.read_loads("erasure", "complete", _MARK)
    if mark is None or mark.isEmpty():
        return
    order = ("load_id", "customer_id")
    for kind, schema in KINDS.items():
        rows = read_table(store.spark, store.path("erasure", kind), schema)
        replace_partitions(rows.repartitionByRange(*order).sortWithinPartitions(*order), store.path(kind, "customers"), ("load_id",))
    _mark(store, False)
    for kind, schema in KINDS.items():
        write_table(store.spark.createDataFrame([], schema), store.path("erasure", kind))


def erase_customers(store: RentalStore, requested: DataFrame) -> DataFrame:
    """Erase all values but the id of the ``requested`` customers (customer_id); return the stored customers.

    Ids that are not stored, repeated and missing ones change nothing.
    """
    # The request may itself be read from the tables that are about to be replaced.
    requested = checkpointed(requested.select("customer_id").dropna().distinct())
    _finish(store)
    for kind in KINDS:
        _prepare(store, kind, requested)
    _mark(store, True)
    _finish(store)
    customers = store.clean("customers")
    return store.spark.createDataFrame([], CLEAN_SCHEMAS["customers"]) if customers is None else customers


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_ERASURE_SQL = f"""
SELECT customer_id, {', '.join(f'CASE WHEN customer_id % 50 <> 0 THEN {c} END AS {c}' for c in PERSONAL)}
FROM ({ACCEPTED_CUSTOMERS_SQL}) c
"""
