"""Jobs that store tables: typed reads and writes, keys, availability, price list, exports.

Every storing job writes Parquet under a folder it is given and returns what it
stored, read back under the declared schema, so that the result reflects the
stored state rather than the in-memory plan. No job overwrites a folder that the
same plan reads from: changed tables go to new folders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from wardrobe.functions.parsing import month_start, parse_day, parse_error, parse_price, wall_time
from wardrobe.operators.current import current_rentals, current_typed_rentals, distinct_items
from wardrobe.operators.keys import number_rows
from wardrobe.plans.reports import price_list, products_per_employee, workload_by_name
from wardrobe.plans.sql_parts import CURRENT_RENTALS_SQL, CURRENT_TYPED_RENTALS_SQL, parsed_day, parsed_price
from wardrobe.sources.schemas import CLEAN_SCHEMAS, MONEY_SUM, RAW_SCHEMAS
from wardrobe.sources.storage import replace_partitions, write_and_read, write_table
from wardrobe.sources.tables import read_feed_table, read_table

CUSTOMER_ORDER = ("first_name", "last_name", "phone", "email", "street", "house_no", "city", "postal_code", "country")


# --------------------------------------------------------------------------- typed reads and replaces

def scan_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product table of ``folder`` under its declared schema, every row unchanged.

    Raises ``SchemaMismatch`` if a column is missing or stored with another type.
    """
    return read_feed_table(spark, folder, "products", RAW_SCHEMAS["products"])


def replace_with_event(rentals: DataFrame, folder: str, event: str = "halloween") -> DataFrame:
    """Write all rentals to ``folder``, then replace its contents with one event's rentals.

    The second write reads the source rows, not the folder, so replacing is safe.
    Returns the folder read back: only rows whose ``event_name`` equals ``event``.
    """
    write_table(rentals, folder)
    write_table(rentals.filter(F.col("event_name") == event), folder)
    return read_table(rentals.sparkSession, folder, RAW_SCHEMAS["rentals"])


# --------------------------------------------------------------------------- bucketed layout

def store_bucketed(df: DataFrame, table_name: str, key: str, buckets: int, folder: str) -> DataFrame:
    """Store ``df`` as a table bucketed and sorted by ``key`` at ``folder``; return the table."""
    (df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
       .option("path", folder).saveAsTable(table_name))
    return df.sparkSession.table(table_name)


def workload_on_bucketed(products: DataFrame, employees: DataFrame, folder: str,
                         rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Per-name product counts answered from products and employees bucketed by employee id.

    Both tables share the bucket count, which follows the size of the larger one, so counting
    products per employee id and the join to employees run without an exchange; only the final
    grouping by name shuffles. The result is stored in ``folder``, too, and the two tables then
    leave the catalog; their files stay.
    """
    spark, run = products.sparkSession, uuid.uuid4().hex[:12]
    buckets = max(1, -(-max(products.count(), employees.count()) // rows_per_bucket))
    names = {kind: f"wardrobe_{kind}_{run}" for kind in ("products", "employees")}
    try:
        stored = [store_bucketed(df, names[kind], "employee_id", buckets, f"{folder}/{kind}")
                  for kind, df in (("products", products), ("employees", employees))]
        workload = workload_by_name(products_per_employee(stored[0]), stored[1])
        return write_and_read(workload, f"{folder}/workload", workload.schema)
    finally:
        for name in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")


# --------------------------------------------------------------------------- price list

PRICE_LIST_SCHEMA = StructType([f for f in RAW_SCHEMAS["products"].fields if f.name in ("product_name", "price")])


def read_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """The stored price list, in name order (Parquet keeps no row order, so sort on read)."""
    return price_list(read_table(spark, folder, PRICE_LIST_SCHEMA))


def store_price_list(products: DataFrame, folder: str) -> DataFrame:
    """Rebuild the stored price list from ``products`` and return it in name order."""
    write_table(products.select("product_name", "price"), folder)
    return read_price_list(products.sparkSession, folder)


def raise_costume_prices(products: DataFrame, amount: str = "1.000") -> DataFrame:
    """Products with every exact ``costume`` row's price raised by ``amount``."""
    price_type = products.schema["price"].dataType
    raised = (F.col("price") + F.lit(amount).cast(price_type)).cast(price_type)
    return products.withColumn("price", F.when(F.col("kind") == "costume", raised).otherwise(F.col("price")))


def refresh_price_list_after_raise(products: DataFrame, folder: str) -> DataFrame:
    """Store the price list, write changed products, refresh the list from them, read back.

    The refresh reads the newly written products, never the list it overwrites.
    """
    spark = products.sparkSession
    list_folder, products_folder = f"{folder}/price_list", f"{folder}/products"
    store_price_list(products, list_folder)
    changed = write_and_read(raise_costume_prices(products), products_folder, RAW_SCHEMAS["products"])
    write_table(changed.select("product_name", "price"), list_folder)
    return read_price_list(spark, list_folder)


# --------------------------------------------------------------------------- availability

def mark_rented(products: DataFrame, rental_items: DataFrame) -> DataFrame:
    """Set ``available`` to 0 for products that occur in any rental item; keep the rest.

    The rented ids are made distinct first (a partial aggregation, so a product in a
    large share of items is reduced map-side); the join then sees one row per id.
    Applying it twice changes nothing, and availability never goes from 0 to 1.
    """
    rented = (rental_items.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
              .withColumn("_rented", F.lit(True)))
    marked = products.join(rented, "product_id", "left")
    available = F.when(F.col("_rented"), F.lit(0)).otherwise(F.col("available")).cast("int")
    return marked.select(*[available.alias(c) if c == "available" else F.col(c) for c in products.columns])


def store_marked_products(products: DataFrame, rental_items: DataFrame, folder: str) -> DataFrame:
    """Write the marked products to a new ``folder`` and read them back."""
    return write_and_read(mark_rented(products, rental_items), folder, products.schema)


# --------------------------------------------------------------------------- keys

def renumber_customers(customers: DataFrame) -> DataFrame:
    """Every customer row gets a new id 1..n in order of the other columns (nulls first)."""
    numbered = number_rows(customers.drop("customer_id"), list(CUSTOMER_ORDER), name="customer_id")
    return numbered.select(*RAW_SCHEMAS["customers"].fieldNames())


def number_new_customers(customers: DataFrame, after: int | None = None) -> DataFrame:
    """Rows without an id get ids after the greatest existing one; other rows keep theirs.

    ``after`` overrides the greatest existing id (for numbering after a stored table).
    """
    if after is None:
        after = customers.agg(F.max("customer_id")).first()[0] or 0
    known = customers.filter(F.col("customer_id").isNotNull())
    new = number_rows(customers.filter(F.col("customer_id").isNull()).drop("customer_id"),
                      list(CUSTOMER_ORDER), name="customer_id", start=int(after) + 1)
    return known.unionByName(new.select(*customers.columns))


# --------------------------------------------------------------------------- typed ingest

def typed_ingest_rentals(rentals: DataFrame) -> DataFrame:
    """Raw rentals as typed rows, plus ``parse_error`` naming the columns that failed."""
    return rentals.select(
        "rental_id", parse_day("rented_at").alias("rented_at"), "due_at", "event_name",
        parse_price("price").alias("price"), "employee_id", "customer_id", "received_at",
        parse_error("rented_at", "price").alias("parse_error"))


# --------------------------------------------------------------------------- upsert and incremental extract

def merge_rentals(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``stored`` by rental id: the latest delivered version wins.

    The merge is associative and idempotent (a maximum per key), so any batch split
    and order, and any re-run, give the same table.
    """
    combined = batch if stored is None else stored.unionByName(batch)
    return current_rentals(combined)


def upsert_in_batches(batches: list[DataFrame], folder: str) -> DataFrame:
    """Apply ``batches`` in order as upserts into a table stored under ``folder``.

    Each merge writes a new version folder and reads only the previous one.
    """
    spark = batches[0].sparkSession
    stored = None
    for n, batch in enumerate(batches):
        stored = write_and_read(merge_rentals(stored, batch), f"{folder}/v{n:06d}", RAW_SCHEMAS["rentals"])
    return stored


MARK_SCHEMA = StructType([StructField("mark", RAW_SCHEMAS["rentals"]["received_at"].dataType, True),
                          StructField("recorded_at", RAW_SCHEMAS["rentals"]["received_at"].dataType, True)])


def last_mark(spark: SparkSession, marks_folder: str) -> dt.datetime | None:
    """The most recently recorded high-water mark, or None when nothing was recorded."""
    try:
        row = read_table(spark, marks_folder, MARK_SCHEMA).agg(F.max("mark")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row[0] if row else None


def extract_since_last_mark(rentals: DataFrame, folder: str, until: dt.datetime,
                            first_since: dt.datetime) -> DataFrame:
    """Rentals delivered after the recorded mark (or ``first_since``) up to ``until``.

    The extract is written under ``folder/extracts``; the mark ``until`` is recorded
    only after the extract is written, so a failed run is simply repeated from the
    same mark, and consecutive runs neither miss nor repeat rows. A run up to the last
    mark returns the stored extract; one up to an earlier time is refused.
    """
    spark = rentals.sparkSession
    marks = f"{folder}/marks"
    mark = last_mark(spark, marks)
    since = mark or first_since
    window = rentals.filter((F.col("received_at") > wall_time(since))
                            & (F.col("received_at") <= wall_time(until)))
    target = f"{folder}/extracts/until={until:%Y%m%dT%H%M%S}"
    if mark == until:
        return read_table(spark, target, RAW_SCHEMAS["rentals"])
    if until < since:
        raise ValueError(f"rentals up to {since} are extracted already")
    extract = write_and_read(window, target, RAW_SCHEMAS["rentals"])
    recorded = spark.createDataFrame([(until, dt.datetime.now())], MARK_SCHEMA)
    recorded.write.mode("append").parquet(marks)
    return extract


# --------------------------------------------------------------------------- exports

FACT_SCHEMA = StructType([
    StructField("rental_id", CLEAN_SCHEMAS["rentals"]["rental_id"].dataType, True),
    StructField("product_id", CLEAN_SCHEMAS["rental_items"]["product_id"].dataType, True),
    *[f for f in CLEAN_SCHEMAS["rentals"].fields if f.name not in ("rental_id", "received_at")],
    StructField("rent_month", DateType(), True),
])


def rental_facts(rentals: DataFrame, rental_items: DataFrame) -> DataFrame:
    """Distinct rented items with their current rental's typed details and start month."""
    current = current_typed_rentals(rentals).filter(F.col("rented_at").isNotNull()).drop("received_at")
    return (distinct_items(rental_items).join(current, "rental_id")
            .withColumn("rent_month", month_start("rented_at"))
            .select(*FACT_SCHEMA.fieldNames()))


def export_rental_facts(rentals: DataFrame, rental_items: DataFrame, folder: str) -> DataFrame:
    """Write the fact table partitioned by ``rent_month``, replacing only the months written."""
    replace_partitions(rental_facts(rentals, rental_items), folder, ("rent_month",))
    return read_table(rentals.sparkSession, folder, FACT_SCHEMA)


def customer_histories(rentals: DataFrame) -> DataFrame:
    """One record per customer: sorted distinct rental ids, first and last start, total spend."""
    current = current_typed_rentals(rentals).filter(
        F.col("rented_at").isNotNull() & F.col("customer_id").isNotNull())
    return current.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("rental_id")).alias("rental_ids"),
        F.min("rented_at").alias("first_rented_at"),
        F.max("rented_at").alias("last_rented_at"),
        F.sum("price").cast(MONEY_SUM).alias("total_price"))


def export_customer_histories(rentals: DataFrame, folder: str) -> DataFrame:
    """Write the customer histories to ``folder`` and read them back."""
    histories = customer_histories(rentals)
    return write_and_read(histories, folder, histories.schema)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

TABLE_SCAN_SQL = "SELECT * FROM products"

TABLE_REPLACE_SQL = "SELECT * FROM rentals WHERE event_name = 'halloween'"

_CUSTOMER_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_ORDER)

SEQUENCE_KEYS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_CUSTOMER_ORDER_SQL}) AS customer_id,
       first_name, last_name, phone, email, street, house_no, city, postal_code, country
FROM customers
"""

IDENTITY_KEYS_SQL = f"""
SELECT * FROM customers WHERE customer_id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY {_CUSTOMER_ORDER_SQL}),
       first_name, last_name, phone, email, street, house_no, city, postal_code, country
FROM customers WHERE customer_id IS NULL
"""

MARK_RENTED_SQL = """
SELECT product_id, product_name, size, color, manufacturer, material, description, kind, made_at, rating, price,
       CAST(CASE WHEN product_id IN (SELECT product_id FROM rental_items) THEN 0 ELSE available END AS INTEGER) AS available,
       employee_id
FROM products
"""

PRICE_LIST_REFRESH_SQL = """
SELECT product_name, CAST(CASE WHEN kind = 'costume' THEN price + 1 ELSE price END AS DECIMAL(12,3)) AS price
FROM products ORDER BY product_name ASC NULLS FIRST
"""

TYPED_INGEST_RENTALS_SQL = f"""
SELECT rental_id, {parsed_day('rented_at')} AS rented_at, due_at, event_name, {parsed_price('price')} AS price,
       employee_id, customer_id, received_at,
       nullif(concat_ws(',',
         CASE WHEN rented_at IS NOT NULL AND {parsed_day('rented_at')} IS NULL THEN 'rented_at' END,
         CASE WHEN price IS NOT NULL AND {parsed_price('price')} IS NULL THEN 'price' END), '') AS parse_error
FROM rentals
"""

UPSERT_RENTALS_SQL = CURRENT_RENTALS_SQL

RENTAL_FACT_EXPORT_SQL = f"""
SELECT c.rental_id, i.product_id, c.rented_at, c.due_at, c.event_name, c.price, c.employee_id, c.customer_id,
       CAST(date_trunc('month', c.rented_at) AS DATE) AS rent_month
FROM ({CURRENT_TYPED_RENTALS_SQL}) c JOIN (SELECT DISTINCT product_id, rental_id FROM rental_items) i
  ON i.rental_id = c.rental_id
WHERE c.rented_at IS NOT NULL
"""

CUSTOMER_HISTORY_EXPORT_SQL = f"""
SELECT customer_id, list(DISTINCT rental_id ORDER BY rental_id) AS rental_ids,
       min(rented_at) AS first_rented_at, max(rented_at) AS last_rented_at,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_price
FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE rented_at IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id
"""
