"""Loading the raw feeds into validated, keyed tables with a quarantine.

Each ``load_<table>`` function takes a raw batch (and the accepted parents it must
refer to) and returns the accepted rows in the clean schema and the rejected rows
with their original values and the rules they broke. Rules are checked before
repeated keys are resolved, so a bad row never displaces a good one; among the
surviving rows of one key, the first in a fixed order wins and the others are
rejected as repeated keys.

Resolving repeats is skew-safe: the winner and the row count per key come from one
partial aggregation (``min`` over a struct of the ordering columns), and only rows of
keys that repeat are compared with their winner, as a multiset difference
(``exceptAll``, itself an aggregation on all columns). Exact copies of a row - a
re-sent feed can repeat one row very many times - are counted, not gathered into
one task. Where few keys repeat, the rows of all others pass without being grouped.

``nightly_load`` runs all seven loads against a store folder, parents first;
``returns_load`` follows with the rentals brought back. Every load writes a folder of
its own per table, so re-running it replaces its output, also by an empty one, and never
duplicates rows. Once a later load exists, an earlier one can't be run again, since the
later one was checked against what it stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from wardrobe.functions import rules as R
from wardrobe.functions.parsing import parse_day, parse_price
from wardrobe.operators.validation import Check, row_checks
from wardrobe.plans.storing import CUSTOMER_ORDER, mark_rented, number_new_customers, store_price_list
from wardrobe.sources.schemas import CLEAN_SCHEMAS, LOAD_ORDER, PRIMARY_KEYS, RAW_SCHEMAS
from wardrobe.sources.storage import write_table
from wardrobe.sources.tables import Tables, read_table

REJECT_RULES = "reject_rules"

#: Up to so many repeated keys are sent to every task.
MOST_BROADCAST_KEYS = 2_000_000


@dataclass
class Loaded:
    """Result of loading one batch: accepted rows (clean schema) and rejected rows."""

    accepted: DataFrame
    rejected: DataFrame
    held: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop the cached intermediate rows once both outputs are written."""
        for df in self.held:
            df.unpersist()


# --------------------------------------------------------------------------- building blocks

def with_rules(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``reject_rules``: the distinct names of the rules a row breaks (empty if none)."""
    hits = [F.when(c.fails, F.lit(c.rule)) for c in checks]
    # Drops nulls and repeats in generated code; array_compact would have every check interpreted row by row.
    return df.withColumn(REJECT_RULES, F.array_except(F.array(*hits), F.array(F.lit(None).cast("string"))))


def split_valid(df: DataFrame, held: list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, without the rules column; rows breaking some rule).

    With ``held``, the tagged rows are cached (memory, spilling to disk) and recorded
    there, so the accepted and the rejected rows are derived from one evaluation.
    """
    if held is not None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(df)
    ok = F.size(F.col(REJECT_RULES)) == 0
    return df.filter(ok).drop(REJECT_RULES), df.filter(~ok)


def keep_first(valid: DataFrame, keys: Sequence[str], order: Sequence[str],
               held: list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """One row per key - the first in ascending ``order`` (nulls first) - and all other rows.

    ``order`` must list every non-key column, so the winning values form a whole row.
    Keys must be non-null (the required-value rule runs first). Both outputs come from
    one grouped aggregate (partial before the shuffle, so a hot key is pre-reduced);
    only rows whose key repeats are compared again to find the losing copies. With ``held``,
    the winners among those are cached and recorded there.
    """
    columns = valid.columns
    if not order:
        counted = valid.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        copies = F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")
        repeats = counted.filter(F.col("_n") > 1).select(*columns, copies).drop("_copy")
        return counted.select(*columns), repeats
    if len(order) == 1:
        # A plain minimum can be hashed, one over structs has to be sorted. It skips nulls, which come first here.
        least = F.struct(F.when(F.count(order[0]) == F.count(F.lit(1)), F.min(order[0])).alias(order[0]))
    else:
        least = F.min(F.struct(*order))
    stats = valid.groupBy(*keys).agg(least.alias("_w"), F.count(F.lit(1)).alias("_n"))
    firsts = stats.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order], "_n")
    winners = firsts.filter(F.col("_n") > 1).select(*columns)
    if held is not None:
        winners = winners.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(winners)
    contested = valid
    if len(keys) > 1:
        # Rows that are dealt out by the first key already are narrowed down where they lie.
        contested = contested.join(winners.select(keys[0]), keys[0], "left_semi")
    contested = contested.join(winners.select(*keys), list(keys), "left_semi")
    return firsts.select(*columns), contested.select(*columns).exceptAll(winners)


def keep_first_of_few(valid: DataFrame, keys: Sequence[str], order: Sequence[str], held: list[DataFrame],
                      most: int = MOST_BROADCAST_KEYS) -> tuple[DataFrame, DataFrame]:
    """The same as ``keep_first``, for wide rows of which few share a key.

    Keys are counted first, without the other columns. Rows that are alone with their key are
    accepted as they are, and only the others are grouped. The repeated keys are cached, recorded in
    ``held`` and broadcast; if there are more than ``most``, all rows are grouped.
    """
    repeated = (valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*keys)
                .persist(StorageLevel.MEMORY_AND_DISK))
    held.append(repeated)
    if repeated.count() > most:
        return keep_first(valid, keys, order)
    few = F.broadcast(repeated)
    first, rest = keep_first(valid.join(few, list(keys), "left_semi").select(*valid.columns), keys, order)
    return valid.join(few, list(keys), "left_anti").select(*valid.columns).unionByName(first), rest


def parent_check(df: DataFrame, column: str, parent_keys: DataFrame, parent_column: str) -> tuple[DataFrame, Check]:
    """Flag rows whose non-null ``column`` matches no accepted parent; return the frame and its check.

    ``parent_keys`` holds each key once. It isn't aggregated here, so that a join on a hot
    reference can still be split at run time.
    """
    flag = f"_has_{column}"
    keys = parent_keys.select(F.col(parent_column).alias(f"_pk_{column}"), F.lit(True).alias(flag))
    joined = df.join(keys, df[column] == keys[f"_pk_{column}"], "left").drop(f"_pk_{column}")
    return joined, Check(column, "foreign_key", F.col(column).isNotNull() & F.col(flag).isNull())


def rejected_rows(invalid: DataFrame, duplicates: DataFrame, table: str) -> DataFrame:
    """Quarantine rows: rule breakers with their rules, repeated keys as ``primary_key``."""
    raw_columns = RAW_SCHEMAS[table].fieldNames()
    dup = duplicates.withColumn(REJECT_RULES, F.array(F.lit("primary_key")))
    bad = invalid.select(*[c for c in invalid.columns if not c.startswith("_has_")])
    return (bad.unionByName(dup.select(*bad.columns))
            .select(F.lit(table).alias("table_name"), *raw_columns, REJECT_RULES))


def _stored_clash(valid: DataFrame, stored_keys: DataFrame | None, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split off rows whose key is already stored (rejected as repeated keys).

    Only stored keys within the batch's ranges of the first key are read. Stored keys are
    unique, so they need no ``distinct``.
    """
    if stored_keys is None:
        return valid, valid.limit(0)
    k = stored_keys.filter(key_ranges(valid, keys[0])).select(*keys)
    return valid.join(k, list(keys), "left_anti"), valid.join(k, list(keys), "left_semi")


def key_ranges(batch: DataFrame, key: str, most: int = 64) -> Column:
    """A condition on ``key`` that every row of ``batch`` meets, for cutting a scan of stored rows short.

    Whole numbers are covered by up to ``most`` ranges, so that a few old keys among new ones
    don't widen the scan to all that lies between; other keys by one.
    """
    low, high = batch.agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(False)
    ranges = [(low, high)]
    if isinstance(low, int):
        width = (high - low) // most + 1
        ranges = sorted(tuple(r) for r in batch.groupBy(F.floor((F.col(key) - low) / width).alias("_range"))
                        .agg(F.min(key), F.max(key)).drop("_range").collect())
    return reduce(Column.__or__, [F.col(key).between(*r) for r in ranges])


def _table_checks(table: str, *rules: str) -> list[Check]:
    return row_checks(table, rules)


# --------------------------------------------------------------------------- per table

def load_employees(batch: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Staff: contact data required and well formed; the feed's id is the key."""
    held: list[DataFrame] = []
    checks = _table_checks("employees", "required", "width", "phone", "email")
    valid, invalid = split_valid(with_rules(batch, checks), held)
    valid, clash = _stored_clash(valid, stored, ["employee_id"])
    accepted, dups = keep_first(valid, ["employee_id"], ["first_name", "last_name", "phone", "email"])
    return Loaded(accepted, rejected_rows(invalid, dups.unionByName(clash), "employees"), tuple(held))


def load_customers(batch: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Customer register: number rows without an id, check every column rule, keep one row per id.

    Rows without an id are numbered after the greatest stored or supplied id before
    they are checked, so rejected rows leave gaps, as a numbering trigger does. The
    rejected rows themselves keep the missing id they came with.
    """
    held: list[DataFrame] = []
    stored_max = stored.agg(F.max("customer_id")).first()[0] if stored is not None else None
    batch_max = batch.agg(F.max("customer_id")).first()[0]
    after = max([m for m in (stored_max, batch_max, 0) if m is not None])
    numbered = number_new_customers(batch, after=after)
    checks = _table_checks("customers", "required", "width", "phone", "email", "house_number", "postal_code")
    valid, invalid = split_valid(with_rules(numbered, checks), held)
    valid, clash = _stored_clash(valid, stored, ["customer_id"])
    accepted, dups = keep_first_of_few(valid, ["customer_id"], list(CUSTOMER_ORDER), held)
    accepted = accepted.withColumn("email", F.nullif(F.col("email"), F.lit("")))
    supplied = F.when(F.col("customer_id") <= after, F.col("customer_id"))
    rejected = rejected_rows(invalid, dups.unionByName(clash), "customers").withColumn("customer_id", supplied)
    return Loaded(accepted, rejected, tuple(held))


PRODUCT_ORDER = ("product_name", "size", "color", "manufacturer", "material", "description", "kind",
                 "made_at", "rating", "price", "available", "employee_id")


def load_products(batch: DataFrame, employees: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Catalogue: required values, widths, value sets, price in (0, 10^8) after rounding, staff reference."""
    held: list[DataFrame] = []
    flagged, fk = parent_check(batch, "employee_id", employees, "employee_id")
    checks = _table_checks("products", "required", "width", "domain", "positive") + [fk]
    valid, invalid = split_valid(with_rules(flagged, checks), held)
    valid = valid.drop("_has_employee_id")
    valid, clash = _stored_clash(valid, stored, ["product_id"])
    accepted, dups = keep_first_of_few(valid, ["product_id"], list(PRODUCT_ORDER), held)
    accepted = accepted.withColumn("price", R.to_money("price"))
    return Loaded(accepted, rejected_rows(invalid, dups.unionByName(clash), "products"), tuple(held))


def load_categories(batch: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Category list: name and occasion required and within 50 bytes; first occasion per name wins."""
    held: list[DataFrame] = []
    checks = _table_checks("categories", "required", "width")
    valid, invalid = split_valid(with_rules(batch, checks), held)
    valid, clash = _stored_clash(valid, stored, ["category_name"])
    accepted, dups = keep_first(valid, ["category_name"], ["occasion"])
    return Loaded(accepted, rejected_rows(invalid, dups.unionByName(clash), "categories"), tuple(held))


def load_product_categories(batch: DataFrame, products: DataFrame, categories: DataFrame,
                            stored: DataFrame | None = None) -> Loaded:
    """Links to accepted products and categories (exact names), once per pair."""
    held: list[DataFrame] = []
    flagged, fk_product = parent_check(batch, "product_id", products, "product_id")
    flagged, fk_category = parent_check(flagged, "category_name", categories, "category_name")
    checks = _table_checks("product_categories", "required", "width") + [fk_product, fk_category]
    valid, invalid = split_valid(with_rules(flagged, checks), held)
    valid = valid.drop("_has_product_id", "_has_category_name")
    valid, clash = _stored_clash(valid, stored, ["product_id", "category_name"])
    accepted, dups = keep_first(valid, ["product_id", "category_name"], [])
    return Loaded(accepted, rejected_rows(invalid, dups.unionByName(clash), "product_categories"), tuple(held))


RENTAL_ORDER = ("received_at", "rented_at", "due_at", "event_name", "price", "employee_id", "customer_id")


def load_rentals(batch: DataFrame, customers: DataFrame, employees: DataFrame,
                 stored: DataFrame | None = None) -> Loaded:
    """Rental orders: parse start and price, check values and parents; earliest delivery per id wins."""
    held: list[DataFrame] = []
    valid, invalid = validate_rentals(batch, customers, employees, held)
    valid, clash = _stored_clash(valid, stored, ["rental_id"])
    accepted, dups = keep_first_of_few(valid, ["rental_id"], list(RENTAL_ORDER), held)
    rejected = rejected_rows(invalid, dups.unionByName(clash), "rentals")
    return Loaded(typed_accepted_rentals(accepted), rejected, tuple(held))


def validate_rentals(batch: DataFrame, customers: DataFrame, employees: DataFrame,
                     held: list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """(raw rows passing every rental rule, rows failing some rule with ``reject_rules``)."""
    flagged, fk_employee = parent_check(batch, "employee_id", employees, "employee_id")
    flagged, fk_customer = parent_check(flagged, "customer_id", customers, "customer_id")
    parsed_price = parse_price("price")
    checks = (_table_checks("rentals", "parse", "required", "width")
              + [Check("price", "positive", R.violates(R.positive_ok(parsed_price))), fk_employee, fk_customer])
    valid, invalid = split_valid(with_rules(flagged, checks), held)
    return valid.drop("_has_employee_id", "_has_customer_id"), invalid


def typed_accepted_rentals(accepted: DataFrame) -> DataFrame:
    """Accepted raw rental rows in the clean, typed schema."""
    return accepted.select(
        "rental_id", parse_day("rented_at").alias("rented_at"), "due_at", "event_name",
        parse_price("price").alias("price"), "employee_id", "customer_id", "received_at")


def load_rental_items(batch: DataFrame, products: DataFrame, rentals: DataFrame,
                      stored: DataFrame | None = None) -> Loaded:
    """Products in rentals with accepted parents; earliest delivery per (product, rental) wins."""
    held: list[DataFrame] = []
    flagged, fk_product = parent_check(batch, "product_id", products, "product_id")
    flagged, fk_rental = parent_check(flagged, "rental_id", rentals, "rental_id")
    checks = _table_checks("rental_items", "required") + [fk_product, fk_rental]
    valid, invalid = split_valid(with_rules(flagged, checks), held)
    valid = valid.drop("_has_product_id", "_has_rental_id")
    valid, clash = _stored_clash(valid, stored, ["rental_id", "product_id"])
    accepted, dups = keep_first(valid, ["rental_id", "product_id"], ["received_at"], held)
    return Loaded(accepted, rejected_rows(invalid, dups.unionByName(clash), "rental_items"), tuple(held))


def load_returns(batch: DataFrame, rentals: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Dated returns of accepted rentals; the earliest delivery per rental wins, then the earliest return."""
    held: list[DataFrame] = []
    flagged, fk = parent_check(batch, "rental_id", rentals, "rental_id")
    valid, invalid = split_valid(with_rules(flagged, _table_checks("rental_returns", "required") + [fk]), held)
    valid, clash = _stored_clash(valid.drop("_has_rental_id"), stored, ["rental_id"])
    accepted, dups = keep_first(valid, ["rental_id"], ["received_at", "returned_at"], held)
    return Loaded(accepted, rejected_rows(invalid, dups.unionByName(clash), "rental_returns"), tuple(held))


# --------------------------------------------------------------------------- the store

#: The key that each stored table is sorted by. New items come with new rentals, but for any product.
SORTED_BY = {**{table: keys[0] for table, keys in PRIMARY_KEYS.items()}, "rental_items": "rental_id", "rental_returns": "rental_id"}


class LaterLoadExists(RuntimeError):
    """A load can't be repeated after later ones have built on it."""


class RentalStore:
    """A folder of clean tables, quarantined rows and the price list.

    Tables are partitioned by ``load_id``; each load replaces only its own partition,
    and load ids ascend as text. Products change after their load (availability), so each
    load writes a complete products snapshot under its ``load_id``; the newest snapshot
    is the current table. The price list is rebuilt from it after every load.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, kind: str, table: str) -> str:
        return f"{self.root}/{kind}/{table}"

    @property
    def price_list_path(self) -> str:
        return f"{self.root}/price_list"

    def read_loads(self, kind: str, table: str, schema: StructType) -> DataFrame | None:
        """All stored loads of a table with their ``load_id``; None when nothing is stored yet."""
        try:
            df = read_table(self.spark, self.path(kind, table), _with_load_id(schema))
            df.schema
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        return df

    def start(self, load_id: str) -> None:
        """Record that ``load_id`` is being loaded; raises ``LaterLoadExists`` if later ones are recorded."""
        loads = self.read_loads("loads", "started", StructType([]))
        latest = loads.agg(F.max("load_id")).first()[0] if loads is not None else None
        if latest is not None and latest > load_id:
            raise LaterLoadExists(f"load {load_id} can't run again: load {latest} has built on it")
        self.write("loads", "started", self.spark.range(1), load_id)

    def clean(self, table: str, before: str | None = None) -> DataFrame | None:
        """Stored clean rows of ``table``, all or from loads earlier than ``before``.

        For products this is the newest such snapshot.
        """
        kind = "snapshots" if table == "products" else "clean"
        df = self.read_loads(kind, table, CLEAN_SCHEMAS[table])
        if df is None:
            return None
        if before is not None:
            df = df.filter(F.col("load_id") < before)
        if table == "products":
            latest = df.agg(F.max("load_id")).first()[0]
            if latest is None:
                return None
            df = df.filter(F.col("load_id") == latest)
        return df.drop("load_id")

    def write(self, kind: str, table: str, df: DataFrame, load_id: str) -> DataFrame:
        """Replace partition ``load_id`` of a stored table with ``df``; return that partition read back.

        Clean tables and snapshots are sorted by key across their files, so that a later load
        reads only the files, and the parts of them, that hold keys near its own.
        """
        folder = f"{self.path(kind, table)}/load_id={load_id}"
        if kind in ("clean", "snapshots"):
            df = df.repartitionByRange(SORTED_BY[table]).sortWithinPartitions(SORTED_BY[table])
        write_table(df, folder)
        return read_table(self.spark, folder, df.schema)

    def rejected(self, table: str, load_id: str) -> DataFrame:
        """Quarantined rows of ``table`` from one load."""
        return read_table(self.spark, f"{self.path('quarantine', table)}/load_id={load_id}", quarantine_schema(table))


# Tables each table's load needs accepted first (its parents, transitively).
LOAD_NEEDS: dict[str, tuple[str, ...]] = {
    "employees": (),
    "customers": (),
    "categories": (),
    "products": ("employees",),
    "product_categories": ("employees", "products", "categories"),
    "rentals": ("employees", "customers"),
    "rental_items": ("employees", "customers", "products", "rentals"),
}


def load_tables(t: Tables, store: RentalStore, load_id: str = "0001",
                tables: Sequence[str] = LOAD_ORDER) -> dict[str, DataFrame]:
    """Load ``tables`` (and the parents they need) from ``t`` into ``store``, parents first.

    Returns the accepted rows of every table loaded, read back from the store. Each
    table is validated against the accepted parents (stored ones included) and split
    into clean rows and quarantined rows with their table, rules and original values.
    Once products and rental items are loaded, a products snapshot with rented products
    marked unavailable is written and the stored price list is rebuilt from it.
    Re-running with the same ``load_id`` replaces this load's output.
    """
    store.start(load_id)
    wanted = set(tables)
    for name in tables:
        wanted.update(LOAD_NEEDS[name])
    order = [name for name in LOAD_ORDER if name in wanted]
    stored = {name: store.clean(name, before=load_id) for name in order}
    accepted: dict[str, DataFrame] = {}

    def everything(name: str) -> DataFrame | None:
        new = accepted.get(name)
        if stored.get(name) is None:
            return new
        return stored[name] if new is None else stored[name].unionByName(new)

    def refresh_products() -> None:
        # Items of earlier loads have left their mark in the stored snapshot.
        products, items = everything("products"), accepted.get("rental_items")
        snapshot = products if items is None else mark_rented(products, items)
        current = store.write("snapshots", "products", snapshot, load_id)
        store_price_list(current, store.price_list_path)

    # The snapshot and price list depend on products and rental items; a later refresh in
    # the same load replaces an earlier one, so only the last of the two triggers it.
    refresh_after = [name for name in order if name in ("products", "rental_items")][-1:]
    for name in order:
        batch, previous = t.table(name), stored[name]
        if name == "employees":
            result = load_employees(batch, previous)
        elif name == "customers":
            result = load_customers(batch, previous)
        elif name == "categories":
            result = load_categories(batch, previous)
        elif name == "products":
            result = load_products(batch, everything("employees"), previous)
        elif name == "product_categories":
            result = load_product_categories(batch, everything("products"), everything("categories"), previous)
        elif name == "rentals":
            result = load_rentals(batch, everything("customers"), everything("employees"), previous)
        else:
            result = load_rental_items(batch, everything("products"), everything("rentals"), previous)
        kind = "staged" if name == "products" else "clean"
        accepted[name] = store.write(kind, name, result.accepted, load_id)
        store.write("quarantine", name, result.rejected, load_id)
        result.release()
        if name in refresh_after:
            refresh_products()
    return accepted


def nightly_load(t: Tables, store: RentalStore, load_id: str = "0001") -> DataFrame:
    """Load all seven raw tables into ``store``; return rows read, accepted and rejected per table.

    Every raw row ends either in its clean table or in quarantine, never both, and a
    re-run with the same ``load_id`` leaves the same stored tables and counts.
    """
    accepted = load_tables(t, store, load_id, LOAD_ORDER)
    tag = [("r", 1, 0, 0), ("a", 0, 1, 0), ("q", 0, 0, 1)]
    parts = [t.spark.createDataFrame([(name, 0, 0, 0) for name in LOAD_ORDER], "table_name string, r int, a int, q int")]
    for name in LOAD_ORDER:
        frames = {"r": t.table(name), "a": accepted[name], "q": store.rejected(name, load_id)}
        for key, r, a, q in tag:
            parts.append(frames[key].select(F.lit(name).alias("table_name"), F.lit(r).alias("r"),
                                            F.lit(a).alias("a"), F.lit(q).alias("q")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("table_name").agg(F.sum("r").cast("long").alias("rows_read"),
                                          F.sum("a").cast("long").alias("rows_accepted"),
                                          F.sum("q").cast("long").alias("rows_rejected"))


def returns_load(t: Tables, store: RentalStore, load_id: str) -> DataFrame:
    """Load the returned rentals; return every product's id and new availability.

    A product is available again (1) once all rentals holding it are back, and unavailable
    (0) while one is out. Products that nobody has rented keep their value.
    """
    store.start(load_id)
    rentals, items, products, earlier = [store.clean(name, before=load_id)
                                         for name in ("rentals", "rental_items", "products", "rental_returns")]
    result = load_returns(t.rental_returns, rentals, earlier)
    returns = store.write("clean", "rental_returns", result.accepted, load_id)
    store.write("quarantine", "rental_returns", result.rejected, load_id)
    result.release()
    returned = (returns if earlier is None else returns.unionByName(earlier)).select("rental_id", F.lit(1).alias("_back"))
    back = (items.join(returned, "rental_id", "left")
            .groupBy("product_id").agg(F.min(F.coalesce("_back", F.lit(0))).alias("_back")))
    snapshot = (products.join(back, "product_id", "left")
                .withColumn("available", F.coalesce("_back", "available")).select(*products.columns))
    return store.write("snapshots", "products", snapshot, load_id).select("product_id", "available")


def _with_load_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("load_id", StringType(), True)])


def quarantine_schema(table: str) -> StructType:
    """Quarantined rows: the table, its original columns, and the rules they broke."""
    return StructType([StructField("table_name", StringType(), True), *RAW_SCHEMAS[table].fields,
                       StructField(REJECT_RULES, ArrayType(StringType()), True)])


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_PHONE = "regexp_full_match({c}, '\\+?[0-9]+')"
_EMAIL = "regexp_full_match({c}, '(?s)[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{{2,}}')"


def _present(*cols: str) -> str:
    return " AND ".join(f"length({c}) > 0" for c in cols)


ACCEPTED_EMPLOYEES_SQL = f"""
SELECT employee_id, first_name, last_name, phone, email FROM employees
WHERE employee_id IS NOT NULL AND {_present('first_name', 'last_name', 'phone', 'email')}
  AND strlen(first_name) <= 50 AND strlen(last_name) <= 50 AND strlen(email) <= 50 AND strlen(phone) <= 14
  AND {_PHONE.format(c='phone')} AND {_EMAIL.format(c='email')}
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY first_name, last_name, phone, email) = 1
"""

_CUSTOMER_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_ORDER)

ACCEPTED_CUSTOMERS_SQL = f"""
WITH numbered AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY {_CUSTOMER_ORDER_SQL}),
         first_name, last_name, phone, email, street, house_no, city, postal_code, country
  FROM customers WHERE customer_id IS NULL
)
SELECT customer_id, first_name, last_name, phone, nullif(email, '') AS email, street, house_no, city, postal_code, country
FROM numbered
WHERE {_present('first_name', 'last_name', 'phone', 'street', 'house_no', 'city', 'postal_code', 'country')}
  AND strlen(first_name) <= 50 AND strlen(last_name) <= 50 AND strlen(phone) <= 14 AND coalesce(strlen(email), 0) <= 50
  AND strlen(street) <= 50 AND strlen(house_no) <= 10 AND strlen(city) <= 50 AND strlen(postal_code) <= 5
  AND strlen(country) <= 50
  AND {_PHONE.format(c='phone')}
  AND (email IS NULL OR length(email) = 0 OR {_EMAIL.format(c='email')})
  AND regexp_full_match(house_no, '[0-9]+[/\\\\]?[0-9]+') AND regexp_full_match(postal_code, '[0-9]{{5}}')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_CUSTOMER_ORDER_SQL}) = 1
"""

_PRODUCT_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in PRODUCT_ORDER)

ACCEPTED_PRODUCTS_SQL = f"""
SELECT product_id, product_name, size, color, manufacturer, material, description, kind, made_at, rating,
       CAST(round(price, 2) AS DECIMAL(10,2)) AS price, available, employee_id
FROM products
WHERE product_id IS NOT NULL AND made_at IS NOT NULL AND price IS NOT NULL AND employee_id IS NOT NULL
  AND {_present('product_name', 'size', 'color', 'manufacturer', 'material', 'description')}
  AND strlen(product_name) <= 50 AND strlen(size) <= 3 AND strlen(color) <= 20 AND strlen(manufacturer) <= 20
  AND strlen(material) <= 20 AND strlen(description) <= 255 AND coalesce(strlen(kind), 0) <= 9
  AND size IN ('XS', 'S', 'M', 'L', 'XL', 'XXL', 'UNI')
  AND (kind IS NULL OR kind IN ('accessory', 'costume'))
  AND (rating IS NULL OR rating IN (1, 2, 3, 4, 5)) AND (available IS NULL OR available IN (0, 1))
  AND round(price, 2) > 0 AND abs(round(price, 2)) < 100000000
  AND employee_id IN (SELECT employee_id FROM ({ACCEPTED_EMPLOYEES_SQL}) e)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {_PRODUCT_ORDER_SQL}) = 1
"""

ACCEPTED_CATEGORIES_SQL = f"""
SELECT category_name, occasion FROM categories
WHERE {_present('category_name', 'occasion')} AND strlen(category_name) <= 50 AND strlen(occasion) <= 50
QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY occasion) = 1
"""

ACCEPTED_PRODUCT_CATEGORIES_SQL = f"""
SELECT DISTINCT product_id, category_name FROM product_categories
WHERE product_id IS NOT NULL AND length(category_name) > 0 AND strlen(category_name) <= 50
  AND product_id IN (SELECT product_id FROM ({ACCEPTED_PRODUCTS_SQL}) p)
  AND category_name IN (SELECT category_name FROM ({ACCEPTED_CATEGORIES_SQL}) c)
"""

_RENTAL_DAY = ("CASE WHEN regexp_full_match(rented_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "THEN try_strptime(rented_at, '%Y-%m-%d') END")
_RENTAL_PRICE = ("CASE WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]{1,2})?') "
                 "THEN TRY_CAST(replace(price, ',', '.') AS DECIMAL(10,2)) END")

ACCEPTED_RENTALS_SQL = f"""
SELECT rental_id, {_RENTAL_DAY} AS rented_at, due_at, event_name, {_RENTAL_PRICE} AS price,
       employee_id, customer_id, received_at
FROM rentals
WHERE rental_id IS NOT NULL AND due_at IS NOT NULL AND employee_id IS NOT NULL AND customer_id IS NOT NULL
  AND {_present('rented_at', 'event_name', 'price')}
  AND {_RENTAL_DAY} IS NOT NULL AND {_RENTAL_PRICE} IS NOT NULL AND {_RENTAL_PRICE} > 0
  AND strlen(event_name) <= 50
  AND employee_id IN (SELECT employee_id FROM ({ACCEPTED_EMPLOYEES_SQL}) e)
  AND customer_id IN (SELECT customer_id FROM ({ACCEPTED_CUSTOMERS_SQL}) c)
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY received_at, rented_at, due_at, event_name, price,
                           employee_id, customer_id) = 1
"""

ACCEPTED_RENTAL_ITEMS_SQL = f"""
SELECT product_id, rental_id, min(received_at) AS received_at FROM rental_items
WHERE product_id IN (SELECT product_id FROM ({ACCEPTED_PRODUCTS_SQL}) p)
  AND rental_id IN (SELECT rental_id FROM ({ACCEPTED_RENTALS_SQL}) r)
GROUP BY product_id, rental_id
"""

NIGHTLY_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
    f"(SELECT count(*) FROM ({sql}) a) AS rows_accepted, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM ({sql}) a) AS rows_rejected"
    for name, sql in (
        ("employees", ACCEPTED_EMPLOYEES_SQL), ("customers", ACCEPTED_CUSTOMERS_SQL),
        ("categories", ACCEPTED_CATEGORIES_SQL), ("products", ACCEPTED_PRODUCTS_SQL),
        ("product_categories", ACCEPTED_PRODUCT_CATEGORIES_SQL), ("rentals", ACCEPTED_RENTALS_SQL),
        ("rental_items", ACCEPTED_RENTAL_ITEMS_SQL),
    ))

RENTAL_ITEMS_STREAM_AVAILABILITY_SQL = f"""
SELECT p.product_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM rental_items ri
                              WHERE ri.product_id = p.product_id
                                AND ri.rental_id IN (SELECT rental_id FROM ({ACCEPTED_RENTALS_SQL}) r))
                 THEN 0 ELSE p.available END AS INTEGER) AS available
FROM ({ACCEPTED_PRODUCTS_SQL}) p
"""

RETURNS_LOAD_SQL = f"""
WITH back AS (SELECT DISTINCT rental_id FROM rental_returns WHERE returned_at IS NOT NULL),
held AS (SELECT product_id, bool_and(rental_id IN (SELECT rental_id FROM back)) AS free
         FROM ({ACCEPTED_RENTAL_ITEMS_SQL}) i GROUP BY product_id)
SELECT p.product_id, CAST(CASE WHEN free THEN 1 WHEN NOT free THEN 0 ELSE available END AS INTEGER) AS available
FROM ({ACCEPTED_PRODUCTS_SQL}) p LEFT JOIN held USING (product_id)
"""
