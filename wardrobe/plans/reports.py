"""The shop's standing reports.

Each report is a function of a ``Tables`` bundle returning a lazy DataFrame. Where a
report joins a large fact (rentals, products) to a dimension and then groups, the
fact is aggregated on the join key first, so a hot key (one customer with a large
share of rentals, the manager looking after many products) is reduced map-side
before any shuffle and the join sees one row per key.

Each report has a reference query (``*_SQL``) stating its result in plain SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrobe.functions.parsing import day_of, parse_price, wall_time
from wardrobe.sources.schemas import MONEY_SUM
from wardrobe.sources.tables import Tables
from wardrobe.plans.sql_parts import parsed_price


class EmptyCategoryError(Exception):
    """Raised when a category has no accessories and no costumes."""

    code = -20000

    def __init__(self, category: str) -> None:
        self.category = category
        super().__init__(f"Category {category} is empty.")


def _full_name(first: str, last: str) -> F.Column:
    # A null part counts as empty text, so the separating space is always present.
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


# --------------------------------------------------------------------------- products of one employee

def products_of_employee(t: Tables, employee_id: int = 1) -> DataFrame:
    """Names of the products one employee looks after (one row per product x employee row)."""
    products = t.products.filter(F.col("employee_id") == employee_id).select("employee_id", "product_name")
    staff = t.employees.filter(F.col("employee_id") == employee_id).select("employee_id")
    return products.join(staff, "employee_id").select("product_name")


PRODUCTS_OF_EMPLOYEE_SQL = """
SELECT p.product_name FROM products p JOIN employees e ON p.employee_id = e.employee_id
WHERE e.employee_id = 1
"""


# --------------------------------------------------------------------------- products of a kind in a category

def products_in_category(t: Tables, category: str = "mythical", kind: str = "accessory") -> DataFrame:
    """Name and description of products of ``kind`` linked to ``category`` (exact text)."""
    links = t.product_categories.filter(F.col("category_name") == category).select("product_id")
    products = t.products.filter(F.col("kind") == kind).select("product_id", "product_name", "description")
    return links.join(products, "product_id").select("product_name", "description")


PRODUCTS_IN_CATEGORY_SQL = """
SELECT p.product_name, p.description FROM product_categories pc JOIN products p ON pc.product_id = p.product_id
WHERE pc.category_name = 'mythical' AND p.kind = 'accessory'
"""


# --------------------------------------------------------------------------- who served whom

def served_customers(t: Tables) -> DataFrame:
    """Full names of the employee and the customer of every rental."""
    rentals = t.rentals.select("employee_id", "customer_id")
    staff = t.employees.select("employee_id", _full_name("first_name", "last_name").alias("employee_name"))
    clients = t.customers.select("customer_id", _full_name("first_name", "last_name").alias("customer_name"))
    return (rentals.join(staff, "employee_id").join(clients, "customer_id")
            .select("employee_name", "customer_name"))


SERVED_CUSTOMERS_SQL = """
SELECT coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS employee_name,
       coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name
FROM rentals r JOIN employees e ON r.employee_id = e.employee_id
JOIN customers c ON r.customer_id = c.customer_id
"""


# --------------------------------------------------------------------------- spend per customer

def customer_totals(t: Tables) -> DataFrame:
    """Spend and number of priced rentals per (customer_id, first_name, last_name), by id.

    Rentals are summed per customer id before the join, so a customer holding a large
    share of rentals is reduced map-side; each customer row then multiplies its id's
    totals, which equals summing over the joined pairs.
    """
    per_id = (t.rentals.select("customer_id", parse_price("price").alias("price"))
              .groupBy("customer_id")
              .agg(F.sum("price").alias("spend"), F.count("price").alias("priced")))
    named = t.customers.select("customer_id", "first_name", "last_name")
    return (per_id.join(named, "customer_id")
            .groupBy("customer_id", "first_name", "last_name")
            .agg(F.sum("spend").cast(MONEY_SUM).alias("total_price"),
                 F.sum("priced").cast("long").alias("rental_count"))
            .orderBy("customer_id"))


CUSTOMER_TOTALS_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name,
       CAST(sum({parsed_price('r.price')}) AS DECIMAL(20,2)) AS total_price,
       CAST(count({parsed_price('r.price')}) AS BIGINT) AS rental_count
FROM rentals r JOIN customers c ON r.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY c.customer_id
"""


# --------------------------------------------------------------------------- links per category

def category_sizes(t: Tables) -> DataFrame:
    """Number of product links per category name, from the link table alone."""
    return (t.product_categories.groupBy("category_name")
            .agg(F.count("product_id").alias("product_count")))


CATEGORY_SIZES_SQL = """
SELECT category_name, count(product_id) AS product_count FROM product_categories GROUP BY category_name
"""


# --------------------------------------------------------------------------- customers of one event only

def single_event_customers(t: Tables, event: str = "halloween") -> DataFrame:
    """Customers all of whose rentals are for ``event``, once per such rental.

    Per customer id the rentals for ``event`` and for other (non-null) events are
    counted in one partial aggregation; qualifying customer rows are then repeated
    once per matching rental. This replaces a correlated NOT EXISTS and never moves
    a hot customer's rentals through a join.
    """
    per_id = (t.rentals.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count_if(F.col("event_name") == event).alias("matching"),
                   F.count_if(F.col("event_name") != event).alias("other"))
              .filter((F.col("matching") > 0) & (F.col("other") == 0)))
    return (t.customers.select("customer_id", "first_name", "last_name")
            .join(per_id, "customer_id")
            .select("first_name", "last_name",
                    F.explode(F.sequence(F.lit(1), F.col("matching").cast("int"))).alias("_n"))
            .drop("_n"))


SINGLE_EVENT_CUSTOMERS_SQL = """
SELECT c.first_name, c.last_name FROM customers c JOIN rentals r ON r.customer_id = c.customer_id
WHERE r.event_name = 'halloween'
  AND NOT EXISTS (SELECT 1 FROM rentals o WHERE o.customer_id = c.customer_id AND o.event_name <> 'halloween')
"""


# --------------------------------------------------------------------------- employees without products

def idle_employees(t: Tables) -> DataFrame:
    """Employees rows whose id is the employee of no product."""
    busy = t.products.select("employee_id").filter(F.col("employee_id").isNotNull()).distinct()
    return t.employees.join(busy, "employee_id", "left_anti").select("first_name", "last_name")


IDLE_EMPLOYEES_SQL = """
SELECT first_name, last_name FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM products WHERE employee_id IS NOT NULL)
"""


# --------------------------------------------------------------------------- products per employee name

def products_per_employee(products: DataFrame) -> DataFrame:
    """Product rows per employee id (a partial aggregation; reduces a busy employee map-side)."""
    return products.groupBy("employee_id").agg(F.count(F.lit(1)).alias("products"))


def workload_by_name(per_id: DataFrame, employees: DataFrame) -> DataFrame:
    """Join per-id product counts to employees and count pairs per (first, last) name."""
    return (employees.select("employee_id", "first_name", "last_name")
            .join(per_id, "employee_id")
            .groupBy("first_name", "last_name")
            .agg(F.sum(F.when(F.col("last_name").isNotNull(), F.col("products")).otherwise(0))
                 .cast("long").alias("product_count")))


def employee_workload(t: Tables) -> DataFrame:
    """Products looked after per employee name; namesakes merge, idle employees are absent."""
    return workload_by_name(products_per_employee(t.products), t.employees)


EMPLOYEE_WORKLOAD_SQL = """
SELECT e.first_name, e.last_name, count(e.last_name) AS product_count
FROM employees e JOIN products p ON e.employee_id = p.employee_id
GROUP BY e.first_name, e.last_name
"""


# --------------------------------------------------------------------------- accessories and costumes in a category

def _kind_counts(links: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id: link copies x accessory / costume product rows."""
    link_copies = links.groupBy("product_id", "category_name").agg(F.count(F.lit(1)).alias("copies"))
    kinds = (products.filter(F.col("kind").isin("accessory", "costume"))
             .groupBy("product_id")
             .agg(F.count_if(F.col("kind") == "accessory").alias("acc"),
                  F.count_if(F.col("kind") == "costume").alias("cos")))
    return link_copies.join(kinds, "product_id")


def category_breakdown(t: Tables, category: str = "mythical") -> DataFrame:
    """Accessories, costumes and their sum linked to one category; always one row."""
    links = t.product_categories.filter(F.col("category_name") == category).select("product_id", "category_name")
    pairs = _kind_counts(links, t.products)
    totals = pairs.agg(F.coalesce(F.sum(F.col("copies") * F.col("acc")), F.lit(0)).cast("long").alias("accessories"),
                       F.coalesce(F.sum(F.col("copies") * F.col("cos")), F.lit(0)).cast("long").alias("costumes"))
    return totals.select(F.lit(category).alias("category_name"),
                         (F.col("accessories") + F.col("costumes")).alias("total"),
                         "accessories", "costumes")


CATEGORY_BREAKDOWN_SQL = """
SELECT 'mythical' AS category_name,
       CAST(count_if(p.kind = 'accessory') + count_if(p.kind = 'costume') AS BIGINT) AS total,
       CAST(count_if(p.kind = 'accessory') AS BIGINT) AS accessories,
       CAST(count_if(p.kind = 'costume') AS BIGINT) AS costumes
FROM product_categories pc JOIN products p ON pc.product_id = p.product_id
WHERE pc.category_name = 'mythical'
"""


def category_breakdown_all(t: Tables) -> DataFrame:
    """The breakdown of every listed category at once, zeros for empty categories."""
    listed = t.categories.select("category_name").distinct()
    links = t.product_categories.select("product_id", "category_name")
    per_category = (_kind_counts(links, t.products)
                    .groupBy("category_name")
                    .agg(F.sum(F.col("copies") * F.col("acc")).alias("accessories"),
                         F.sum(F.col("copies") * F.col("cos")).alias("costumes")))
    joined = listed.join(per_category, "category_name", "left")
    acc = F.coalesce(F.col("accessories"), F.lit(0)).cast("long")
    cos = F.coalesce(F.col("costumes"), F.lit(0)).cast("long")
    return joined.select("category_name", (acc + cos).alias("total"), acc.alias("accessories"),
                         cos.alias("costumes"))


CATEGORY_BREAKDOWN_ALL_SQL = """
SELECT c.category_name,
       CAST(count(*) FILTER (WHERE p.kind IN ('accessory', 'costume')) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE p.kind = 'accessory') AS BIGINT) AS accessories,
       CAST(count(*) FILTER (WHERE p.kind = 'costume') AS BIGINT) AS costumes
FROM (SELECT DISTINCT category_name FROM categories) c
LEFT JOIN product_categories pc ON pc.category_name = c.category_name
LEFT JOIN products p ON pc.product_id = p.product_id
GROUP BY c.category_name
"""


def category_report(t: Tables, category: str = "mythical") -> DataFrame:
    """Three message lines for one category; raises ``EmptyCategoryError`` when it is empty.

    The guard needs the single aggregated row on the driver; the message rows are
    built from the same aggregate.
    """
    breakdown = category_breakdown(t, category).cache()
    total = breakdown.select("total").first()[0]
    if total == 0:
        breakdown.unpersist()
        raise EmptyCategoryError(category)
    lines = F.array(
        F.format_string('Products in category "%s": %d', F.col("category_name"), F.col("total")),
        F.format_string('Accessories in category "%s": %d', F.col("category_name"), F.col("accessories")),
        F.format_string('Costumes in category "%s": %d', F.col("category_name"), F.col("costumes")),
    )
    return (breakdown.select(F.posexplode(lines).alias("pos", "message"))
            .select((F.col("pos") + 1).cast("int").alias("line_no"), "message"))


CATEGORY_REPORT_SQL = f"""
WITH b AS ({CATEGORY_BREAKDOWN_SQL})
SELECT 1 AS line_no, 'Products in category "' || category_name || '": ' || total AS message FROM b
UNION ALL SELECT 2, 'Accessories in category "' || category_name || '": ' || accessories FROM b
UNION ALL SELECT 3, 'Costumes in category "' || category_name || '": ' || costumes FROM b
"""


# --------------------------------------------------------------------------- return notices

REMINDER_TEXT = "Reminder for rental %d: the rental period ends in 5 days."
OVERDUE_TEXT = "Overdue notice for rental %d: the rental period has ended."


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _due_window(offsets: list[int], as_of: dt.date) -> F.Column:
    """Range predicates on ``due_at`` for the due days ``as_of + offset`` (Parquet-pushable)."""
    pred = None
    for off in sorted(set(offsets)):
        lo = dt.datetime.combine(as_of + dt.timedelta(days=off), dt.time())
        hi = lo + dt.timedelta(days=1)
        p = (F.col("due_at") >= wall_time(lo)) & (F.col("due_at") < wall_time(hi))
        pred = p if pred is None else pred | p
    return pred


def notices_for(rentals: DataFrame, as_of: F.Column, reminder_offset: int, overdue_offset: int) -> DataFrame:
    """(rental_id, notice, message) for rentals whose due day minus ``as_of`` hits an offset."""
    d = F.datediff(day_of("due_at"), as_of)
    notices = F.array_compact(F.array(
        F.when(d == reminder_offset, F.struct(F.lit("reminder").alias("notice"),
                                              F.format_string(REMINDER_TEXT, F.col("rental_id")).alias("message"))),
        F.when(d == overdue_offset, F.struct(F.lit("overdue").alias("notice"),
                                             F.format_string(OVERDUE_TEXT, F.col("rental_id")).alias("message"))),
    ))
    return rentals.select("rental_id", F.explode(notices).alias("n")).select("rental_id", "n.notice", "n.message")


def rented_products(t: Tables) -> DataFrame:
    """(rental_id) per item row whose product exists, once per matching products row."""
    return t.rental_items.select("product_id", "rental_id").join(t.products.select("product_id"), "product_id")


def return_notices(t: Tables, as_of: dt.date | str | None = None,
                   reminder_offset: int = -5, overdue_offset: int = 1) -> DataFrame:
    """Reminder and overdue notices, one per rented item, for rentals due at an offset from ``as_of``.

    As the shop's original procedure does, the default offsets send the reminder five
    days *after* the due day and the overdue notice one day *before* it; pass
    ``reminder_offset=5, overdue_offset=-1`` for notices before and after the due day.
    """
    as_of = _as_date(as_of) if as_of is not None else dt.date.today()
    due = t.rentals.filter(_due_window([reminder_offset, overdue_offset], as_of)).select("rental_id", "due_at")
    notices = notices_for(due, F.lit(as_of), reminder_offset, overdue_offset)
    return notices.join(rented_products(t).select("rental_id"), "rental_id").select("rental_id", "notice", "message")


RETURN_NOTICES_SQL = """
WITH n AS (
  SELECT r.rental_id, datediff('day', DATE '2020-11-02', CAST(r.due_at AS DATE)) AS d
  FROM rentals r JOIN rental_items ri ON ri.rental_id = r.rental_id JOIN products p ON p.product_id = ri.product_id
)
SELECT rental_id, 'reminder' AS notice,
       'Reminder for rental ' || rental_id || ': the rental period ends in 5 days.' AS message FROM n WHERE d = -5
UNION ALL
SELECT rental_id, 'overdue', 'Overdue notice for rental ' || rental_id || ': the rental period has ended.'
FROM n WHERE d = 1
"""


def return_notices_range(t: Tables, from_day: dt.date | str, to_day: dt.date | str,
                         reminder_offset: int = -5, overdue_offset: int = 1) -> DataFrame:
    """The notices of every day ``from_day .. to_day`` in one pass, each with its ``as_of``.

    A rental can only produce notices on the days ``due day - offset``; those days are
    computed per rental (at most two) instead of crossing rentals with the date range.
    """
    lo, hi = _as_date(from_day), _as_date(to_day)
    due_day = day_of("due_at")
    rentals = t.rentals.filter(_due_window_range(lo, hi, reminder_offset, overdue_offset)).select("rental_id", due_day.alias("due_day"))
    kinds = F.array(
        F.struct(F.date_sub(F.col("due_day"), reminder_offset).alias("as_of"), F.lit("reminder").alias("notice"),
                 F.format_string(REMINDER_TEXT, F.col("rental_id")).alias("message")),
        F.struct(F.date_sub(F.col("due_day"), overdue_offset).alias("as_of"), F.lit("overdue").alias("notice"),
                 F.format_string(OVERDUE_TEXT, F.col("rental_id")).alias("message")),
    )
    notices = (rentals.select("rental_id", F.explode(kinds).alias("n"))
               .select("rental_id", "n.as_of", "n.notice", "n.message")
               .filter((F.col("as_of") >= F.lit(lo)) & (F.col("as_of") <= F.lit(hi))))
    return (notices.join(rented_products(t).select("rental_id"), "rental_id")
            .select("as_of", "rental_id", "notice", "message"))


def _due_window_range(lo: dt.date, hi: dt.date, *offsets: int) -> F.Column:
    start = dt.datetime.combine(lo + dt.timedelta(days=min(offsets)), dt.time())
    end = dt.datetime.combine(hi + dt.timedelta(days=max(offsets) + 1), dt.time())
    return (F.col("due_at") >= wall_time(start)) & (F.col("due_at") < wall_time(end))


RETURN_NOTICES_RANGE_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2020-10-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
n AS (
  SELECT days.as_of, r.rental_id, datediff('day', days.as_of, CAST(r.due_at AS DATE)) AS d
  FROM rentals r JOIN rental_items ri ON ri.rental_id = r.rental_id JOIN products p ON p.product_id = ri.product_id
  JOIN days ON datediff('day', days.as_of, CAST(r.due_at AS DATE)) IN (-5, 1)
)
SELECT as_of, rental_id, 'reminder' AS notice,
       'Reminder for rental ' || rental_id || ': the rental period ends in 5 days.' AS message FROM n WHERE d = -5
UNION ALL
SELECT as_of, rental_id, 'overdue', 'Overdue notice for rental ' || rental_id || ': the rental period has ended.'
FROM n WHERE d = 1
"""


# --------------------------------------------------------------------------- price list

def price_list(products: DataFrame) -> DataFrame:
    """Every product's name and price, by name in binary order, nulls first, duplicates kept."""
    return products.select("product_name", "price").orderBy(F.col("product_name").asc_nulls_first())


PRICE_LIST_SQL = """
SELECT product_name, price FROM products ORDER BY product_name ASC NULLS FIRST
"""
