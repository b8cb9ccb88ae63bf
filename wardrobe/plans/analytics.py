"""Rental analytics: product, customer, employee, event and calendar figures.

Most figures are computed on the *current* rentals (the latest delivered version of
each rental id, see ``operators.current``) and on the distinct (product, rental)
item pairs. Groupings use partial aggregation, so hot keys (a theatre company that
takes a twentieth of all rentals, a cape in a tenth of all items) are reduced on
the map side; per-key windows only run over pre-aggregated, calendar-bounded rows.

Each figure with an exact answer has a reference query (``*_SQL``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.functions.parsing import day_of, month_start, parse_day, wall_time
from wardrobe.operators.current import current_rentals, current_typed_rentals, distinct_items, distinct_links, item_partitions
from wardrobe.operators.intervals import open_per_day, peak_per_key
from wardrobe.operators.keys import ranks_descending
from wardrobe.plans.sql_parts import CURRENT_RENTALS_SQL, CURRENT_TYPED_RENTALS_SQL, parsed_day
from wardrobe.sources.schemas import MONEY, MONEY_SUM
from wardrobe.sources.tables import Tables


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


# --------------------------------------------------------------------------- products

def product_rental_counts(t: Tables) -> DataFrame:
    """Distinct rentals per product id (no parent checks)."""
    return distinct_items(t.rental_items).groupBy("product_id").agg(F.count("rental_id").alias("rental_count"))


PRODUCT_RENTAL_COUNTS_SQL = """
SELECT product_id, count(DISTINCT rental_id) AS rental_count FROM rental_items GROUP BY product_id
"""


def top_rented_products(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` products in most distinct rentals; ties go to the smaller id."""
    order = [F.col("rental_count").desc(), F.col("product_id").asc()]
    top = product_rental_counts(t).orderBy(*order).limit(k)
    # At most k rows: a single-partition window is bounded here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_id", "rental_count")


TOP_RENTED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rental_count DESC, product_id) AS INTEGER) AS rank, product_id, rental_count
FROM (SELECT product_id, count(DISTINCT rental_id) AS rental_count FROM rental_items GROUP BY product_id)
ORDER BY rental_count DESC, product_id LIMIT 10
"""


def unrented_products(t: Tables) -> DataFrame:
    """Product ids that occur in no rental item."""
    ids = t.products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return ids.join(t.rental_items.select("product_id").distinct(), "product_id", "left_anti")


UNRENTED_PRODUCTS_SQL = """
SELECT DISTINCT product_id FROM products
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM rental_items)
"""


def products_without_category(t: Tables) -> DataFrame:
    """Product ids with no category link (any link name counts)."""
    ids = t.products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return ids.join(t.product_categories.select("product_id"), "product_id", "left_anti")


PRODUCTS_WITHOUT_CATEGORY_SQL = """
SELECT DISTINCT product_id FROM products
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_categories)
"""


def _items_and_rentals(pairs: DataFrame, names: list[str], items: DataFrame) -> DataFrame:
    """Rows and distinct rentals of ``pairs`` for each combination of ``names``.

    A task that joins and counts distinct rentals at once holds a key for nearly every
    joined row. So the joined rows are first dealt out over partitions whose number
    follows the number of items, and each task counts the keys of one partition.
    """
    keys = [*names, "rental_id"]
    per_rental = pairs.select(*keys).repartition(item_partitions(items), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("items"))
    return per_rental.groupBy(*names).agg(F.sum("items").alias("items"), F.count("rental_id").alias("rentals"))


def category_rental_counts(t: Tables) -> DataFrame:
    """Item pairs and distinct rentals per category of the rented products."""
    pairs = distinct_items(t.rental_items).join(distinct_links(t.product_categories), "product_id")
    return _items_and_rentals(pairs, ["category_name"], t.rental_items)


CATEGORY_RENTAL_COUNTS_SQL = """
SELECT l.category_name, count(*) AS items, count(DISTINCT i.rental_id) AS rentals
FROM (SELECT DISTINCT product_id, rental_id FROM rental_items) i
JOIN (SELECT DISTINCT product_id, category_name FROM product_categories) l ON l.product_id = i.product_id
GROUP BY l.category_name
"""


def frequent_products_approx(t: Tables, support: float = 0.01) -> DataFrame:
    """Products making up at least ``support`` of the distinct item pairs, with their share.

    Shares are counted exactly on the distinct pairs (two aggregations, both partial),
    which is within any approximation bound; the number of products reported is at
    most ``1 / support``.
    """
    counts = distinct_items(t.rental_items).groupBy("product_id").agg(F.count(F.lit(1)).alias("pairs"))
    counts = counts.persist()
    # One number reaches the driver: the total of distinct pairs.
    total = counts.agg(F.sum("pairs")).first()[0] or 0
    shares = counts.select("product_id", (F.col("pairs") / F.lit(max(total, 1))).cast("double").alias("item_share"))
    return shares.filter(F.col("item_share") >= support)


FREQUENT_PRODUCTS_APPROX_SQL = """
WITH p AS (SELECT product_id, count(*) AS pairs FROM (SELECT DISTINCT product_id, rental_id FROM rental_items) GROUP BY product_id)
SELECT product_id, pairs / (SELECT sum(pairs) FROM p) AS item_share FROM p
WHERE pairs / (SELECT sum(pairs) FROM p) >= 0.01
"""


def product_peak_concurrency(t: Tables) -> DataFrame:
    """Per product: the most rentals holding it on one day, and the first such day."""
    rentals = (current_typed_rentals(t.rentals)
               .filter(F.col("rented_at").isNotNull() & F.col("due_at").isNotNull())
               .select("rental_id", day_of("rented_at").alias("start_day"), day_of("due_at").alias("end_day")))
    items = distinct_items(t.rental_items).join(rentals, "rental_id")
    return (peak_per_key(items, "product_id", "start_day", "end_day")
            .select("product_id", F.col("peak").cast("long").alias("peak_rentals"), "peak_day"))


PRODUCT_PEAK_CONCURRENCY_SQL = f"""
WITH r AS (
  SELECT rental_id, CAST(rented_at AS DATE) AS s, CAST(due_at AS DATE) AS e
  FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE rented_at IS NOT NULL AND due_at IS NOT NULL AND CAST(due_at AS DATE) >= CAST(rented_at AS DATE)
),
i AS (SELECT DISTINCT product_id, rental_id FROM rental_items),
d AS (
  SELECT i.product_id, CAST(g.day AS DATE) AS day, count(*) AS n
  FROM i JOIN r ON i.rental_id = r.rental_id,
       LATERAL (SELECT unnest(generate_series(r.s, r.e, INTERVAL 1 DAY)) AS day) g
  GROUP BY 1, 2
)
SELECT product_id, max(n) AS peak_rentals, min(day) FILTER (WHERE n = mx) AS peak_day
FROM (SELECT *, max(n) OVER (PARTITION BY product_id) AS mx FROM d) GROUP BY product_id
"""


# --------------------------------------------------------------------------- customers

def customer_spend_rank(t: Tables) -> DataFrame:
    """Spend on current rentals per customer id, ranked with ties sharing a rank."""
    spend = (current_typed_rentals(t.rentals)
             .filter(F.col("price").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(_money_sum("price").alias("total_price"), F.count(F.lit(1)).alias("rental_count")))
    return ranks_descending(spend, "total_price", "customer_id", "spend_rank").select(
        "customer_id", "total_price", "rental_count", "spend_rank")


CUSTOMER_SPEND_RANK_SQL = f"""
WITH s AS (
  SELECT customer_id, CAST(sum(price) AS DECIMAL(20,2)) AS total_price, count(*) AS rental_count
  FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE price IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, total_price, rental_count, CAST(rank() OVER (ORDER BY total_price DESC) AS INTEGER) AS spend_rank FROM s
"""


def customers_without_rentals(t: Tables) -> DataFrame:
    """Customer ids that appear in no rentals row."""
    ids = t.customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return ids.join(t.rentals.select("customer_id").distinct(), "customer_id", "left_anti")


CUSTOMERS_WITHOUT_RENTALS_SQL = """
SELECT DISTINCT customer_id FROM customers
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM rentals WHERE customer_id IS NOT NULL)
"""


def _dated_current(t: Tables) -> DataFrame:
    """Current rentals with a parsed start and a customer id."""
    return (current_typed_rentals(t.rentals)
            .filter(F.col("rented_at").isNotNull() & F.col("customer_id").isNotNull()))


def customer_rental_gaps(t: Tables) -> DataFrame:
    """Days since the same customer's previous rental, for every current rental.

    Starts are whole days, so rentals of one customer on one day are 0 days apart
    except the first of the day (by rental id), whose gap is to the customer's
    previous rental day. The per-customer window therefore runs over distinct
    rental days (bounded by the calendar), not over all of a customer's rentals.
    """
    rows = _dated_current(t).select("customer_id", "rental_id", "rented_at")
    days = rows.groupBy("customer_id", "rented_at").agg(F.min("rental_id").alias("first_of_day"))
    w = Window.partitionBy("customer_id").orderBy("rented_at")
    days = days.withColumn("previous_day", F.lag("rented_at").over(w))
    gap = F.when(F.col("rental_id") == F.col("first_of_day"),
                 F.datediff(F.col("rented_at"), F.col("previous_day"))).otherwise(F.lit(0))
    return (rows.join(days, ["customer_id", "rented_at"])
            .select("customer_id", "rental_id", "rented_at", gap.cast("int").alias("days_since_previous")))


CUSTOMER_RENTAL_GAPS_SQL = f"""
SELECT customer_id, rental_id, rented_at,
       CAST(datediff('day', lag(rented_at) OVER (PARTITION BY customer_id ORDER BY rented_at, rental_id), rented_at) AS INTEGER)
         AS days_since_previous
FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE rented_at IS NOT NULL AND customer_id IS NOT NULL
"""


def first_rental_per_customer(t: Tables) -> DataFrame:
    """Each customer's earliest current rental (ties: smallest rental id)."""
    first = F.min(F.struct("rented_at", "rental_id", "event_name")).alias("f")
    return (_dated_current(t).groupBy("customer_id").agg(first)
            .select("customer_id", "f.rental_id", "f.rented_at", "f.event_name"))


FIRST_RENTAL_PER_CUSTOMER_SQL = f"""
SELECT customer_id, rental_id, rented_at, event_name
FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE rented_at IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rented_at, rental_id) = 1
"""


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Customers of each first-rental month renting again k months later."""
    months = _dated_current(t).select("customer_id", month_start("rented_at").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    return (months.join(cohorts, "customer_id")
            .groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers")))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rented_at) AS DATE) AS month
           FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE rented_at IS NOT NULL AND customer_id IS NOT NULL),
co AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id)
SELECT co.cohort_month, CAST(datediff('month', co.cohort_month, m.month) AS INTEGER) AS month_offset, count(*) AS customers
FROM m JOIN co USING (customer_id) GROUP BY 1, 2
"""


def customer_geography(t: Tables) -> DataFrame:
    """Distinct customer ids and rows per (country, city) as written."""
    return (t.customers.groupBy("country", "city")
            .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("row_count")))


CUSTOMER_GEOGRAPHY_SQL = """
SELECT country, city, count(DISTINCT customer_id) AS customers, count(*) AS row_count FROM customers GROUP BY country, city
"""


def customer_event_mix(t: Tables) -> DataFrame:
    """Current rentals per customer for each main event and for everything else."""
    events = ("halloween", "carnival", "ball", "masquerade")
    counts = [F.count_if(F.col("event_name") == e).alias(e) for e in events]
    per = (current_rentals(t.rentals).filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(*counts, F.count(F.lit(1)).alias("total")))
    other = F.col("total") - sum(F.col(e) for e in events)
    return per.select("customer_id", *events, other.alias("other_events"), "total")


CUSTOMER_EVENT_MIX_SQL = f"""
SELECT customer_id,
  count(*) FILTER (WHERE event_name = 'halloween') AS halloween,
  count(*) FILTER (WHERE event_name = 'carnival') AS carnival,
  count(*) FILTER (WHERE event_name = 'ball') AS ball,
  count(*) FILTER (WHERE event_name = 'masquerade') AS masquerade,
  count(*) - count(*) FILTER (WHERE event_name IN ('halloween', 'carnival', 'ball', 'masquerade')) AS other_events,
  count(*) AS total
FROM ({CURRENT_RENTALS_SQL}) c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def approx_distinct_customers_monthly(t: Tables, relative_error: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct customers per month of the rental start (HyperLogLog++)."""
    rows = t.rentals.select(month_start(parse_day("rented_at")).alias("month"), "customer_id").filter(
        F.col("month").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("customers_estimate"))


APPROX_DISTINCT_CUSTOMERS_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', {parsed_day('rented_at')}) AS DATE) AS month, count(*) AS row_count,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers_estimate
FROM rentals WHERE {parsed_day('rented_at')} IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------- money and events

def monthly_revenue(t: Tables) -> DataFrame:
    """Current rentals and revenue per month of the rental start."""
    rows = current_typed_rentals(t.rentals).filter(F.col("rented_at").isNotNull() & F.col("price").isNotNull())
    return (rows.groupBy(month_start("rented_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("rentals"), _money_sum("price").alias("revenue")))


MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', rented_at) AS DATE) AS month, count(*) AS rentals, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE rented_at IS NOT NULL AND price IS NOT NULL GROUP BY 1
"""


def revenue_by_event(t: Tables) -> DataFrame:
    """Rentals, revenue and average price per exact event name."""
    rows = current_typed_rentals(t.rentals).filter(F.col("price").isNotNull())
    per = rows.groupBy("event_name").agg(F.count(F.lit(1)).alias("rentals"), _money_sum("price").alias("revenue"))
    return per.withColumn("avg_price", (F.col("revenue") / F.col("rentals")).cast("double"))


REVENUE_BY_EVENT_SQL = f"""
SELECT event_name, count(*) AS rentals, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE price IS NOT NULL GROUP BY event_name
"""


def employee_rental_counts(t: Tables) -> DataFrame:
    """Rentals, revenue and distinct customers per employee id."""
    return (current_typed_rentals(t.rentals).groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("rentals"), _money_sum("price").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


EMPLOYEE_RENTAL_COUNTS_SQL = f"""
SELECT employee_id, count(*) AS rentals, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM ({CURRENT_TYPED_RENTALS_SQL}) c GROUP BY employee_id
"""


def employee_monthly_revenue_rank(t: Tables) -> DataFrame:
    """Per month of the rental start, each employee's rentals and revenue, ranked by revenue.

    Counts current rentals with a parsed start, a parsed price and an employee id.
    Rank 1 is the largest revenue of the month; equal revenues share a rank and the
    next rank skips past them. The window runs over one row per (month, employee)
    after the grouped sums, so its partitions are bounded by the staff, not the rentals.
    """
    rows = (current_typed_rentals(t.rentals)
            .filter(F.col("rented_at").isNotNull() & F.col("price").isNotNull() & F.col("employee_id").isNotNull()))
    per = (rows.groupBy(month_start("rented_at").alias("month"), "employee_id")
           .agg(F.count(F.lit(1)).alias("rentals"), _money_sum("price").alias("revenue")))
    by_revenue = Window.partitionBy("month").orderBy(F.col("revenue").desc())
    return per.withColumn("rank", F.rank().over(by_revenue).cast("int"))


EMPLOYEE_MONTHLY_REVENUE_RANK_SQL = f"""
SELECT month, employee_id, rentals, revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (
  SELECT CAST(date_trunc('month', rented_at) AS DATE) AS month, employee_id, count(*) AS rentals,
         CAST(sum(price) AS DECIMAL(20,2)) AS revenue
  FROM ({CURRENT_TYPED_RENTALS_SQL}) c
  WHERE rented_at IS NOT NULL AND price IS NOT NULL AND employee_id IS NOT NULL
  GROUP BY 1, 2
)
"""


def revenue_rollup(t: Tables) -> DataFrame:
    """Revenue by (year, month, event) with month, year and grand-total subtotals.

    ``level`` counts the rolled-up columns: 0 for full detail up to 3 for the total.
    """
    rows = (current_typed_rentals(t.rentals)
            .filter(F.col("rented_at").isNotNull() & F.col("price").isNotNull())
            .select(F.year("rented_at").alias("year"), F.month("rented_at").alias("month"), "event_name", "price"))
    agg = rows.rollup("year", "month", "event_name").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.count(F.lit(1)).alias("rentals"), _money_sum("price").alias("revenue"))
    return agg.select("level", "year", "month", "event_name", "rentals", "revenue")


REVENUE_ROLLUP_SQL = f"""
WITH r AS (SELECT CAST(year(rented_at) AS INTEGER) AS year, CAST(month(rented_at) AS INTEGER) AS month, event_name, price
           FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE rented_at IS NOT NULL AND price IS NOT NULL)
SELECT CAST(grouping(year) + grouping(month) + grouping(event_name) AS INTEGER) AS level, year, month, event_name,
       count(*) AS rentals, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM r GROUP BY ROLLUP (year, month, event_name)
"""


def rental_duration_stats(t: Tables) -> DataFrame:
    """Shortest, longest and mean agreed length in days per event name."""
    rows = current_typed_rentals(t.rentals).filter(F.col("rented_at").isNotNull() & F.col("due_at").isNotNull())
    days = F.datediff(day_of("due_at"), day_of("rented_at"))
    return (rows.select("event_name", days.alias("days")).groupBy("event_name")
            .agg(F.count(F.lit(1)).alias("rentals"), F.min("days").cast("int").alias("min_days"),
                 F.max("days").cast("int").alias("max_days"), F.avg("days").cast("double").alias("avg_days")))


RENTAL_DURATION_STATS_SQL = f"""
SELECT event_name, count(*) AS rentals,
  CAST(min(datediff('day', CAST(rented_at AS DATE), CAST(due_at AS DATE))) AS INTEGER) AS min_days,
  CAST(max(datediff('day', CAST(rented_at AS DATE), CAST(due_at AS DATE))) AS INTEGER) AS max_days,
  avg(datediff('day', CAST(rented_at AS DATE), CAST(due_at AS DATE))) AS avg_days
FROM ({CURRENT_TYPED_RENTALS_SQL}) c WHERE rented_at IS NOT NULL AND due_at IS NOT NULL GROUP BY event_name
"""


def approx_price_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current rental prices per event name.

    ``percentile_approx`` merges per-partition summaries, so a dominant event is not
    gathered in one task; its rank error is at most ``1 / accuracy`` of the group size.
    """
    rows = current_typed_rentals(t.rentals).filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (rows.groupBy("event_name").agg(F.count(F.lit(1)).alias("rentals"), q.alias("q"))
            .select("event_name", "rentals", F.col("q")[0].cast(MONEY).alias("p50"),
                    F.col("q")[1].cast(MONEY).alias("p90")))


def event_category_counts(t: Tables) -> DataFrame:
    """Rented item pairs and distinct rentals per (event name, category name)."""
    rentals = current_rentals(t.rentals).select("rental_id", "event_name")
    pairs = (distinct_items(t.rental_items).join(rentals, "rental_id")
             .join(distinct_links(t.product_categories), "product_id"))
    return _items_and_rentals(pairs, ["event_name", "category_name"], t.rental_items)


EVENT_CATEGORY_COUNTS_SQL = f"""
SELECT r.event_name, l.category_name, count(*) AS items, count(DISTINCT i.rental_id) AS rentals
FROM (SELECT DISTINCT product_id, rental_id FROM rental_items) i
JOIN ({CURRENT_RENTALS_SQL}) r ON r.rental_id = i.rental_id
JOIN (SELECT DISTINCT product_id, category_name FROM product_categories) l ON l.product_id = i.product_id
GROUP BY r.event_name, l.category_name
"""


def rentals_out_by_day(t: Tables) -> DataFrame:
    """Current rentals out with customers on each day, start to due day inclusive."""
    rows = (current_typed_rentals(t.rentals)
            .select(day_of("rented_at").alias("start_day"), day_of("due_at").alias("end_day")))
    return open_per_day(rows, "start_day", "end_day").select("day", F.col("open").cast("long").alias("rentals_out"))


RENTALS_OUT_BY_DAY_SQL = f"""
WITH r AS (SELECT CAST(rented_at AS DATE) AS s, CAST(due_at AS DATE) AS e FROM ({CURRENT_TYPED_RENTALS_SQL}) c
           WHERE rented_at IS NOT NULL AND due_at IS NOT NULL AND CAST(due_at AS DATE) >= CAST(rented_at AS DATE))
SELECT CAST(g.day AS DATE) AS day, count(*) AS rentals_out
FROM r, LATERAL (SELECT unnest(generate_series(r.s, r.e, INTERVAL 1 DAY)) AS day) g GROUP BY 1
"""


# --------------------------------------------------------------------------- feed health

def late_arrivals(t: Tables, max_delay_days: int = 1) -> DataFrame:
    """Rental rows delivered more than ``max_delay_days`` days after their start day."""
    rows = t.rentals.select("rental_id", parse_day("rented_at").alias("rented_at"), "received_at").filter(
        F.col("rented_at").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("rented_at"), F.col("received_at"))
    day = 86400 * 1000000
    return (rows.filter(micros > max_delay_days * day)
            .select("rental_id", "rented_at", "received_at", F.floor(micros / day).cast("int").alias("delay_days")))


LATE_ARRIVALS_SQL = f"""
SELECT rental_id, rented_at, received_at,
       CAST(floor(epoch_us(received_at - rented_at) / 86400000000) AS INTEGER) AS delay_days
FROM (SELECT rental_id, {parsed_day('rented_at')} AS rented_at, received_at FROM rentals) r
WHERE rented_at IS NOT NULL AND epoch_us(received_at - rented_at) > 86400000000
"""


def stratified_rental_sample(t: Tables, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of current rentals from every event, chosen independently per rental.

    The choice is a hash of (rental id, seed) mapped to [0, 1): the same seed and
    input always give the same sample, however the data is partitioned.
    """
    u = F.xxhash64(F.col("rental_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    return current_rentals(t.rentals).filter(u < fraction)


def _as_ts(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def rentals_delivered_between(t: Tables, since: dt.datetime | str, until: dt.datetime | str) -> DataFrame:
    """Rentals rows with ``since < received_at <= until`` (a Parquet-pushable range)."""
    lo, hi = _as_ts(since), _as_ts(until)
    return t.rentals.filter((F.col("received_at") > wall_time(lo))
                            & (F.col("received_at") <= wall_time(hi)))


INCREMENTAL_RENTAL_EXTRACT_SQL = """
SELECT * FROM rentals WHERE received_at > TIMESTAMP '2020-06-01 00:00:00' AND received_at <= TIMESTAMP '2020-07-01 00:00:00'
"""


def rental_items_dedupe(t: Tables) -> DataFrame:
    """One row per (product, rental) pair: first delivery time and number of copies."""
    return t.rental_items.groupBy("product_id", "rental_id").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))


RENTAL_ITEMS_DEDUPE_SQL = """
SELECT product_id, rental_id, min(received_at) AS received_at, count(*) AS copies FROM rental_items GROUP BY 1, 2
"""

CURRENT_RENTALS_RAW_SQL = CURRENT_RENTALS_SQL
