"""The rental desk: reminder calls, the booking calendar and an audit of corrected prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.functions.parsing import day_of, parse_price
from wardrobe.operators.current import current_rentals, current_typed_rentals, distinct_items
from wardrobe.operators.intervals import day_deltas, open_counts
from wardrobe.plans.sql_parts import CURRENT_RENTALS_SQL, CURRENT_TYPED_RENTALS_SQL, parsed_price
from wardrobe.sources.tables import Tables


def overdue_rentals_by_customer(t: Tables, as_of: dt.date) -> DataFrame:
    """Customers with rentals due before ``as_of`` and not back by then, with the phones to call.

    A rental's return is the latest delivered one that has a date.
    """
    latest = F.max(F.struct("received_at", "returned_at"))
    returns = (t.rental_returns.filter("returned_at IS NOT NULL").groupBy("rental_id")
               .agg(latest.alias("r")).select("rental_id", day_of("r.returned_at").alias("returned")))
    due = (current_rentals(t.rentals).select("rental_id", "customer_id", day_of("due_at").alias("due"))
           .filter(F.col("customer_id").isNotNull() & (F.col("due") < F.lit(as_of))))
    overdue = (due.join(returns, "rental_id", "left")
               .filter(F.col("returned").isNull() | (F.col("returned") > F.lit(as_of)))
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("overdue_rentals"), F.min("due").alias("oldest_due")))
    phones = (t.customers.filter("length(phone) > 0").groupBy("customer_id")
              .agg(F.sort_array(F.collect_set("phone")).alias("phones")))
    return (overdue.join(phones, "customer_id", "left")
            .withColumn("phones", F.coalesce("phones", F.array().cast("array<string>"))))


OVERDUE_RENTALS_BY_CUSTOMER_SQL = f"""
WITH back AS (
  SELECT rental_id, CAST(returned_at AS DATE) AS returned FROM rental_returns WHERE returned_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY received_at DESC, returned_at DESC) = 1
)
SELECT customer_id, count(*) AS overdue_rentals, min(CAST(due_at AS DATE)) AS oldest_due,
       coalesce((SELECT list(DISTINCT phone ORDER BY phone) FROM customers p
                 WHERE p.customer_id = c.customer_id AND length(phone) > 0), []) AS phones
FROM ({CURRENT_RENTALS_SQL}) c LEFT JOIN back USING (rental_id)
WHERE customer_id IS NOT NULL AND CAST(due_at AS DATE) < DATE '2020-11-02'
  AND (returned IS NULL OR returned > DATE '2020-11-02')
GROUP BY customer_id
"""


def product_free_periods(t: Tables, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Longest runs of days in ``from_day..to_day`` on which a product is in no current rental.

    A product's window holds at most one row per day of the range, however often it is rented.
    """
    first, last = F.lit(from_day), F.lit(to_day)
    products = t.products.select("product_id").distinct()
    rentals = (current_typed_rentals(t.rentals)
               .select("rental_id", day_of("rented_at").alias("start"), day_of("due_at").alias("end"))
               .filter((F.col("start") <= F.col("end")) & (F.col("start") <= last) & (F.col("end") >= first))
               .select("rental_id", F.greatest("start", first).alias("start"), F.least("end", last).alias("end")))
    taken = day_deltas(distinct_items(t.rental_items).join(rentals, "rental_id"), ["product_id"], "start", "end")
    # Every product's calendar begins on the first day; items of unknown products have no calendar.
    days = (taken.join(products, "product_id", "left_semi")
            .unionByName(products.select("product_id", first.alias("day"), F.lit(0).cast("long").alias("delta")))
            .groupBy("product_id", "day").agg(F.sum("delta").alias("delta")))
    until = F.lead("day", 1).over(Window.partitionBy("product_id").orderBy("day"))
    return (open_counts(days, ["product_id"]).withColumn("until", F.coalesce(until, F.date_add(last, 1)))
            .filter((F.col("open") == 0) & (F.col("day") <= last))
            .select("product_id", F.col("day").alias("free_from"), F.date_sub("until", 1).alias("free_to")))


PRODUCT_FREE_PERIODS_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2020-10-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
taken AS (
  SELECT DISTINCT i.product_id, d.day FROM rental_items i JOIN ({CURRENT_TYPED_RENTALS_SQL}) r USING (rental_id)
  JOIN days d ON d.day BETWEEN CAST(r.rented_at AS DATE) AND CAST(r.due_at AS DATE)
),
free AS (
  SELECT product_id, day, day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run
  FROM (SELECT DISTINCT product_id FROM products) p CROSS JOIN days ANTI JOIN taken USING (product_id, day)
)
SELECT product_id, min(day) AS free_from, max(day) AS free_to FROM free GROUP BY product_id, run
"""


def rental_corrections(t: Tables) -> DataFrame:
    """Rentals delivered with different prices: the first, the last and their difference.

    An unreadable price counts as a value of its own, without an amount.
    """
    price = parse_price("price")
    # Versions delivered at the same time are ordered by price text, as for current rentals.
    version = F.struct("received_at", "price")
    versions = t.rentals.groupBy("rental_id").agg(
        F.min(version).alias("first"), F.max(version).alias("last"),
        F.min(price).alias("low"), F.max(price).alias("high"), F.count(price).alias("priced"), F.count(F.lit(1)).alias("rows"))
    return (versions.filter("low < high OR (priced > 0 AND priced < rows)")
            .select("rental_id", parse_price("first.price").alias("first_price"), parse_price("last.price").alias("last_price"))
            .withColumn("difference", F.col("last_price") - F.col("first_price")))


RENTAL_CORRECTIONS_SQL = f"""
WITH v AS (
  SELECT rental_id, {parsed_price('price')} AS amount,
         row_number() OVER (PARTITION BY rental_id ORDER BY received_at, price NULLS FIRST) AS nth,
         count(*) OVER (PARTITION BY rental_id) AS versions
  FROM rentals
)
SELECT rental_id, max(amount) FILTER (nth = 1) AS first_price, max(amount) FILTER (nth = versions) AS last_price,
       last_price - first_price AS difference
FROM v GROUP BY rental_id HAVING count(DISTINCT coalesce(CAST(amount AS VARCHAR), 'none')) > 1
"""
