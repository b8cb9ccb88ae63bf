"""Figures kept current from new deliveries alone: customer totals and daily customer summaries.

Each stored figure is a folder of small parts, one per run or day, whose sum or union is
the answer. A run writes its own part and records its mark last, so a failed run is simply
repeated and replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from wardrobe.functions.parsing import day_of, parse_day, parse_price, wall_time
from wardrobe.operators.current import RENTAL_VERSION_ORDER
from wardrobe.plans.loading import key_ranges
from wardrobe.plans.sql_parts import parsed_day, parsed_price
from wardrobe.plans.storing import MARK_SCHEMA, last_mark
from wardrobe.sources.schemas import MONEY_SUM, RAW_SCHEMAS
from wardrobe.sources.storage import write_and_read, write_table
from wardrobe.sources.tables import read_table


# --------------------------------------------------------------------------- customer totals

_RENTAL = RAW_SCHEMAS["rentals"]
_VERSIONS = StructType([_RENTAL["rental_id"], StructField("version", StructType([_RENTAL[c] for c in RENTAL_VERSION_ORDER])),
                        StructField("until", StringType())])
_CHANGES = StructType([StructField("customer_id", LongType()), StructField("total", MONEY_SUM), StructField("rentals", LongType()),
                       StructField("until", StringType())])


def _part(until: dt.datetime) -> str:
    return f"{until:%Y%m%dT%H%M%S%f}"


class CustomerTotals:
    """Spend and number of priced rentals per customer, stored as changes.

    ``versions`` holds the latest version of each rental that a run has seen, sorted by rental,
    and ``changes`` what the run added to each customer's total. A later version of a rental
    takes back what the earlier one had added, also from another customer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _stored(self, kind: str, schema: StructType, mark: dt.datetime | None) -> DataFrame:
        """What finished runs have stored. A run that failed has left parts, but no mark."""
        if mark is None:
            return self.spark.createDataFrame([], schema)
        finished = [_part(r["mark"]) for r in read_table(self.spark, f"{self.folder}/marks", MARK_SCHEMA).collect()]
        return read_table(self.spark, f"{self.folder}/{kind}", schema).filter(F.col("until").isin(finished))

    def _sums(self, mark: dt.datetime | None, customers: DataFrame | None = None) -> DataFrame:
        changes = self._stored("changes", _CHANGES, mark)
        if customers is not None:
            changes = changes.filter(key_ranges(customers, "customer_id")).join(customers, "customer_id", "left_semi")
        return changes.groupBy("customer_id").agg(F.sum("total").cast(MONEY_SUM).alias("total"), F.sum("rentals").alias("rentals"))

    def totals(self) -> DataFrame:
        """(customer_id, total, rentals) of every customer with a priced rental."""
        return self._sums(last_mark(self.spark, f"{self.folder}/marks")).filter("rentals > 0")

    def refresh(self, rentals: DataFrame, until: dt.datetime) -> DataFrame:
        """Take in the rentals delivered up to ``until`` and return the customers whose totals changed.

        Only rows after the last mark are read, with the stored versions of the same rentals.
        """
        mark = last_mark(self.spark, f"{self.folder}/marks")
        if mark is not None and until <= mark:
            raise ValueError(f"rentals up to {mark} are counted already")
        new = rentals.filter(F.col("received_at") <= wall_time(until))
        if mark is not None:
            new = new.filter(F.col("received_at") > wall_time(mark))
        part = f"until={_part(until)}"
        latest = new.groupBy("rental_id").agg(F.max(F.struct(*RENTAL_VERSION_ORDER)).alias("version"))
        path = f"{self.folder}/versions/{part}"
        write_table(latest.repartitionByRange("rental_id").sortWithinPartitions("rental_id"), path)
        latest = read_table(self.spark, path, StructType(_VERSIONS.fields[:2]))

        before = (self._stored("versions", _VERSIONS, mark).filter(key_ranges(latest, "rental_id"))
                  .join(latest.select("rental_id"), "rental_id", "left_semi").groupBy("rental_id").agg(F.max("version").alias("version")))
        counted = before.select("version", F.lit(-1).alias("sign")).union(latest.select("version", F.lit(1)))
        priced = counted.select("version.customer_id", parse_price("version.price").alias("price"), "sign").dropna()
        changes = (priced.groupBy("customer_id").agg(F.sum(F.col("price") * F.col("sign")).cast(MONEY_SUM).alias("total"),
                                                     F.sum("sign").cast("long").alias("rentals"))
                   .filter("total <> 0 OR rentals <> 0"))
        changes = write_and_read(changes, f"{self.folder}/changes/{part}", StructType(_CHANGES.fields[:3]))
        old = self._sums(mark, changes.select("customer_id")).toDF("customer_id", "_total", "_rentals")
        zero = F.lit(0).cast(MONEY_SUM)
        report = changes.join(old, "customer_id", "left").select(
            "customer_id", F.coalesce("_total", zero).alias("old_total"), (F.coalesce("_total", zero) + F.col("total")).cast(MONEY_SUM).alias("new_total"),
            F.coalesce("_rentals", F.lit(0)).cast("long").alias("old_rentals"), (F.coalesce("_rentals", F.lit(0)) + F.col("rentals")).cast("long").alias("new_rentals"))
        report = write_and_read(report, f"{self.folder}/reports/{part}", report.schema)
        self.spark.createDataFrame([(until, until)], MARK_SCHEMA).write.mode("append").parquet(f"{self.folder}/marks")
        return report


def _totals_sql(moment: str) -> str:
    return f"""
  SELECT customer_id, sum(price) AS total, count(*) AS rentals FROM (
    SELECT customer_id, {parsed_price('price')} AS price FROM rentals WHERE received_at <= TIMESTAMP '{moment}'
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY received_at DESC, price DESC NULLS LAST, rented_at DESC NULLS LAST,
      event_name DESC NULLS LAST, due_at DESC NULLS LAST, employee_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1) c
  WHERE customer_id IS NOT NULL AND price IS NOT NULL GROUP BY customer_id"""


CUSTOMER_TOTALS_REFRESH_SQL = f"""
WITH old AS ({_totals_sql('2020-06-01')}), new AS ({_totals_sql('2020-07-01')})
SELECT customer_id, CAST(coalesce(old.total, 0) AS DECIMAL(20,2)) AS old_total, CAST(coalesce(new.total, 0) AS DECIMAL(20,2)) AS new_total,
       coalesce(old.rentals, 0) AS old_rentals, coalesce(new.rentals, 0) AS new_rentals
FROM old FULL JOIN new USING (customer_id)
WHERE old_total <> new_total OR old_rentals <> new_rentals
"""


# --------------------------------------------------------------------------- active customers

#: Sketches of 2 ** 15 registers estimate within 0.6 % as a rule, and 3 % at five deviations.
SKETCH_BITS = 15
_SUMMARIES = StructType([StructField("day", DateType()), StructField("customers", BinaryType())])


def store_daily_customers(rentals: DataFrame, folder: str) -> DataFrame:
    """Store one summary of the customers for each start day: a sketch that can be merged with others."""
    days = (rentals.select(day_of(parse_day("rented_at")).alias("day"), "customer_id").dropna()
            .groupBy("day").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))
    return write_and_read(days, folder, _SUMMARIES)


def active_customers_by_day(summaries: DataFrame, from_day: dt.date, to_day: dt.date, window_days: int = 30) -> DataFrame:
    """(day, customers_estimate): distinct customers in the ``window_days`` days that end on each day, from the summaries alone."""
    first, last = F.lit(from_day), F.lit(to_day)
    calendar = summaries.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    ends = F.sequence(F.greatest("day", first), F.least(F.date_add("day", window_days - 1), last))
    windows = (summaries.filter(F.col("day").between(F.date_sub(first, window_days - 1), last))
               .select(F.explode(ends).alias("day"), "customers").groupBy("day")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))
    return calendar.join(windows, "day", "left").select("day", F.coalesce("customers", F.lit(0)).cast("double").alias("customers_estimate"))


ACTIVE_CUSTOMERS_BY_DAY_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
starts AS (SELECT DISTINCT CAST({parsed_day('rented_at')} AS DATE) AS start, customer_id FROM rentals)
SELECT day, count(DISTINCT customer_id) AS customers FROM days LEFT JOIN starts ON start BETWEEN day - 29 AND day GROUP BY day
"""
