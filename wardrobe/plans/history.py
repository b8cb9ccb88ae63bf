"""Every version of each rental with the time it was valid, so that a report can be rerun as of then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from wardrobe.functions.parsing import wall_time
from wardrobe.operators.current import RENTAL_VERSION_ORDER
from wardrobe.plans.loading import key_ranges
from wardrobe.sources.schemas import RAW_SCHEMAS
from wardrobe.sources.storage import write_table
from wardrobe.sources.tables import read_table

_RENTAL = RAW_SCHEMAS["rentals"]
VALUES = [c for c in _RENTAL.fieldNames() if c not in ("rental_id", "received_at")]
_WHEN = _RENTAL["received_at"].dataType
_LOAD = StructField("load_id", StringType())
_VERSIONS = StructType([*_RENTAL.fields, _LOAD])
_PERIODS = StructType([*[f for f in _RENTAL.fields if f.name != "received_at"], StructField("valid_from", _WHEN),
                       StructField("valid_to", _WHEN), StructField("written", LongType()), _LOAD])


def versions(rentals: DataFrame) -> DataFrame:
    """One row per rental and delivery time: of several, the one that would be current."""
    order = [c for c in RENTAL_VERSION_ORDER if c != "received_at"]
    return (rentals.filter("received_at IS NOT NULL").groupBy("rental_id", "received_at").agg(F.max(F.struct(*order)).alias("v"))
            .select("rental_id", *[F.col("received_at") if c == "received_at" else F.col(f"v.{c}").alias(c) for c in _RENTAL.fieldNames()[1:]]))


def periods(rows: DataFrame) -> DataFrame:
    """The versions' periods of validity. A version equal to the one before it starts none."""
    by_time = Window.partitionBy("rental_id").orderBy("received_at")
    values = F.struct(*VALUES)
    return (rows.withColumn("_same", values.eqNullSafe(F.lag(values).over(by_time))).filter(~F.col("_same"))
            .select("rental_id", *VALUES, F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_time).alias("valid_to")))


class RentalHistory:
    """Stored versions and periods, one part of each per load.

    A load stores its versions, then the periods of the rentals it touches, worked out from all
    their stored versions; so late ones fall into place, and other rentals are neither read nor
    written. The periods written last for a rental count. Loading a batch again under its
    ``load_id`` replaces its parts, also after later loads.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _stored(self, kind: str, schema: StructType) -> DataFrame:
        try:
            return read_table(self.spark, f"{self.folder}/{kind}", schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def load(self, batch: DataFrame, load_id: str) -> None:
        """Take in a batch of rental rows, in any order and with any repetition."""
        part = f"{self.folder}/versions/load_id={load_id}"
        write_table(versions(batch).repartitionByRange("rental_id").sortWithinPartitions("rental_id"), part)
        touched = read_table(self.spark, part, _RENTAL).select("rental_id").distinct()
        known = self._stored("versions", _VERSIONS).filter(key_ranges(touched, "rental_id")).join(touched, "rental_id", "left_semi")
        last = self._stored("periods", _PERIODS).agg(F.max("written")).first()[0] or 0
        write_table(periods(versions(known)).withColumn("written", F.lit(last + 1).cast("long")), f"{self.folder}/periods/load_id={load_id}")

    def periods(self) -> DataFrame:
        """One row per period: the version's values, valid_from and valid_to (null for the last)."""
        stored = self._stored("periods", _PERIODS)
        newest = stored.groupBy("rental_id").agg(F.max("written").alias("written"))
        return stored.join(newest, ["rental_id", "written"], "left_semi").select("rental_id", *VALUES, "valid_from", "valid_to")

    def as_of(self, moment) -> DataFrame:
        """The rentals current at ``moment``, in the columns of the feed; received_at is when their period began."""
        at = wall_time(moment)
        valid = self.periods().filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        return valid.withColumnRenamed("valid_from", "received_at").select(*_RENTAL.fieldNames())


_ORDER_SQL = "price DESC NULLS LAST, rented_at DESC NULLS LAST, event_name DESC NULLS LAST, due_at DESC NULLS LAST, employee_id DESC NULLS LAST, customer_id DESC NULLS LAST"
_ROW_SQL = "row(" + ", ".join(VALUES) + ")"
RENTAL_HISTORY_SQL = f"""
WITH versions AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id, received_at ORDER BY {_ORDER_SQL}) = 1),
starts AS (SELECT * FROM versions
           QUALIFY lag({_ROW_SQL}) OVER (PARTITION BY rental_id ORDER BY received_at) IS DISTINCT FROM {_ROW_SQL})
SELECT rental_id, {", ".join(VALUES)}, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY rental_id ORDER BY received_at) AS valid_to
FROM starts
"""
