"""Reading the shop tables under their declared schemas.

Tables are always read with an explicit schema. The stored schema is only compared
with it, so a feed that changes a column's type or leaves out a required column fails
at once instead of silently flowing into the reports.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardrobe.sources.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset under a declared schema (no inference).

    Columns come back in the declared order. A stored column whose physical type
    cannot be read as the declared type raises when the scan runs.
    """
    return spark.read.schema(schema).parquet(path)


#: Columns that a feed may leave out; they read as null. New customers get their id from the load.
OPTIONAL_COLUMNS = {"customers": {"customer_id", "email"}}


class SchemaMismatch(ValueError):
    """A stored table doesn't have the declared columns."""


def read_feed_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Table ``name`` of a folder; raises ``SchemaMismatch`` for other types or absent required columns."""
    path = table_path(folder, name)
    absent = absent_columns(spark, path, name, schema)
    if absent:
        raise SchemaMismatch(f"{name} has no column {', '.join(absent)}")
    return read_table(spark, path, schema)


def absent_columns(spark: SparkSession, path: str, name: str, schema: StructType) -> list[str]:
    """Required columns that a stored feed lacks; raises ``SchemaMismatch`` for columns of another type."""
    stored = {field.name: field.dataType for field in spark.read.parquet(path).schema}
    for field in schema:
        if stored.get(field.name, field.dataType) != field.dataType:
            raise SchemaMismatch(f"{name}.{field.name} is {stored[field.name].simpleString()}, not {field.dataType.simpleString()}")
    return [c for c in schema.fieldNames() if c not in stored and c not in OPTIONAL_COLUMNS.get(name, ())]


class FeedFiles(NamedTuple):
    """The rows of the accepted files, and the required columns each refused file lacks."""

    rows: DataFrame
    refused: dict[str, list[str]]


def read_feed_files(spark: SparkSession, paths: Sequence[str], name: str) -> FeedFiles:
    """Several deliveries of feed ``name``, which may leave out or reorder columns.

    Columns are matched by name; optional ones that a file leaves out read as null. A file
    without a required column is refused whole and logged, and the others are still read.
    """
    schema = RAW_SCHEMAS[name]
    lacking = {path: absent_columns(spark, path, name, schema) for path in paths}
    refused = {path: columns for path, columns in lacking.items() if columns}
    for path, columns in refused.items():
        logging.getLogger(__name__).warning("refused %s: no column %s", path, ", ".join(columns))
    accepted = [path for path in paths if path not in refused]
    rows = spark.read.schema(schema).parquet(*accepted) if accepted else spark.createDataFrame([], schema)
    return FeedFiles(rows, refused)


class Tables:
    """A bundle of the shop tables, loaded lazily from a folder or given as DataFrames.

    ``Tables.from_folder(spark, folder)`` reads ``folder/<name>.parquet`` under the raw
    schemas on first access; ``Tables(spark, frames)`` wraps DataFrames built elsewhere
    (tests, other jobs). Attribute access returns the DataFrame: ``t.rentals``.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 folder: str | None = None,
                 schemas: Mapping[str, StructType] = RAW_SCHEMAS) -> None:
        self.spark = spark
        self.folder = folder
        self._schemas = dict(schemas)
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder=folder)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = read_feed_table(self.spark, self.folder, name, self._schemas[name])
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle with some tables replaced."""
        out = Tables(self.spark, {**self._frames, **frames}, self.folder, self._schemas)
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._schemas:
            raise AttributeError(name)
        return self.table(name)
