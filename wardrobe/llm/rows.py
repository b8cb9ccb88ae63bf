"""Identifying rows of a document table across joins.

Operators compute decisions on narrow columns and join them back to the texts. Ids
may be missing or repeated in dirty input, so a row is named by its id together with
a hash of id and text: equal rows share one name (and one decision), and different
texts under the same id stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    The optimiser may inline an array column into the lambda that reads it, which then
    computes the whole array for each element; a lambda variable stays computed.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, row, text): the columns operators work on, ``row`` naming the row."""
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")


def join_rows(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on (doc_id, row), missing ids included; the left side's columns are kept once."""
    right = right.withColumnsRenamed({"doc_id": "_doc", "row": "_row"})
    on = (left["row"] == right["_row"]) & left["doc_id"].eqNullSafe(right["_doc"])
    return left.join(right, on, how).drop("_doc", "_row")


def broadcast_if_small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``rows``, to be broadcast if a count shows that there are few."""
    return F.broadcast(rows) if rows.count() <= most else rows
