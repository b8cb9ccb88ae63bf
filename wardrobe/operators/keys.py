"""Consecutive numbering of rows at scale.

A global ``row_number()`` window without ``partitionBy`` runs in one task. Instead,
rows are range-partitioned on the sort order, sorted within each partition, and
tagged with their partition and position; the per-partition counts (one row per
partition, a bounded table) give each partition's offset. The tagged rows are
checkpointed because range bounds are sampled and could differ if the plan were
recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.sources.storage import checkpointed


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_number",
                start: int | Column = 1, partitions: int | None = None,
                split_ties: bool = True) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the given order (ascending, nulls first for names).

    Rows equal in ``order_by`` get consecutive numbers in an unspecified order; with
    ``split_ties`` a random tie-breaker lets many equal rows spread over partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [_sort_key(c) for c in order_by]
    if split_ties:
        order.append(F.rand(17))
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = checkpointed(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition: a bounded table, so a single-partition window is fine here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = (tagged.join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + start_col).cast("long")))
    return numbered.drop("_part", "_pos", "_first", "_offset")


def ranks_descending(df: DataFrame, value: str, tie_breaker: str, name: str = "rank") -> DataFrame:
    """``name`` = 1 + number of rows with a strictly greater ``value`` (ties share a rank).

    Computed from distributed row numbers: a rank is the first row number of its value.
    """
    numbered = number_rows(df, [F.col(value).desc_nulls_last(), F.col(tie_breaker).asc()],
                           name="_rn", split_ties=False)
    first = numbered.groupBy(value).agg(F.min("_rn").alias(name))
    return numbered.join(first, value).drop("_rn").withColumn(name, F.col(name).cast("int"))
