"""Day-interval counting with a sweep instead of exploding every interval.

A rental out from day ``a`` to day ``b`` inclusive contributes +1 on ``a`` and -1 on
``b + 1``. Summing these deltas per (key, day) is a partial aggregation, and the
running sum over a key's event days gives the number of intervals open on each day.
The per-key window then holds at most two rows per calendar day, however many
intervals the key has, so a product in a tenth of all rentals is no hotter than
any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_deltas(df: DataFrame, keys: Sequence[str], start_day: str, end_day: str) -> DataFrame:
    """Per (keys, day): the net change in open intervals on that day."""
    events = F.array(
        F.struct(F.col(start_day).alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add(F.col(end_day), 1).alias("day"), F.lit(-1).alias("delta")),
    )
    valid = df.filter(F.col(start_day).isNotNull() & F.col(end_day).isNotNull()
                      & (F.col(end_day) >= F.col(start_day)))
    return (valid.select(*keys, F.explode(events).alias("e"))
            .groupBy(*keys, F.col("e.day").alias("day"))
            .agg(F.sum("e.delta").alias("delta")))


def open_counts(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of open intervals from each event day until the key's next event day."""
    w = Window.partitionBy(*keys).orderBy("day") if keys else Window.orderBy("day")
    return deltas.withColumn("open", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def open_per_day(df: DataFrame, start_day: str, end_day: str) -> DataFrame:
    """(day, open) for every calendar day on which at least one interval is open.

    The final window runs over days only: its size is bounded by the calendar span of
    the data, not by the number of intervals.
    """
    counts = open_counts(day_deltas(df, [], start_day, end_day), [])
    nxt = Window.orderBy("day")
    spans = counts.select("day", "open", F.lead("day").over(nxt).alias("next_day")).filter(F.col("open") > 0)
    days = F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))
    return spans.select(F.explode(days).alias("day"), F.col("open"))


def peak_per_key(df: DataFrame, key: str, start_day: str, end_day: str) -> DataFrame:
    """Per key: the largest number of open intervals on one day, and the first day it occurs."""
    counts = open_counts(day_deltas(df, [key], start_day, end_day), [key])
    # Same partitioning as the running sum: no further shuffle.
    peaks = counts.withColumn("peak", F.max("open").over(Window.partitionBy(key)))
    return (peaks.filter(F.col("open") == F.col("peak"))
            .groupBy(key).agg(F.max("peak").alias("peak"), F.min("day").alias("peak_day")))
