"""Mixing sources to target weights by hash-threshold histograms.

Each source has a weight and gets that share of the budget of words, though never more
than ``most`` times its own size; what it can't use goes to the others by weight. A source
whose target is 2.3 times its size is taken twice whole, and for the rest every document
has a draw, a hash of its id and text: documents below a threshold are taken once more.

Thresholds come from histograms. Words are summed by source and the first bits of the
draw, which shows the bucket where the budget ends, and only that bucket is summed again
by the next bits. So no documents are sorted, and which ones are taken is a filter on the
row alone. The thresholds of growing budgets are nested: a larger one adds documents and
drops none, apart from the few that fill up. Those are shorter documents after the threshold,
taken where the one at the threshold is too long for what is left.

Documents without words are taken as often as their source is taken whole. A missing source
is a source of its own, and a source without a weight gets nothing. Rows with equal id and
text have one draw and are taken equally often.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.llm.rows import broadcast_if_small, documents
from wardrobe.sources.storage import checkpointed

#: Draws have BITS bits, of which each histogram resolves LEVEL more.
BITS, LEVEL = 60, 12
ALL = (1 << 63) - 1


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """The source as a key that a missing one has, too."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _drawn(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """(key, draw, size) of each document, after ``columns``."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS)
    return docs.select(*columns, _key(F.col("source")).alias("key"), draw.alias("draw"), word_count(F.col("text")).alias("size"))


def _targets(rows: DataFrame, weights: DataFrame, budget: int | None, most: int) -> DataFrame:
    """(key, source_size, target): each source's share of the budget, of all words if that is None."""
    weights = weights.select(_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"))
    sources = checkpointed(rows.groupBy("key").agg(F.sum("size").alias("source_size")).join(weights, "key", "left").fillna(0.0, ["weight"]))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    share, limited = 0.0, None
    while True:  # each turn, more sources may reach their limit
        over = F.col("weight") * share > most * F.col("source_size")
        count, used, weight = sources.agg(F.count_if(over), F.sum(F.when(over, most * F.col("source_size")).otherwise(0)),
                                          F.sum(F.when(~over, F.col("weight")))).first()
        if count == limited or not weight:
            break
        limited, share = count, (budget - used) / weight
    return sources.select("key", "source_size", F.least(F.col("weight") * share, (most * F.col("source_size")).cast("double")).alias("target"))


def _edges(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where each source's room ends, for ``wanted`` (key, after, longest, room).

    Only rows with a draw above ``after`` and at most ``longest`` words count. Returns (key,
    below, edge, edge_size): the words below the draw ``edge``, and those at it, which are
    too many; without an edge everything fits.
    """
    at = wanted.withColumns({"prefix": F.lit(0).cast("long"), "below": F.lit(0).cast("long")})
    fits = []
    for shift in range(BITS - LEVEL, -1, -LEVEL):
        inside = (rows.join(broadcast_if_small(at), "key")
                  .filter((F.col("draw") > F.col("after")) & (F.col("size") <= F.col("longest"))
                          & (F.shiftright("draw", shift + LEVEL) == F.col("prefix"))))
        buckets = (inside.groupBy("key", "after", "longest", "room", "below", F.shiftright("draw", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.min("draw").alias("first"), F.max("draw").alias("last")))
        # At most 2 ** LEVEL rows for each source.
        upto = F.col("below") + F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        ends = F.when(F.col("upto") > F.col("room"), F.struct("bucket", (F.col("upto") - F.col("words")).alias("below"), "words", "first", "last"))
        found = checkpointed(buckets.withColumn("upto", upto).groupBy("key", "after", "longest", "room")
                             .agg(F.min(ends).alias("end"), F.max("upto").alias("total")))
        single = F.col("end.first") == F.col("end.last")
        fits.append(found.filter(F.col("end").isNull() | single).select(
            "key", F.coalesce("end.below", "total").alias("below"), F.col("end.first").alias("edge"), F.col("end.words").alias("edge_size")))
        at = found.filter(~single).select("key", "after", "longest", "room", F.col("end.bucket").alias("prefix"), "end.below")
        if at.isEmpty():
            break
    return reduce(DataFrame.union, fits)


def _plan(rows: DataFrame, weights: DataFrame, budget: int | None, most: int, fills: int) -> DataFrame:
    """(key, source_size, target, whole, ranges): how often each source is taken whole, and which draws once more."""
    targets = _targets(rows, weights, budget, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("room"), F.lit(-1).cast("long").alias("after"),
        F.lit(ALL).alias("longest"), F.lit(None).cast("struct<size: bigint, draw: bigint>").alias("edge_row"),
        F.array().cast("array<struct<after: bigint, before: bigint, longest: bigint>>").alias("ranges"))
    plan = checkpointed(plan)
    for _ in range(fills):
        wanted = plan.filter((F.col("room") >= 1) & (F.col("after") < ALL)).select("key", "after", "longest", "room")
        if wanted.isEmpty():
            break
        joined = plan.join(_edges(rows, wanted), "key", "left")
        end, some = F.coalesce("edge", F.lit(ALL)), F.col("below").isNotNull()
        room = F.col("room") - F.coalesce("below", F.lit(0))
        taken = F.array(F.struct("after", end.alias("before"), "longest"))
        plan = checkpointed(joined.select(
            "key", "source_size", "target", "whole", room.alias("room"), F.when(some, end).otherwise(F.lit(ALL)).alias("after"),
            F.floor(room).alias("longest"), F.least("edge_row", F.when(F.col("edge").isNotNull(), F.struct(F.col("edge_size").alias("size"), F.col("edge").alias("draw")))).alias("edge_row"),
            F.when(some, F.concat("ranges", taken)).otherwise(F.col("ranges")).alias("ranges")))
    # The shortest document at a threshold is taken if that comes nearer to the target.
    edge = F.array(F.struct((F.col("edge_row.draw") - 1).alias("after"), (F.col("edge_row.draw") + 1).alias("before"), F.lit(ALL).alias("longest")))
    nearer = F.coalesce(2 * F.col("room") > F.col("edge_row.size"), F.lit(False))
    return checkpointed(plan.select("key", "source_size", "target", "whole", F.when(nearer, F.concat("ranges", edge)).otherwise(F.col("ranges")).alias("ranges")))


def _with_times(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's size and target, and how many times each is taken."""
    once_more = F.exists("ranges", lambda r: (F.col("draw") > r["after"]) & (F.col("draw") < r["before"]) & (F.col("size") <= r["longest"]))
    return (rows.join(broadcast_if_small(plan), "key")
            .withColumn("times", (F.col("whole") + once_more.cast("int")).cast("int")).drop("key", "draw", "whole", "ranges"))


def mix_counts(docs: DataFrame, weights: DataFrame, budget: int | None = None, most: int = 3, fills: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, times): how many times the mix takes each document.

    ``weights`` holds (source, weight), each source once; ``budget`` is in words, by default
    those of all documents. No document is taken more than ``most`` times. ``fills`` is how
    often the search goes on after a document that is too long for what is left.
    """
    rows = checkpointed(_drawn(docs, "doc_id"))
    return _with_times(rows, _plan(rows, weights, budget, most, fills))


def mixed(docs: DataFrame, weights: DataFrame, budget: int | None = None, most: int = 3, fills: int = 3) -> DataFrame:
    """The rows of ``docs``, each as many times as the mix takes it; texts are not shuffled."""
    plan = _plan(checkpointed(_drawn(docs)), weights, budget, most, fills)
    taken = _with_times(_drawn(docs, F.struct(*docs.columns).alias("doc")), plan).filter("times > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")


def mixed_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, with sources weighing 1, 2, 3 and again 1 in order of their names."""
    docs = documents(spark, data_dir)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weights = docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    return mix_counts(docs, weights).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
