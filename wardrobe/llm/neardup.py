"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its shingles (``shingle`` words in a row, A-Z in lower case),
each hashed once. The ``sketch`` smallest hashes are its sketch. Similar documents retain
mostly the same values, so some ``RUN`` neighbouring values of the union are in both:
inverted lists are keyed by ``RUN`` retained values in a row, which keeps the lists of
common shingles short. Sets no larger than the sketch are retained whole and provably
share a run (very small ones are listed by each value); for larger ones the chance to
miss a pair at the threshold is below one in ten million.

Exact copies are first folded into one representative. Then, in rounds,

1. every list links its members to one hub, so a list of thousands makes thousands of
   pairs, not millions;
2. pairs whose sketches estimate a similarity far below the threshold are dropped, the
   rest is confirmed on full sets;
3. confirmed links merge into components.

After ``rounds`` of these, the documents of lists that still hold several components go
into blocks of bounded size, each with those of its largest list. Two sets at the
threshold must share one of the rarest shingles of each, so blocks that share none are
spared, and the others are compared as matrices. That loses no link, and a large group of
copies just below the threshold makes no rows for its pairs.

Documents without words are linked with nothing; fewer words than a shingle make one
shingle. Repeated rows are copies. A missing id counts as the largest id. Ids only name
the groups at the end: texts that share an id, or have none, are told apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.rows import BLANK_RUN, BLANKS, ascii_lower, broadcast_if_small, documents, join_rows, keyed, let
from wardrobe.sources.storage import checkpointed

RUN = 3
#: Most documents, and about the most shingles, of a block that is compared as a matrix.
BLOCK_SETS, BLOCK_SHINGLES = 512, 500_000


def shingle_hashes(text: Column, shingle: int) -> Column:
    """The distinct shingles' hashes in ascending order; empty without words."""
    words = F.split(F.btrim(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(BLANKS)), BLANK_RUN)
    hashed = let(words, lambda ws: F.transform(ws, lambda w: F.xxhash64(w)))
    shingles = let(hashed, lambda hs: F.when(F.size(hs) <= shingle, F.array(F.xxhash64(hs))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(hs) - shingle),
                    lambda i: F.xxhash64(*[F.get(hs, i + j) for j in range(shingle)]))))
    has_words = F.length(F.btrim(text, F.lit(BLANKS))) > 0
    return F.when(has_words, F.sort_array(F.array_distinct(shingles))).otherwise(F.array().cast("array<bigint>"))


def small_set(percent: int) -> int:
    """The largest union in which a pair at the threshold may share no ``RUN`` values in a row."""
    def longest(n: int) -> int:
        missing = n * (100 - percent) // 100
        return math.ceil((n - missing) / (missing + 1))
    return max([n for n in range(1, 200) if longest(n) < RUN], default=0)


def _list_keys(sketch: Column, size: Column, percent: int) -> Column:
    runs = F.when(F.size(sketch) >= RUN, F.transform(F.sequence(F.lit(0), F.size(sketch) - RUN),
                                                     lambda i: F.xxhash64(*[F.get(sketch, i + j) for j in range(RUN)])))
    runs = F.coalesce(runs, F.array().cast("array<bigint>"))
    return F.when(size <= small_set(percent), F.concat(runs, sketch)).otherwise(runs)


def _both(pairs: DataFrame, table: DataFrame, value: Column, broadcast_pairs: int = 2_000_000) -> DataFrame:
    """The pairs with ``value`` of both ends, as va and vb. Only rows that pairs name are computed and moved."""
    # Pairs are broadcast if a count shows that there are few, and shuffled otherwise.
    sized = F.broadcast if pairs.count() <= broadcast_pairs else lambda rows: rows
    ends = pairs.select("b", "db", "rb").distinct()
    left = (table.join(sized(pairs), (F.col("doc") == F.col("da")) & (F.col("row") == F.col("ra")))
            .select(*pairs.columns, value.alias("va")))
    # A repeated row is needed once, or its copies would be paired with each other.
    right = (table.join(sized(ends), (F.col("doc") == F.col("db")) & (F.col("row") == F.col("rb")))
             .select("b", value.alias("vb")).dropDuplicates(["b"]))
    return left.join(right, "b")


def _similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, shingle: int, percent: int, sketch: int) -> DataFrame:
    """Of the pairs of nodes (a, b), those whose sets reach the threshold: first by their sketches, then in full."""
    union = F.slice(F.sort_array(F.array_union("va", "vb")), 1, sketch)
    shared = let(union, lambda u: F.size(F.array_intersect(F.array_intersect("va", "vb"), u)) / F.size(u))
    # Six standard deviations of the estimate below the threshold.
    t = percent / 100
    one, other = (nodes.select(F.col("id").alias(c), F.col("doc").alias(f"d{c}"), F.col("row").alias(f"r{c}"), F.col("sketch").alias(f"v{c}"))
                  for c in "ab")
    with_one = one.join(broadcast_if_small(pairs), "a")
    with_other = other.join(broadcast_if_small(pairs.select("b").distinct()), "b")
    likely = checkpointed(with_one.join(with_other, "b").filter(shared >= t - 6 * math.sqrt(t * (1 - t) / sketch))
                          .select("a", "da", "ra", "b", "db", "rb"))
    common = F.size(F.array_intersect("va", "vb"))
    return (_both(likely, texts, shingle_hashes(F.col("text"), shingle))
            .filter(100 * common >= percent * (F.size("va") + F.size("vb") - common)).select("a", "b").distinct())


def _links_within(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that links each set (id, n, hashes) to the first one of its component, if that is another."""
    def compare(sets: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = sets["id"].to_numpy(), sets["n"].to_numpy()
        _, column, holders = np.unique(np.concatenate(sets["hashes"].to_numpy()), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(ids)), sizes), holders[column] > 1
        row, column = row[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        width = 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, [start, start + width])
            held = np.zeros((len(ids), width), np.float32)
            held[row[low:high], column[low:high] - start] = 1
            common += held @ held.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        first, before = np.arange(len(ids)), None
        while before is None or (first != before).any():
            before, first = first, np.minimum(first, np.where(linked, first, len(ids)).min(axis=1))
        return pd.DataFrame({"a": ids, "b": ids[first]})[ids != ids[first]]
    return compare


def _links_between_blocks(rest: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that join all of ``rest`` (id, doc, row, n, label, home) that reach the threshold.

    With every set ordered by how rare its shingles are, a set of n and one at least as large
    can only reach it if they share a shingle among the first n - 2tn / (1 + t) + 1 of the
    smaller and the first m - tm + 1 of the larger, t being the threshold.
    """
    parts = rest.groupBy("home").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).alias("parts"))
    placed = checkpointed(rest.join(parts, "home").select(
        "id", "doc", "row", "n", "label", F.xxhash64("home", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("block")))
    sized = F.broadcast if placed.count() <= 2_000_000 else lambda rows: rows
    sets = checkpointed(texts.select("doc", "row", "text").join(sized(placed), ["doc", "row"]).dropDuplicates(["id"])
                        .select("id", "n", "label", "block", shingle_hashes(F.col("text"), shingle).alias("hashes")))
    shingles = sets.select("id", F.explode("hashes").alias("h"))
    held = shingles.groupBy("h").agg(F.count("*").alias("held")).filter("held > 1")
    # Shingles of one document alone come first in its order; only their number matters.
    ordered = (shingles.join(held, "h").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("held", "h"))).alias("hashes"))
               .join(sized(placed.select("id", "n", "label", "block")), "id"))
    alone = F.col("n") - F.size("hashes")
    first = F.greatest(F.lit(0), F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone).cast("int")
    rare = (ordered.select("n", "label", "block", alone.alias("alone"), F.posexplode(F.slice("hashes", F.lit(1), first)).alias("at", "x"))
            .withColumn("smaller", F.col("at") + F.col("alone") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)))
            .groupBy(F.col("x.h").alias("h"), "block").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("smaller").alias("smaller")))
    rare = checkpointed(rare)
    other = rare.select("h", *[F.col(c).alias(f"_{c}") for c in ("block", "low", "high")])
    pairs = (rare.filter("smaller").join(other, "h").filter(F.least("low", "_low") < F.greatest("high", "_high"))
             .select(F.least("block", "_block").alias("one"), F.greatest("block", "_block").alias("two")).distinct())
    sent = checkpointed(pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block")))
    return (sets.select("id", "n", "block", "hashes").join(broadcast_if_small(sent), "block").groupBy("one", "two")
            .applyInPandas(_links_within(percent), "a long, b long"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, label) after the groups at both ends of each link have become one, named by its smallest node.

    Only groups that a link touches take part. Each takes the smallest label around it, then
    the label of that label, until the labels' sum stops falling.
    """
    # No table of this function but ``labels`` has more than two rows for each link.
    sized = F.broadcast if links.count() <= 500_000 else lambda rows: rows
    ends = (labels.toDF("b", "lb").join(sized(labels.toDF("a", "la").join(sized(links), "a")), "b").select("la", "lb").filter("la <> lb"))
    edges = checkpointed(ends.union(ends.select("lb", "la")).distinct())
    found = edges.groupBy(F.col("la").alias("id")).agg(F.min("lb").alias("label")).select("id", F.least("id", "label").alias("label"))
    total, before = None, ...
    while total != before:
        offers = edges.join(sized(found.toDF("lb", "label")), "lb").select(F.col("la").alias("id"), "label")
        nearest = found.union(offers).groupBy("id").agg(F.min("label").alias("label"))
        found = checkpointed(nearest.join(sized(nearest.toDF("label", "next")), "label").select("id", F.col("next").alias("label")))
        before, total = total, found.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    return labels.join(sized(found.toDF("label", "new")), "label", "left").select("id", F.coalesce("new", "label").alias("label"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, sketch: int = 48,
                          rounds: int = 1) -> DataFrame:
    """(doc_id, row, n_shingles, component_id, kept): the group of each document, named by its smallest id.

    Documents are linked when 100 * common shingles >= ``percent`` * all their shingles.
    ``kept`` marks one text of each group, one with the smallest id.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    texts = keyed(docs).select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("doc"), "doc_id", "row", "text")
    members = checkpointed(texts.select("doc_id", "row", "doc", shingle_hashes(F.col("text"), shingle).alias("hashes")).select(
        "doc_id", "row", "doc", F.xxhash64("hashes").alias("k1"), F.xxhash64(F.lit("second"), "hashes").alias("k2"),
        F.size("hashes").cast("long").alias("n"), F.slice("hashes", 1, sketch).alias("sketch")))
    # Each distinct set is a node with a number of its own, since several may share a document id.
    nodes = checkpointed(members.filter("n > 0").groupBy("k1", "k2").agg(
        F.min("doc").alias("doc"), F.min_by("row", "doc").alias("row"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
        .withColumn("id", F.monotonically_increasing_id()))
    near = 100 * F.least("n", "_n") >= percent * F.greatest("n", "_n")
    lists = _members_of_lists(nodes, percent)
    overlaps = checkpointed(lists.groupBy("id").agg(F.sum("members").alias("overlap")))
    labels = nodes.select("id", F.col("id").alias("label"))
    for turn in range(rounds + 1):
        active = lists.join(broadcast_if_small(checkpointed(overlaps.join(labels, "id"))), "id")
        # The same in every list, so that lists of one group agree on a hub: first the document with most overlaps
        # (copies resemble their original more than each other), then any.
        chance = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1 << 20))
        draw = chance - F.col("overlap") * (1 << 20) if turn == 0 else chance
        mixed = checkpointed(active.groupBy("key").agg(
            F.min("label").alias("low"), F.max("label").alias("high"),
            *[F.min_by(c, draw).alias(f"_{c}") for c in ("id", "n", "label")]).filter("low < high").drop("low", "high"))
        if turn == rounds:
            rest = checkpointed(active.join(mixed.select("key"), "key", "left_semi").groupBy("id", "n", "label")
                                .agg(F.max(F.struct("members", "key")).alias("home")).join(nodes.select("id", "doc", "row"), "id"))
            links = checkpointed(_links_between_blocks(rest, texts, shingle, percent))
        else:
            pairs = active.join(mixed, "key").filter((F.col("label") != F.col("_label")) & near)
            pairs = checkpointed(pairs.select("id", "_id").toDF("a", "b").distinct())
            if pairs.isEmpty():  # a hub may resemble none of its list; the last round still compares all
                continue
            links = checkpointed(_similar(pairs, nodes, texts, shingle, percent, sketch))
        labels = checkpointed(_merged(labels, links))
    joined = members.drop("sketch").join(_named(nodes, labels), ["k1", "k2"], "left")
    return joined.select("doc_id", "row", F.col("n").alias("n_shingles"), F.coalesce("first_doc", "doc").alias("component_id"),
                         ((F.col("n") == 0) | (F.col("doc") == F.col("first_doc")) & (F.col("row") == F.col("first_row"))).alias("kept"))


def _named(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """(k1, k2, first_doc, first_row): for each distinct set, the text with the smallest id in its group."""
    labelled = checkpointed(nodes.join(labels, "id").select("k1", "k2", "doc", "row", "label"))
    merged = checkpointed(labelled.groupBy("label").agg(F.min("doc").alias("_doc"), F.min_by("row", "doc").alias("_row"), F.count("*").alias("sets"))
                          .filter("sets > 1"))
    sized = F.broadcast if merged.count() <= 2_000_000 else lambda rows: rows
    return labelled.join(sized(merged), "label", "left").select(
        "k1", "k2", F.coalesce("_doc", "doc").alias("first_doc"), F.coalesce("_row", "row").alias("first_row"))


def _members_of_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """(key, id, n, members): the inverted lists that hold more than one document."""
    keys = nodes.select(F.explode(_list_keys(F.col("sketch"), F.col("n"), percent)).alias("key"), "id", "n")
    shared = checkpointed(keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"))
    return checkpointed(keys.join(shared, "key"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest id.

    Of rows with equal id and text one stays, also where the text has no words.
    """
    groups = near_duplicate_groups(docs, shingle, percent)
    kept = checkpointed(groups.filter("kept").groupBy("doc_id", "row").agg(F.count("*").alias("copies")))
    named = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("doc_id", "text").alias("row"))
    once, repeated = kept.filter("copies = 1"), kept.filter("copies > 1")
    single = join_rows(named, broadcast_if_small(once), "inner").select("doc")
    if not repeated.isEmpty():  # only rows that have copies are grouped, not the whole table
        single = single.union(join_rows(named, broadcast_if_small(repeated), "inner").dropDuplicates(["doc_id", "row"]).select("doc"))
    return single.select("doc.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group by three-word shingles at 85 %, and whether it stays."""
    groups = near_duplicate_groups(documents(spark, data_dir), shingle=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
