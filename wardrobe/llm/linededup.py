"""Dropping lines that many documents share.

A line's key is the line without surrounding white space, A-Z in lower case. A key of
at least ``min_chars`` code points found in at least ``min_docs`` documents loses all
its lines, except those in the largest document id that holds it.

Only 128-bit key hashes travel. They are range-partitioned and sorted by document and
position, so a window streams over each key's lines and meets the keeper first. A key
in a third of all documents would still land in one task, so the range also covers a
slot of the document id: each (key, slot) keeps its first document, and a second pass
compares what the slots have left, at most two documents of each. The decisions return
as sparse bitmaps, 64 lines to a word, absent where a document loses nothing; texts
meet them in one join.

Null and empty texts are one empty line. Repeated rows are one document. A missing id
counts as the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.llm.rows import BLANKS, ascii_lower, documents, join_rows, keyed, let


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, slots: int = 64) -> DataFrame:
    """(doc_id, row, dropped): per document that loses lines, a map from word number to 64 line bits."""
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    key = F.btrim(ascii_lower(F.col("line")), F.lit(BLANKS))
    lines = (keyed(docs)
             .select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc_id", "row", "pos", key.alias("key"))
             .filter(F.length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("slot"),
                     "doc_id", "row", "pos"))
    latest_first = [F.col("doc_id").desc_nulls_last()]
    in_slot = Window.partitionBy("h1", "h2", "slot")
    ranked = (lines.repartitionByRange("h1", "h2", "slot")
              .withColumn("nth", F.dense_rank().over(in_slot.orderBy(*latest_first)))
              .withColumn("in_slot", F.max("nth").over(in_slot)))
    # Enough documents in one slot settle the lines behind its first document; these stay in their slot.
    settled = (F.col("in_slot") >= min_docs) & (F.col("nth") > 1)
    overall = Window.partitionBy("h1", "h2", "left_slot")
    decided = (ranked.withColumn("left_slot", F.when(settled, F.col("slot")).otherwise(-1))
               .withColumn("nth", F.dense_rank().over(overall.orderBy(*latest_first)))
               .withColumn("docs", F.greatest(F.max("nth").over(overall), F.max("in_slot").over(overall))))
    dropped = decided.filter((F.col("left_slot") >= 0) | ((F.col("nth") > 1) & (F.col("docs") >= min_docs)))
    words = (dropped.groupBy("doc_id", "row", F.shiftright("pos", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, pos & 63))").alias("bits")))
    return (words.groupBy("doc_id", "row")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """All columns of ``docs`` with ``text`` rebuilt from the lines that stay, n_lines and n_dropped.

    ``n_lines`` counts the lines before dropping. Texts that lose nothing are unchanged,
    a null text becomes empty.
    """
    bitmaps = dropped_line_bitmaps(docs, min_chars, min_docs)
    named = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("doc_id", "text").alias("row"))
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    words = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys("dropped"))), lambda w: F.coalesce(F.col("dropped")[w], F.lit(0)))
    kept = let(words, lambda bits: F.array_join(F.filter(F.split(text, "\n"), lambda _, i: F.getbit(
        F.coalesce(F.get(bits, F.shiftright(i, 6)), F.lit(0)), F.pmod(i, F.lit(64))) == 0), "\n"))
    return (join_rows(named, bitmaps)
            .select(*[F.when(F.col("dropped").isNull(), text).otherwise(kept).alias(c) if c == "text" else F.col(f"doc.`{c}`")
                      for c in docs.columns if c not in ("n_lines", "n_dropped")],
                    (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                    F.coalesce(F.expr("aggregate(map_values(dropped), 0L, (n, bits) -> n + bit_count(bits))"), F.lit(0))
                    .cast("long").alias("n_dropped")))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and the hash of what stays."""
    return (drop_repeated_lines(documents(spark, data_dir))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
