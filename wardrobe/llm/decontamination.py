"""Finding benchmark questions in documents, also when their numbers or names were changed.

Texts become templates: numbers, the units after them, and names turn into typed
placeholders, the rest into lower-case words. Names are capitalised words, but not words
all in capitals, nor ``OPENERS`` at the start of a sentence.
Windows of ``window`` template words are hashed and joined with the benchmark's. A
match must then be consistent: within a document, a benchmark value may stand for one
value only ("12" may have become "30", but not "30" here and "45" there). Windows that
hold an inconsistent slot do not count.

Nearly bare placeholders match anything, so benchmark windows with fewer than
``min_words`` plain words only match word for word, values included. Items shorter than a
window are matched as a whole. What precedes an item in a document, such as a heading or
a question number, may make its first word look like a name or unit; that word is then
compared by its value. An item's first word is also found in lower case or capitals. Benchmark
windows are broadcast only while their counted number stays below
``broadcast_windows``; a larger benchmark is joined by shuffling.

Null and empty texts hold nothing and match nothing; repeated rows are reported alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.rows import broadcast_if_small, documents, join_rows, keyed, let
from wardrobe.sources.storage import new_work_folder, write_and_read

#: Units replaced when they follow a number.
UNITS = ("km cm mm m miles mile feet foot ft inches inch yards kg g mg lb lbs pounds ounces oz tons l ml litres liters "
         "gallons seconds second minutes minute hours hour days day weeks week months month years year percent "
         "dollars euros cents usd eur mph kmh degrees").split()

#: Words that often open a sentence, and then are no names.
OPENERS = ("A About Add After All Also Although An And Any Are Arrange As At Because Before Between But By Calculate Can Choose Compare "
           "Complete Compute Consider Convert Could Define Describe Determine Did Divide Do Does During Each Estimate Evaluate Every Explain "
           "Express Find First For From Give Given Had Has Have He Her Here His How I Identify If In Is It Its Last Let List Many Most "
           "Multiply My Name No Not Now Of On One Only Or Order Other Our Out Over Prove Put Read Round Select She Should Show Simplify Since "
           "So Solve Some State Subtract Suppose Take That The Their Then There These They This Those Three To Two Under Until Use Was We "
           "Were What When Where Which While Who Whom Whose Why Will With Would Write You Your").split()

# A slot token starts with its type's mark, followed by the value it replaced.
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"


def template_words(text: Column) -> Column:
    """The text's words in lower case; slots carry a type mark before their value."""
    marked = F.regexp_replace(text, rf"(?=\p{{Lu}}\p{{Ll}})(?:(?<=[\p{{L}}\p{{N}},;]\s)|(?<![\p{{L}}\p{{M}}\p{{N}}])"
                              rf"(?!(?:{'|'.join(OPENERS)})(?!\p{{L}})))(\p{{Lu}})", rf"{NAME}$1")
    marked = F.regexp_replace(marked, r"([0-9])[.,](?=[0-9])", "$1")
    marked = F.regexp_replace(marked, r"([0-9]+)", rf" {NUMBER}$1 ")
    marked = F.regexp_replace(F.lower(marked), rf"({NUMBER}[0-9]+) \s?({'|'.join(UNITS)})(?!\p{{L}})", rf"$1 {UNIT}$2 ")
    words = F.split(marked, r"[^\p{L}\p{M}\p{N}\x01-\x03]+")
    return F.filter(words, lambda w: w != "")


def _is_slot(word: Column) -> Column:
    return word < "\x04"


def _value(word: Column) -> Column:
    """The word without the mark of its slot."""
    return F.ltrim(word, F.lit(NUMBER + UNIT + NAME))


def _windows(words: Column, size: int, exact: bool) -> Column:
    """(place, h) of each window of ``size`` words; slots count by their type only, or if ``exact`` by their value only."""
    hashes = F.transform(words, lambda w: F.xxhash64(_value(w) if exact else F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w)))
    return let(hashes, lambda hs: F.when(F.size(hs) >= size, F.transform(
        F.sequence(F.lit(0), F.size(hs) - size),
        lambda i: F.struct(i.alias("place"), F.xxhash64(F.lit(-size if exact else size), F.slice(hs, i + 1, size)).alias("h"))))
        .otherwise(F.array().cast("array<struct<place: int, h: bigint>>")))


def _index(items: DataFrame, size: int, min_words: int) -> DataFrame:
    """(h, item_id, at, width, exact): the windows of the items whose width is ``size``."""
    items = items.filter(F.col("width") == size)
    plain = F.size(F.filter(F.slice("item_words", F.col("at") + 1, size), lambda w: ~_is_slot(w)))
    first = F.get("item_words", F.lit(0))

    def windows(rows: DataFrame, words: Column, exact: bool) -> DataFrame:
        found = rows.select("item_id", "item_words", F.inline(_windows(words, size, exact))).withColumnRenamed("place", "at")
        return (found.filter(plain < min_words if exact else plain >= min_words)
                .select("h", "item_id", "at", F.lit(size).alias("width"), F.lit(exact).alias("exact")))

    index = windows(items, F.col("item_words"), False).union(windows(items, F.col("item_words"), True))
    for mark, fitting in ((NAME, ~_is_slot(first)), (UNIT, ~_is_slot(first)), ("", first.startswith(NAME))):
        marked = F.concat(F.array(F.concat(F.lit(mark), _value(first))), F.slice("item_words", 2, size - 1))
        index = index.union(windows(items.filter(fitting), marked, False))
    return index


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 4,
                 broadcast_windows: int = 2_000_000) -> DataFrame:
    """(doc_id, row, item_id, n_windows, changed): benchmark items that documents contain.

    ``n_windows`` counts the item's windows found consistently; ``changed`` tells whether
    any slot holds another value than in the benchmark.
    """
    items = (benchmark.select("item_id", template_words(F.col("text")).alias("item_words"))
             .filter(F.size("item_words") > 0)
             .withColumn("width", F.least(F.size("item_words"), F.lit(window))))
    sizes = sorted(r[0] for r in items.select("width").distinct().collect())  # at most `window` numbers
    if not sizes:
        sizes = [window]
    index = reduce(DataFrame.union, [_index(items, size, min_words) for size in sizes]).distinct()
    kinds = sorted((r["width"], r["exact"]) for r in index.select("width", "exact").distinct().collect()) or [(window, False)]
    if index.count() <= broadcast_windows:
        index = F.broadcast(index)

    words = keyed(docs).select("doc_id", "row", template_words(F.col("text")).alias("words"))
    windows = let(F.col("words"), lambda ws: F.concat(*[_windows(ws, size, exact) for size, exact in kinds]))
    found = words.select("doc_id", "row", F.inline(windows)).join(index, "h")
    aligned = found.groupBy("doc_id", "row", "item_id", (F.col("place") - F.col("at")).alias("shift"), "width")
    aligned = aligned.agg(F.sort_array(F.collect_set("at")).alias("starts"))
    # Stored, so that a count can show whether the texts need to be shuffled for their values.
    aligned = write_and_read(aligned, new_work_folder(docs.sparkSession, "matches"), aligned.schema)
    return _consistent(aligned, words, items.select("item_id", "item_words"))


def _consistent(aligned: DataFrame, words: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the windows whose slots map each benchmark value to one document value."""
    first = F.get("item_words", F.lit(0))
    both = join_rows(broadcast_if_small(aligned), words, "inner").join(items, "item_id").withColumn("starts", F.filter(
        "starts", lambda s: (s > 0) | _is_slot(first) | (_value(F.get("words", F.col("shift"))) == first)))
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("width") - 1))))
    slots = F.array_distinct(F.filter(F.transform(covered, lambda p: F.struct(
        F.get("item_words", p).alias("item"), _value(F.get("words", p + F.col("shift"))).alias("doc"))), lambda x: _is_slot(x["item"])))
    clashing = let(slots, lambda ss: F.transform(F.filter(ss, lambda x: F.size(F.filter(
        ss, lambda y: y["item"] == x["item"])) > 1), lambda x: x["item"]))
    starts = let(clashing, lambda bad: F.filter("starts", lambda s: ~F.arrays_overlap(
        F.slice("item_words", s + 1, F.col("width")), bad)))
    return (both.select("doc_id", "row", "item_id", slots.alias("slots"), starts.alias("starts")).filter(F.size("starts") > 0)
            .groupBy("doc_id", "row", "item_id")
            .agg(F.sum(F.size("starts")).cast("long").alias("n_windows"),
                 F.max(F.exists("slots", lambda x: _value(x["item"]) != x["doc"])).alias("changed")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns as they were."""
    hits = contaminated(docs, benchmark, **options).select("doc_id", "row").distinct()
    named = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("doc_id", "text").alias("row"))
    return join_rows(named, hits, "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it was found."""
    found = contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "n_windows", "changed")
