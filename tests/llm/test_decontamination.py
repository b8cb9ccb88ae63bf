"""Benchmark items in documents: word for word, with other numbers and names, and near misses."""

from __future__ import annotations

import pytest

from llm import samples
from wardrobe.llm import decontamination

ITEM = ("A train leaves the station with 12 cars and every car holds 40 people, so how many people travel when "
        "the driver Maria adds 3 more cars after 25 minutes?")
OTHER = "What is the name of the river that flows past the old castle and under the stone bridge?"


def items(spark):
    return spark.createDataFrame([(1, ITEM), (2, OTHER), (3, None), (4, ""), (5, "12 34"), (6, "Why is the sky blue?")], "item_id long, text string")


def found(spark, texts):
    hits = decontamination.contaminated(samples.with_clashing_columns(samples.table(spark, texts)), items(spark))
    return sorted((r.doc_id, r.item_id, r.changed) for r in hits.collect())


def test_copies_and_changed_values(spark):
    changed = ITEM.replace("12", "31").replace("40", "55").replace("Maria", "Ivan").replace("25 minutes", "9 hours")
    texts = [(1, f"Some words before. {ITEM} And after."), (2, f"Question: {changed}"), (3, OTHER.upper()),
             (4, "The train was late and the people at the station were angry with the driver."), (5, "so, why is the sky blue? ask me")]
    assert found(spark, texts) == [(1, 1, False), (2, 1, True), (3, 2, False), (5, 6, False)]


def test_short_items_after_other_text(spark):
    """What stands before an item does not hide it, and another first word is no copy."""
    texts = [(1, "Quiz\nWhy is the sky blue?"), (2, "Question 7 Why is the sky blue?"), (3, "They say Ivan is the sky blue?"),
             (4, "Why is the sea blue?")]
    assert found(spark, texts) == [(1, 6, False), (2, 6, False)]


def test_changed_names_at_the_start(spark):
    benchmark = spark.createDataFrame([(1, "Maria has 3 red apples and 4 pears")], "item_id long, text string")
    texts = [(1, "Ivan has 5 red apples and 6 pears"), (2, "Homework.\nIvan has 5 red apples and 6 pears."), (3, "maria has 3 red apples and 4 pears"),
             (4, "Ivan has 5 red apples and 6 plums"), (5, "She has 5 red apples and 6 pears"), (6, "Exercise 9 Olga has 5 red apples and 6 pears")]
    hits = decontamination.contaminated(samples.table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.changed) for r in hits) == [(1, True), (2, True), (3, False), (6, True)]


def test_items_of_numbers_and_names_match_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "What is 37 plus 48?"), (2, "Add 12, 30, 45, 61, 70, 82, 93, 14, 25 and 36."), (3, "7 times 8")],
                                      "item_id long, text string")
    texts = [(1, "Quiz\nWhat is 37 plus 48? 85"), (2, "What is 37 plus 49?"), (3, "Now add 12, 30, 45, 61, 70, 82, 93, 14, 25 and 36."),
             (4, "Add 1, 2, 3, 4, 5, 6, 7, 8, 9 and 10."), (5, "so 7 times 8 is 56"), (6, "7 times 9")]
    hits = decontamination.contaminated(samples.table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in hits) == [(1, 1, False), (3, 2, False), (5, 3, False)]


def test_windows_with_inconsistent_values_do_not_count(spark):
    """One benchmark value that stands for two values of the document is no re-parameterised copy."""
    item = "first take 5 red apples from the box and then put 5 green apples back into it"
    docs = samples.table(spark, [(1, item.replace("5", "8")), (2, item.replace("5", "8", 1))])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    hits = {r.doc_id: r.n_windows for r in decontamination.contaminated(docs, benchmark, window=14).collect()}
    assert set(hits) == {1}


def test_every_planted_passage_is_found(spark, small_dir):
    """Documents that hold a whole benchmark text, by plain search, are all reported."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").filter("text IS NOT NULL")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    words = lambda column: f"regexp_replace(lower({column}), '[^\\\\p{{L}}]+', ' ')"
    planted = docs.selectExpr("doc_id", f"{words('text')} AS t").crossJoin(benchmark.selectExpr("item_id", f"trim({words('text')}) AS b")) \
        .filter("contains(t, b)").select("doc_id", "item_id")
    reported = decontamination.benchmark_leaks(spark, small_dir).select("doc_id", "item_id")
    assert planted.count() > 0
    assert planted.subtract(reported).collect() == []


@pytest.mark.parametrize("limit", [0, 2_000_000])
def test_removal_keeps_other_rows_as_they_are(spark, limit):
    texts = [*samples.TEXTS, (50, f"{ITEM} {ITEM}"), (50, f"{ITEM} {ITEM}")]
    docs = samples.with_clashing_columns(samples.table(spark, texts))
    kept = decontamination.remove_contaminated(docs, items(spark), broadcast_windows=limit)
    assert samples.rows(kept) == samples.rows(docs.filter("doc_id IS NULL OR doc_id <> 50"))


def test_empty_tables(spark):
    docs = samples.odd(spark)
    assert decontamination.remove_contaminated(docs, items(spark).limit(0)).count() == docs.count()
    assert decontamination.contaminated(docs.limit(0), items(spark)).collect() == []
