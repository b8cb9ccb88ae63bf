"""Small document tables that the tests build, with missing, empty, repeated and very long rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for columns of their own.
CLASHING = "row long, id long, tag long, key string, n long, dropped string, score string, _letters string, spans string"

LICENCE = "This page may be copied by anyone who keeps this notice in place"
PASSAGE = " ".join(f"shared{i}" for i in range(30))

TEXTS = [
    (1, f"The first page\n{LICENCE}\nends here"),
    (2, f"  {LICENCE.upper()}\t\nThe second page\n\n"),
    (3, f"{LICENCE}\n{LICENCE}"),
    (4, None),
    (5, ""),
    (6, " \t\n\r "),
    (7, f"one two {PASSAGE} three"),
    (8, f"{PASSAGE} four {PASSAGE}"),
    (9, "Grüße aus Köln, mein Freund! 你好 😀 ﷺ x\x0by"),
    (10, "word " * 60_000),
    (11, f"one two {PASSAGE} three"),
    (12, f"one two {PASSAGE} three four"),
    (13, "..."),
    (None, "a row without an id"),
    (14, "same id, one text"),
    (14, "same id, another text"),
    (15, f"a repeated row {LICENCE}"),
    (15, f"a repeated row {LICENCE}"),
]


def table(spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, None, "test", len(t or "")) for i, t in rows], SCHEMA)


def odd(spark: SparkSession) -> DataFrame:
    return table(spark, TEXTS)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    names = [part.split() for part in CLASHING.split(", ")]
    return docs.selectExpr("*", *[f"cast(7 as {kind}) AS {name}" for name, kind in names])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Rows in a fixed order, missing values first."""
    picked = df.select(*columns) if columns else df
    return sorted((tuple(r) for r in picked.collect()), key=repr)
