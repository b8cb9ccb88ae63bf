"""From raw documents to token ids: the cleaning stages of a training corpus, in order.

Each stage takes the documents that the one before has kept. All but the last return the
columns they were given; texts that are missing or have no letter go in the first. ``run`` stores what a stage
returns in the shared work folder and reads it back, so a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm import decontamination, language, linededup, neardup, sentencepieces
from wardrobe.llm.rows import documents
from wardrobe.sources.storage import new_work_folder


def packed(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, so that none clashes with those that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def unpacked(result: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """``result`` with the columns of ``docs``, of which some have changed."""
    return result.select(*[changed.get(c, F.col(c if c in ("doc_id", "text") else f"others.{c}")).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, and no others; fill missing languages with the predicted ones.

    Where no document names its language, there is nothing to learn from, and they stay missing.
    """
    model = language.learn(docs.select("text", "lang"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return unpacked(language.identify(packed(docs), model).filter(F.col("lang_pred") != "und"), docs,
                    lang=F.coalesce("others.lang", "lang_pred"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share."""
    return unpacked(linededup.drop_repeated_lines(packed(docs)), docs, n_chars=F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return neardup.keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document that is left."""
    pieces = sentencepieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepieces.encode_texts(docs, pieces)


STAGES = [
    ("language", known_language),
    ("lines", without_shared_lines),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs, folder = documents(spark, data_dir), new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
