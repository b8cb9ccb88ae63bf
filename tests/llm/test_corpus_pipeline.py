"""The stages together: what goes, what stays, and the ids at the end."""

from __future__ import annotations

import os

import corpus_pipeline
import sentencepiece
from pyspark.sql import functions as F

from llm import samples


def test_stages_keep_clean_documents(spark, small_dir, tmp_path):
    prose = {i: " ".join(f"{w}{i}" for w in "many different words make this a text of its own which nobody else has".split()) for i in range(30, 40)}
    texts = [*samples.TEXTS, *prose.items(), (90, prose[30] + " and")]
    docs = samples.table(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 3, "en"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert prose.items() <= kept.items()
    assert not {4, 5, 6, 13, 90} & set(kept)


def test_other_columns_keep_their_values_and_empty_tables_pass(spark, small_dir):
    docs = samples.with_clashing_columns(samples.table(spark, samples.TEXTS)).selectExpr("*", "7 AS n_lines", "7 AS n_dropped", "'x' AS lang_pred")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 3, "en"))
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, nothing = stage(spark, docs, small_dir), stage(spark, nothing, small_dir)
        assert docs.columns == nothing.columns and nothing.count() == 0
        assert {tuple(r) for r in docs.select("score", "n", "n_lines", "n_dropped", "lang_pred").collect()} == {("7", 7, 7, 7, "x")}
    assert corpus_pipeline.token_ids(spark, nothing, small_dir).count() == 0


def test_texts_without_letters_go_without_any_label(spark, small_dir):
    kept = corpus_pipeline.known_language(spark, samples.odd(spark), small_dir)
    assert samples.rows(kept, "doc_id", "text") == sorted([t for t in samples.TEXTS if t[0] not in (4, 5, 6, 13)], key=repr)


def test_whole_run(spark, small_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = corpus_pipeline.run(spark, small_dir).collect()
    unchanged = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect() if r.text and "\n" not in r.text}
    assert 50 < len(found) < 200
    assert all(list(r.ids) == library.encode(unchanged[r.doc_id]) for r in found if r.doc_id in unchanged)
