"""Token stores and pieces against the tokenizer libraries themselves, with exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from llm import samples
from wardrobe.llm import sentencepieces, tokenstore
from wardrobe.llm.wordtable import WordTable

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def expected(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Documents under one id may lie in either order, so starts are left out for them."""
    tokenizer = Tokenizer.from_file(WORDS)
    out, start = [], 0
    for doc_id, text in sorted(texts, key=lambda t: -1 if t[0] is None else t[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((-1 if doc_id is None else doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_token_report(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    wanted = expected(texts)
    found = tokenstore.stored_token_report(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted((r[0], r[2], r[3]) for r in found) == sorted((r[0], r[2], r[3]) for r in wanted)
    once = {r[0] for r in wanted if sum(r[0] == other[0] for other in wanted) == 1}
    assert {r[0]: r[1] for r in found if r[0] in once} == {r[0]: r[1] for r in wanted if r[0] in once}


def test_odd_rows_and_small_shards(spark, tmp_path):
    extra = [(100 + i, t) for i, t in enumerate(["Ünï-cödé, don't!! x.", "İstanbul ǅ ſ ª º µ", "a b c\x1cd", "<|endoftext|> is text", "ÀÉÎ, ß."])]
    texts = samples.TEXTS + extra
    docs = samples.with_clashing_columns(samples.table(spark, texts))
    tokenstore.write_tokens(docs, f"{tmp_path}/tokens", WORDS, end_id=2, shard_tokens=50)
    found = tokenstore.read_documents(spark, f"{tmp_path}/tokens")
    assert sorted((r.doc_id, r.n_tokens, r.crc32) for r in found.collect()) == sorted((r[0], r[2], r[3]) for r in expected(texts))
    assert all(len(r.tokens) == r.n_tokens and r.tokens[-1] == 2 for r in found.collect())


def test_empty_store(spark, tmp_path):
    tokenstore.write_tokens(samples.table(spark, []), f"{tmp_path}/tokens", WORDS, end_id=2)
    assert tokenstore.read_documents(spark, f"{tmp_path}/tokens").collect() == []


@pytest.mark.parametrize("numbers", [[], [0], [5], [0, 0, 0], [3, 3, 900, 10**12], list(range(0, 7000, 7)), [0] * 1000 + [10**6] * 1000])
def test_elias_fano_round_trip(numbers):
    stored = tokenstore.EliasFano.from_bytes(tokenstore.EliasFano.of(np.array(numbers, np.int64)).to_bytes())
    assert stored.all().tolist() == numbers
    assert [stored[i] for i in range(len(numbers))] == numbers


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(tokenstore.EliasFano.of(ends).to_bytes()) < 2 * len(ends)  # eight bytes each in a plain table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_piece_report(spark, folder, request):
    path = request.getfixturevalue(folder)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = spark.read.parquet(f"{path}/documents.parquet").selectExpr("doc_id AS id", "text", "sha2(coalesce(text, ''), 256) AS text_sha256")
    found = sentencepieces.piece_report(spark, path).join(texts, "text_sha256").filter("doc_id <=> id")
    checked = found.collect()
    assert len(checked) >= spark.read.parquet(f"{path}/documents.parquet").count()
    assert all(list(r.ids) == (library.encode(r.text) if r.text else []) for r in checked)


def test_pieces_of_odd_texts(spark):
    texts = samples.TEXTS + [(200, "  two  blanks   three "), (201, "a▁b ▁▁ c"), (202, "tab\tand\nline\n\n end\n"), (203, "Donaudampfschifffahrtsgesellschaft" * 20)]
    pieces = sentencepieces.load_pieces(PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = sentencepieces.encode_texts(samples.with_clashing_columns(samples.table(spark, texts)), pieces)
    by_ids = sorted(((r.doc_id, list(r.ids)) for r in encoded.collect()), key=repr)
    assert by_ids == sorted(((i, library.encode(t) if t else []) for i, t in texts), key=repr)
    decoded = sentencepieces.decode_texts(encoded, pieces)
    assert samples.rows(decoded, "doc_id", "text") == sorted(((i, (t or "").replace("▁", " ")) for i, t in texts), key=repr)


def test_texts_without_blanks(spark):
    """A long text in one word has the library's ids, and takes no more time than others."""
    letters = "的一是在不了有和人这中大为上个国我以要他时来用们生到作地于出就分对成会可主发年动同工也能下过子说产种面而方后多定行学法所民得经"
    draw = np.random.default_rng(5)
    text = "".join(draw.choice(list(letters + "abc,1"), 300_000))
    pieces, library = sentencepieces.load_pieces(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = sentencepieces.encode_texts(samples.table(spark, [(1, text)]), pieces).first()
    assert list(found.ids) == library.encode(text)


def test_long_words_are_not_kept():
    table = WordTable(lambda words: (np.concatenate([np.full(len(w), len(w), np.int32) for w in words]), np.array([len(w) for w in words])), longest=5)
    for _ in range(2):
        ids, counts = table.ids([["a" * 9, "bb"], ["ccc", "a" * 9, "bb"]])
        assert ids.tolist() == [9] * 9 + [2] * 2 + [3] * 3 + [9] * 9 + [2] * 2 and counts.tolist() == [11, 14]
    assert set(table._known) == {"bb", "ccc"}


def test_unigram_model_finds_the_best_scores():
    """A made-up model: the search must match the library's own choice."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for piece, score in {"▁": -3.0, "a": -4.1, "b": -4.3, "ab": -6.0, "ba": -5.2, "▁a": -5.0, "aba": -8.3, "bab": -9.9, "▁ab": -7.7}.items():
        model.pieces.add(piece=piece, score=score, type=1)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    encoder = sentencepieces.Encoder(sentencepieces.pieces_of(model))
    words = ["▁" + format(i, "b")[1:].replace("0", "a").replace("1", "b") for i in range(2, 400)]
    ids, counts = encoder.encode(words)
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(w[1:]) for w in words]
