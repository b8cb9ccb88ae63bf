"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import pickle
import random

import numpy as np

from llm import samples
from wardrobe.llm import language


def longest_phrases(text: np.ndarray, sample: np.ndarray) -> int:
    """Phrases of a greedy parse, by plain substring search."""
    whole, count, start = bytes(sample), 1, 0
    for end in range(1, len(text) + 1):
        if bytes(text[start:end]) not in whole:
            count += 1
            start = end - 1 if bytes(text[end - 1:end]) in whole else end
    return count


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language.predicted_languages(spark, small_dir)
    judged = found.join(docs.select("doc_id", "lang"), "doc_id").filter("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert len(judged) > 20
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.9 * len(judged)
    assert found.count() == docs.count()
    assert found.filter("score < 0 OR score > 1 OR score IS NULL OR lang_pred IS NULL").count() == 0


def test_phrases_are_longest_matches():
    english, german = "the cat sat on the mat and the dog ran", "der hund lief und die katze saß auf der matte"
    raw = [language._bytes(text) for text in (english, german)]
    symbols = language._numbered(raw)
    learned = [symbols[text] for text in raw]
    model = language.Model(symbols, ["en", "de"], [language._automaton(s.tolist(), int(symbols.max()) + 1) for s in learned], np.ones(2))
    texts = ["the dog sat", "die katze lief", "xyz", "a", "the mat and die matte qq the", "東京"]
    counts = language.phrase_counts(texts, model)
    assert counts.tolist() == [[longest_phrases(language._squeezed(symbols[language._bytes(t)]), s) for s in learned] for t in texts]


def test_scripts_with_many_letters_and_few_texts(spark):
    """Three thousand letters of one script take no places from those of another."""
    draw = random.Random(2)
    thai, hebrew = "กขคงจฉชซญดตถทนบปผพฟมยรลวสหอ", "אבגדהוזחטיכלמנסעפצקרשת"
    invented = {"zh": lambda: "".join(chr(0x4E00 + int(3000 * draw.random() ** 2)) for _ in range(300)),
                "th": lambda: "".join(draw.choices(thai, k=200)), "he": lambda: " ".join("".join(draw.choices(hebrew, k=5)) for _ in range(40)),
                "en": lambda: " ".join(draw.choices("the a cat dog house over under runs sleeps green and not".split(), k=60))}
    rows = [(make(), name) for name, make in invented.items() for _ in range(200 if name == "zh" else 2)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(i, make()) for i, make in enumerate([*invented.values()] * 5)]
    found = language.identify(samples.table(spark, asked), model).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == [*invented] * 5


def test_odd_rows(spark):
    learned = spark.createDataFrame([("the quick brown fox jumps over the lazy dog", "en"), ("der schnelle braune Fuchs springt über den Hund", "de"),
                                     (None, "en"), ("no label", None)], "text string, lang string")
    found = language.identify(samples.with_clashing_columns(samples.odd(spark)), language.learn(learned))
    assert found.count() == len(samples.TEXTS)
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert all(by_id[i] == ("und", 0.0) for i in (4, 5, 6, 13))
    assert by_id[9][0] == "de"


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    found = language.identify(samples.odd(spark), language.learn(none))
    assert {r.lang_pred for r in found.collect()} == {"und"}
    assert language.identify(samples.table(spark, []), language.learn(none)).collect() == []


def test_model_sent_to_tasks_is_the_same():
    texts = [language._bytes(text) for text in ("the cat and the other cat", "kočka a jiná kočka", "")]
    symbols = language._numbered(texts)
    width = int(symbols.max()) + 1
    steps = [language._automaton(language._squeezed(symbols[s]).tolist(), width) for s in texts]
    sent = pickle.loads(pickle.dumps(language.Model(symbols, ["en", "cs", "none"], steps, np.ones(3))))
    assert all(a.dtype == b.dtype and (a == b).all() for a, b in zip(sent.steps, steps, strict=True))
    assert sent.languages == ["en", "cs", "none"]
