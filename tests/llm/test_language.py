"""Held-out accuracy of the language classifier on small made-up texts."""

from __future__ import annotations

import random

from quarry.llm.language import identify_languages, train_language_model

SYLLABLES = {"aa": ["the", "ing", "tion", "er", "and"], "bb": ["sch", "ung", "ein", "der", "ü"], "cc": ["eau", "é", "que", "oi", "les"]}


def rows(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(3, 40))]
        yield seed * 10_000 + i, " ".join(words), lang


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(1, None, "aa"), (2, "12 !", "bb"), (3, "the", None), (None, "the and", "aa"), (5, "", "cc")]
    model = train_language_model(spark.createDataFrame([*rows(1, 300), *odd], schema), rows=120, landmarks=30)
    test = list(rows(2, 300))
    table = spark.createDataFrame([*test, (7, None, "aa"), (8, "12 345!", "aa"), (9, "the and " * 20_000, None), (None, "the and", None)], schema)
    got = {r.doc_id: r for r in identify_languages(table, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in test) >= 0.98 * len(test)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [(got[i].lang_pred, got[i].has_letters) for i in (7, 8, 9)] == [("und", False), ("und", False), ("aa", True)]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "the", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert model is None
    assert [tuple(r) for r in identify_languages(docs, model).collect()] == [(1, "und", 0.0, True)]
    assert identify_languages(docs.limit(0), model).collect() == []
