"""Held-out accuracy of the toxicity score on texts and labels made up for the test."""

from __future__ import annotations

import random

from quarry.llm.toxicity import calibrated, score_toxicity, train_toxicity_model

SYLLABLES = ["the", "ing", "tion", "er", "and", "re", "on", "at", "en", "ly"]
INSULTS = ["blockhead", "nitwit", "dunce"]


def rows(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(5, 80))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS).upper() + "!!"
        yield seed * 10_000 + i, " ".join(words), toxic


def test_held_out_accuracy(spark):
    train, test = list(rows(1, 800)), list(rows(2, 400))
    odd = [(1, None), (None, "the"), (5, ""), (6, "12 !"), (7, "the " * 50_000 + "dunce"), (7, "the")]
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in train] + [(i, t, "clash") for i, t in odd], schema)
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(1, 1), (None, 1), (5, None), (99, 1)], "doc_id long, toxic int")
    model = train_toxicity_model(docs, labels)
    table = spark.createDataFrame([(i, t, "clash") for i, t, _ in test] + [(i, t, "clash") for i, t in odd], schema)
    got = score_toxicity(table, model).collect()
    assert len(got) == len(test) + len(odd) and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    assert sum((score[i] >= 0.3) == y for i, _, y in test) >= 0.97 * len(test)
    assert max(r.score for r in got if r.doc_id == 7) >= 0.3 and score[1] == score[5] == score[6] == model.base


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "the dunce"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, train_toxicity_model(docs, none)).collect()] == [0.0, 0.0]


def test_calibration_never_falls():
    assert calibrated([(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1), (4.0, 1)]) == {1.0: 0.0, 2.0: 0.5, 3.0: 0.5, 4.0: 1.0}
