"""Runs found on a grammar against a search of every period, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm.periodic_runs import collapse_runs, find_runs
from quarry.llm.queries import repeating_runs


def every_run(words):
    """Maximal stretches of each period, the smallest period of each."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - p + 1):
            same = i + p < len(words) and words[i] == words[i + p]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + p - start >= max(6, 4 * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_all_runs_are_found():
    rng = random.Random(1)
    for _ in range(400):
        n, kinds = rng.randint(0, 90), rng.choice([1, 2, 2, 3, 5, 30])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.5:
            a, p = rng.randrange(n), rng.randint(1, 12)
            words = [words[i] if i < a else words[(a + (i - a) % p) % n] for i in range(n)]
        assert list(map(tuple, find_runs(np.array(words, np.int64)).tolist())) == every_run(words), words


def test_long_texts():
    assert find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]
    assert find_runs(np.arange(100_000) % 7).tolist() == [[0, 100_000, 7]]
    assert find_runs(np.tile(np.arange(20_000), 2)).tolist() == []


def test_documents(spark):
    rows = [(1, "a b " * 4 + "c"), (2, None), (3, " \n"), (4, "x y z"), (4, "x y " * 6), (None, "n\to\n" * 5), (7, "é " * 50_000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.kept_text) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 9, [(0, 8, 2)], "a b c"), (2, 0, [], ""), (3, 0, [], ""), (4, 3, [], "x y z"), (4, 6, [(0, 6, 1)], "x y"),
        (None, 10, [(0, 10, 2)], "n o"), (7, 50_000, [(0, 50_000, 1)], "é")], key=str)
    assert collapse_runs(docs.limit(0)).collect() == []
    best = {r.doc_id: r for r in repeating_runs(docs.where("doc_id < 3")).collect()}
    assert tuple(best[1])[1:6] == (1, 0, 8, 2, 4000) and tuple(best[2])[1:6] == (0, None, None, None, None)
