"""Passage removal against a brute-force search over all windows of small made-up texts."""

from __future__ import annotations

import random

import pytest

from quarry.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, runs string"


def brute_force(rows, window):
    starts = {}
    for doc, text, _ in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            starts.setdefault(tuple(words[i:i + window]), set()).add(doc)
    out = []
    for doc, text, _ in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and any(d is not None and d < doc for d in starts[tuple(words[i:i + window])]):
                gone |= set(range(i, i + window))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "dd", "e", "f"])
    shared = [[word() for _ in range(rng.randint(8, 40))] for _ in range(4)]
    rows = []
    for doc in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(shared)[rng.randint(0, 5):] if rng.random() < .6 else [word() for _ in range(9)]
        rows.append((doc, rng.choice([" ", "\t", "\n "]).join(words), "x"))
    rows += [rows[3], (7, rows[9][1], "x"), (None, rows[5][1], None), (70, None, None), (71, "", None), (72, "a " * 3000, "y")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("subtree", [2_000, 2])
def test_equals_brute_force(spark, subtree):
    """With two contexts to a subtree, crowded anchors are split by longer prefixes, up to the whole window."""
    rows = made_up_rows(subtree)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 10, 4, subtree).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, 10)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
