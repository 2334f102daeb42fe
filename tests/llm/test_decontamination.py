"""Benchmark overlap against a search for every window, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm.decontamination import find_benchmark_text


def plain_search(docs, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc, text, *_ in docs:
        words, hit, found = split(text), set(), set()
        for item, sought, *_ in items:
            own = split(sought)
            k = min(window, len(own))
            for i in range(len(own) - k + 1) if own else ():
                for j in range(len(words) - k + 1):
                    if words[j:j + k] == own[i:i + k]:
                        hit |= set(range(j, j + k))
                        found |= {str(item)} - {"None"}
        out.append((doc, len(words), sorted(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [8_000_000, 200])
def test_equals_plain_search(spark, block_bytes):
    rng = random.Random(8)
    word = lambda: rng.choice(["A", "b", "c", "été", "d9"])
    items = [(i, " ".join(word() for _ in range(rng.choice([2, 5, 8, 12, 30]))), "x") for i in range(25)]
    docs = []
    for i in range(120):
        part = rng.choice(items)[1].split()
        start = rng.randrange(len(part))
        docs.append((i, rng.choice([" ", "-", "\n"]).join([word() for _ in range(9)] + part[start:start + 14] + [word()]), "x"))
    items += [(30, None, None), (31, " - ", "x"), (3, items[3][1], "x"), (None, items[4][1], "x"), (32, items[4][1].upper(), "x")]
    docs += [(200, None, None), (201, "", "x"), docs[4], (None, docs[5][1], "x"), (202, "zz " * 5_000 + docs[6][1], "x")]
    got = find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string, hits string"),
                              spark.createDataFrame(items, "item_id long, text string, items string"), 8, block_bytes).collect()
    marked = [(r.doc_id, r.n_words, [i for h in r.hits for i in range(h["from"], h["to"])], r.items) for r in got]
    assert sorted(marked, key=repr) == plain_search(docs, items, 8)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_text(docs, items).collect()] == [(1, 3, [], [])]
    assert find_benchmark_text(docs.limit(0), items).collect() == []
