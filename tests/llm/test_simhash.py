"""SimHash classes against all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from quarry.llm import simhash
from quarry.llm.components import connected_components


def slow_fingerprint(text, k):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    pieces = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_classes(rows, radius):
    prints = [slow_fingerprint(t, 3) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]
    return sorted(((r[0], f"{p:016x}", c) for r, p, c in zip(rows, prints, least)), key=repr)


@pytest.mark.parametrize("family", range(4))
def test_every_close_pair_shares_a_table(family):
    masks = simhash.covering_masks(3, family)
    assert len(masks) == 15 and all(25 < int(m).bit_count() < 45 for m in masks)
    rng = random.Random(family)
    for _ in range(2_000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
        assert any(int(m) & difference == 0 for m in masks)


def test_large_groups_lose_no_chain(monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED_GROUP", 20)
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 2**63, 8)[:, None] ^ (np.int64(1) << rng.integers(0, 9, (8, 60))) ^ (np.int64(1) << rng.integers(30, 39, (8, 60)))
    prints = np.unique(bits.ravel()).view(np.uint64)

    def classes(links):
        group = {int(p): int(p) for p in prints}
        for a, b in links:
            old, new = group[int(a)], group[int(b)]
            group = {k: new if v == old else v for k, v in group.items()}
        return {frozenset(k for k in group if group[k] == v) for v in group.values()}

    found = [(x, y) for a, b in simhash.links_within(prints, 3) for x, y in zip(a, b)]
    assert all(int(x ^ y).bit_count() <= 3 for x, y in found)
    assert classes(found) == classes((x, y) for x in prints for y in prints if int(x ^ y).bit_count() <= 3)


def test_equals_all_pairs(spark):
    rng = random.Random(1)
    text = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(300)]
    rows = []
    for doc in range(80):
        words = list(text) if doc % 2 else [rng.choice("qwertyuiop") for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 4)):
            if words:
                words[rng.randrange(len(words))] = rng.choice(["X", "é", "zz"])
        rows.append((100 - doc, " ".join(words), "x"))
    rows += [rows[3], (3, rows[4][1].upper(), None), (None, rows[5][1], None), (200, None, "x"), (201, " \n", "x"), (4, "one two", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    assert sorted(map(tuple, got), key=repr) == slow_classes(rows, 3)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("(id * 7) % 201 a", "((id + 1) * 7) % 201 b")
    assert {r.component for r in connected_components(links).collect()} == {0}
