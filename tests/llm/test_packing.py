"""Packing against exhaustive search on small inputs, and an exact round trip through the tokenizer."""

from __future__ import annotations

import os
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import best_fit, byte_encoding, fewest_possible, pack, pack_documents, packed_sequences


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def fewest(lengths, capacity):
    """Fewest bins by trying every place for every piece."""
    lengths = sorted(lengths, reverse=True)

    def fits(i, rooms):
        return i == len(lengths) or any(
            fits(i + 1, sorted([*rooms[:b], r - lengths[i], *rooms[b + 1:]]))
            for b, r in enumerate(rooms) if r >= lengths[i] and r not in rooms[:b])
    return next(n for n in range(len(lengths) + 1) if fits(0, [capacity] * n))


def test_small_cases_are_optimal():
    rng = random.Random(3)
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        bins = pack(lengths, 20)
        assert sorted(x for b in bins for x in b) == sorted(lengths) and all(sum(b) <= 20 for b in bins)
        assert len(bins) == fewest(lengths, 20)
        assert not lengths or len(bins) >= fewest_possible(lengths, 20)
    hard = [[6, 6, 4, 4, 4, 4, 2], [7, 6, 5, 5, 4, 3], [8, 7, 6, 5, 4, 3, 3, 2, 2]]
    for lengths in hard:
        assert len(pack(lengths, 10)) == fewest(lengths, 10)


def test_fillings_may_skip_the_largest_piece_that_fits():
    assert sorted(pack([15, 13, 10, 7, 7, 4, 4], 30)) == [[13, 10, 7], [15, 7, 4, 4]]


def test_large_group_is_close_to_the_bound():
    rng = random.Random(1)
    for most in (2048, 1200, 500):
        lengths = [rng.randint(1, most) for _ in range(16_000)]
        bins = pack(lengths, 2048)
        assert sorted(x for b in bins for x in b) == sorted(lengths) and max(map(sum, bins)) <= 2048
        assert len(bins) <= min(len(best_fit(lengths, 2048)), 1.002 * fewest_possible(lengths, 2048) + 1)


def test_encoding_equals_tokenizer(tokenizer_path):
    texts = ["", " ", "it's  we'll\n\n x", "<|endoftext|>!", "日本 é 　 ½ 12a", "a" * 5000, " " * 100_000 + "x", "\t \r\n", "'S 'Re"]
    exact = Tokenizer.from_file(tokenizer_path)
    exact.encode_special_tokens = True
    for text in texts:
        assert byte_encoding(tokenizer_path).encode_ordinary(text) == exact.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tokenizer_path):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["the", "cat", "dürfen", "42"]) for _ in range(rng.randint(0, 90))), "x") for i in range(70)]
    rows += [(100, None, "x"), (101, "word " * 1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    placement = pack_documents(docs, tokenizer_path, 64, 40)
    places = sorted(placement.collect(), key=lambda r: (r.sequence_id, r.offset))
    for _, pieces in groupby(places, key=lambda r: r.sequence_id):
        at = 0
        for p in pieces:
            assert p.offset == at
            at += p.length
        assert at <= 64
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, placement, tokenizer_path).collect()}
    exact = Tokenizer.from_file(tokenizer_path)
    for doc, text, _ in rows:
        own = sorted((p for p in places if p.doc_id == doc), key=lambda p: p.piece)
        ids = [sequences[p.sequence_id][p.offset:p.offset + p.length] for p in own]
        assert sum(ids, []) == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.ids_crc32 for p in own] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]
        assert all(p.length == 64 for p in own[1:]) and [p.piece for p in own] == list(range(len(own)))


def test_odd_tables(spark, tokenizer_path):
    docs = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id long, text string")
    assert [(r.doc_id, r.length) for r in pack_documents(docs, tokenizer_path).orderBy("doc_id").collect()] == [(None, 1), (1, 2), (1, 2)]
    assert pack_documents(docs.limit(0), tokenizer_path).collect() == []


def test_search_without_a_limit_finds_the_fewest():
    lengths = [15, 13, 10, 7, 7, 4, 4]
    assert len(pack(lengths, 30, None)) == 2 and len(pack(lengths, 30, 0)) <= 3
