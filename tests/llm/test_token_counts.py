"""Token counts against a unigram tokenizer over the same pieces and scores."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, models

from quarry.llm.token_counts import UnigramCounter, count_tokens, load_counter

TEXTS = ["", " ", "a", "Hello  world, hello", "x   ", "日本語 𝄞 text", "a▁b", "\n\t1234567890 the there therefore" * 3, "é" * 40]


def exact_count(tokenizer, text):
    return len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0


def test_ties_go_to_the_piece_that_starts_first():
    """Scores of few distinct values make most segmentations tie."""
    rng = random.Random(6)
    letters = "▁abc"
    for byte_fallback in (False, True):
        pieces = {"▁": -1.0, "a": -2.0} | {rng.choice(letters) + "".join(rng.choice("abc") for _ in range(rng.randint(0, 3))): -float(rng.randint(1, 3))
                                          for _ in range(25)}
        bytes_ = [(f"<0x{b:02X}>", 0.0) for b in range(256)] if byte_fallback else []
        exact = Tokenizer(models.Unigram([("<unk>", 0.0), *bytes_, *pieces.items()], 0, byte_fallback))
        counter = UnigramCounter(list(pieces.items()), byte_fallback)
        for _ in range(400):
            text = "".join(rng.choice("aabbcc ") for _ in range(rng.randint(1, 12)))
            assert counter.count(text)[1] == exact_count(exact, text), (text, pieces)


def test_unknown_characters_in_a_row_are_one_token():
    counter = UnigramCounter([("▁", -1.0), ("a", -2.0)], False)
    assert [counter.count(text)[1] for text in ("ccc", "cac", "a cc c", "")] == [2, 4, 6, 0]


def test_piece_across_words_is_refused():
    with pytest.raises(ValueError):
        UnigramCounter([("a▁b", -1.0)], False)


def test_vocabulary_file(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    path = os.path.join(folder, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    exact = Tokenizer(models.Unigram([(model.id_to_piece(i), model.get_score(i)) for i in range(32_000)], 0, True))
    assert [load_counter(path).count(t)[1] for t in TEXTS] == [exact_count(exact, t) for t in TEXTS]
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, None), (1, " ", "x"), (50, "word " * 20_000, "x")]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), path).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got if r.doc_id is not None) == sorted(
        (i, exact_count(exact, t)) for i, t, _ in rows if i is not None)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
