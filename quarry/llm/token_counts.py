"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word; dynamic programming
carries the best score and its number of pieces to each position. As in the tokenizer
itself, of equal scores the one whose last piece starts first wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

# What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0
# Distinct words remembered by a task, and the longest of them.
CACHED_WORDS, CACHED_LENGTH = 200_000, 64
SPACE = "▁"


class UnigramCounter(dict):
    """Best score and number of pieces by word; words are solved when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool):
        super().__init__()
        self.automaton, self.bytes = ahocorasick.Automaton(), byte_fallback
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"the piece {piece!r} crosses words, which are scored one by one")
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def solve(self, word: str) -> tuple[float, int]:
        scores, counts = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        known, after_unknown = [False] * len(word), [False] * (len(word) + 1)
        at = 0  # positions up to here are final

        def close(end: int) -> None:
            """Let unknown characters reach the positions before ``end``."""
            nonlocal at
            while at < end:
                if not known[at] and scores[at] + self.unknown > scores[at + 1]:
                    # Unknown characters in a row make one token.
                    cost = len(word[at].encode(errors="replace")) if self.bytes else not after_unknown[at]
                    scores[at + 1], counts[at + 1] = scores[at] + self.unknown, counts[at] + cost
                    after_unknown[at + 1] = True
                at += 1

        for last, (length, score) in self.automaton.iter(word):
            if last > at:
                close(last)
            start, end = last + 1 - length, last + 1
            known[last] |= length == 1
            if scores[start] + score > scores[end]:
                scores[end], counts[end], after_unknown[end] = scores[start] + score, counts[start] + 1, False
        close(len(word))
        return scores[-1], counts[-1]

    def __missing__(self, word: str) -> tuple[float, int]:
        found = self.solve(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def count(self, text: str) -> tuple[float, int]:
        """Best score and number of pieces of a text, which gets a leading space as in the tokenizer."""
        if not text:
            return 0.0, 0
        score, n = 0.0, 0
        for word in words(text):
            best = self[word]
            score, n = score + best[0], n + best[1]
        return score, n


def words(text: str) -> Iterator[str]:
    """Runs of spaces, each with the characters up to the next."""
    spaces = 1
    for part in text.replace(SPACE, " ").split(" "):
        if part:
            yield SPACE * spaces + part
            spaces = 0
        spaces += 1
    if spaces > 1:
        yield SPACE * (spaces - 1)


@lru_cache(maxsize=2)
def load_counter(path: str) -> UnigramCounter:
    """Pieces and scores of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    text = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return UnigramCounter([(model.id_to_piece(i), model.get_score(i)) for i in text], any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``n_tokens`` and the best ``score`` of every document's whole text under the unigram pieces of ``model``.

    ``model`` is the path of a sentencepiece file, readable on every machine. Characters in a row that no
    piece covers count as one token, or as their bytes if the vocabulary has byte pieces. Only
    ``doc_id`` and ``text`` are read; one row per input row; null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model)
        for batch in batches:
            found = [counter.count(t or "") for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([n for _, n in found], pa.int64()),
                                   pa.array([s for s, _ in found], pa.float64())], ["doc_id", "n_tokens", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, score double")
