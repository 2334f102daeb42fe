"""Toxicity of texts by compression distance.

One Zstandard dictionary holds the words of ordinary texts, another those that toxic
texts favour. A window is a word with the spaces around it; its two compressed lengths
tell which dictionary knows it. The share of toxic texts among those with a given pair of
lengths, measured on texts that the dictionaries have not seen, turns lengths into scores.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of the training sample: labelled rows, and characters of a sampled text.
SAMPLE_ROWS, SAMPLE_CHARACTERS = 8_000, 20_000
# Words of the ordinary dictionary, and of the toxic one.
ORDINARY_WORDS, TOXIC_WORDS = 5_000, 5_000
# A word is toxic if so many toxic texts hold it, such a share of them, and so many times the share of ordinary texts that do.
TOXIC_TEXTS, TOXIC_SHARE, TOXIC_RATIO = 3, 0.01, 40
# Average texts added to each pair of lengths, so that rare pairs tell little.
SMOOTHING = 10
# Words whose score a task remembers, and the longest of them.
CACHED_WORDS, CACHED_LENGTH = 200_000, 64

# Each byte of a word is spelt as two, far apart for neighbouring letters: a word that a
# dictionary lacks then costs many bytes more than one it holds, however short the word.
_SPELT = [hashlib.blake2b(bytes([b]), digest_size=2).digest() for b in range(256)]
# ASCII letters and all bytes of other characters make words.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str) -> set[bytes]:
    """Distinct lower-cased words of a text."""
    return set(text.lower().encode(errors="replace").translate(_LETTERS).split())


def spelt(word: bytes) -> bytes:
    """A word with the spaces around it, as the dictionaries hold it."""
    return b"".join(map(_SPELT.__getitem__, b" " + word + b" "))


def dictionary(ranked: list[bytes]) -> bytes:
    """Content of a dictionary; the most telling words come last, where references to them are shortest."""
    return b"".join(map(spelt, reversed(ranked)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compresses single words, without frame headers; the search tables are small, since they are reset for each."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=14, chain_log=15, search_log=5, min_match=4, strategy=zstandard.STRATEGY_LAZY2,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0)
    held = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


@dataclass
class ToxicityModel:
    """Both dictionaries, the score of each pair of compressed lengths, and that of texts without words."""
    ordinary: bytes
    toxic: bytes
    scores: dict[tuple[int, int], float] = field(default_factory=dict)
    base: float = 0.0


class WordScores(dict):
    """Score by word; words are compressed when first asked for."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model, self.pair = model, [_compressor(model.ordinary), _compressor(model.toxic)]

    def lengths(self, word: bytes) -> tuple[int, int]:
        """Compressed lengths of a word under the ordinary and the toxic dictionary."""
        window = spelt(word)
        return len(self.pair[0].compress(window)), len(self.pair[1].compress(window))

    def __missing__(self, word: bytes) -> float:
        found = self.model.scores.get(self.lengths(word), 0.0)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def score(self, text: str) -> float:
        """The highest score among a text's words."""
        return max(map(self.__getitem__, words(text)), default=self.model.base)


def _dictionaries(texts: Iterable[tuple[set[bytes], int]]) -> ToxicityModel:
    """Dictionaries of the words that ordinary texts hold most, and of those that toxic texts favour."""
    held, n = (Counter(), Counter()), [0, 0]
    for own, toxic in texts:
        held[toxic].update(own)
        n[toxic] += 1
    ordinary, toxic = held
    favoured = {w: c for w, c in toxic.items() if c >= max(TOXIC_TEXTS, TOXIC_SHARE * n[1])
                and (c + 0.5) * (n[0] + 1) > TOXIC_RATIO * (ordinary[w] + 0.5) * (n[1] + 1)}
    most = lambda counts, k: sorted(counts, key=lambda w: (-counts[w], w))[:k]
    return ToxicityModel(dictionary(most(ordinary, ORDINARY_WORDS)), dictionary(most(favoured, TOXIC_WORDS)))


def calibrated(found: list[tuple[float, int]]) -> dict[float, float]:
    """For each value, the share of ones among its neighbours, never falling as values rise (pooled adjacent violators)."""
    pools: list[tuple[int, int, list[float]]] = []  # ones, rows, values
    for value, group in groupby(sorted(found), key=lambda f: f[0]):
        ones = [label for _, label in group]
        pools.append((sum(ones), len(ones), [value]))
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            (a, n, low), (b, m, high) = pools[-2:]
            pools[-2:] = [(a + b, n + m, low + high)]
    return {value: ones / n for ones, n, values in pools for value in values}


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit on texts labelled 0 or 1. Each half is measured by the other half's dictionaries to calibrate the lengths.

    Pairs of lengths are ranked by the share of toxic texts among those that hold them; the score of
    a pair is the share of toxic texts among those whose highest pair it is.
    """
    rows = [(words(text), label) for text, label in dict(zip(texts, labels)).items()]  # copies count once
    model, seen, measured = _dictionaries(rows), (Counter(), Counter()), []
    model.base = base = sum(label for _, label in rows) / max(1, len(rows))
    for half in (0, 1):
        lengths = WordScores(_dictionaries(rows[half::2])).lengths
        known: dict[bytes, tuple[int, int]] = {}
        for own, toxic in rows[1 - half::2]:
            known.update((w, lengths(w)) for w in own if w not in known)
            measured.append(({known[w] for w in own}, toxic))
            seen[toxic].update(measured[-1][0])
    share = {p: (seen[1][p] + SMOOTHING * base) / (seen[0][p] + seen[1][p] + SMOOTHING) for p in seen[0] | seen[1]}
    score = calibrated([(max(map(share.get, pairs), default=base), toxic) for pairs, toxic in measured])
    floor = min(score.values(), default=base)
    model.scores = {p: max((s for v, s in score.items() if v <= value), default=floor) for p, value in share.items()}
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
                         characters: int = SAMPLE_CHARACTERS) -> ToxicityModel:
    """Fit on at most ``rows`` documents that ``labels`` marks as toxic (1) or not (0).

    Texts longer than ``characters`` are not sampled, nor are rows without text, id or label. Rows
    are picked by a hash of ``doc_id``, so the same tables give the same model. Without any, every
    text scores 0. Of several labels of a document the highest counts.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    usable = docs.where(F.length("text") <= characters).select("doc_id", "text")
    # Picked by id first, so that no text is moved but those of the sample.
    picked = (marked.join(usable.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect())
    if not picked:
        return ToxicityModel(b"", b"")
    chosen = docs.sparkSession.createDataFrame(picked, "doc_id long, toxic int")
    sample = usable.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    sample.sort(key=lambda r: hashlib.blake2b(str(r["doc_id"]).encode()).digest())
    return fit([r["text"] for r in sample], [r["toxic"] for r in sample])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` from 0 to 1 of every document's whole text: the higher, the likelier it is toxic.

    Null and empty texts, and texts without letters, get the share of toxic texts in training. Only
    ``doc_id`` and ``text`` are read; one row per input row, repeated ones included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in batches:
            scores = [known.score(t or "") for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
