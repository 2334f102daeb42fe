"""Benchmark passages in documents, found by winnowing.

Of all short word runs in a window, the one with the smallest code is kept as
fingerprint, in benchmark items and documents alike. Equal windows keep equal runs, so
every shared window shows up as a shared fingerprint; around each such hit the windows
themselves are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import plain_words, sliding_argmin, window_codes, word_codes
from quarry.session import materialize

# Bytes of benchmark text that are indexed and sent to all tasks at a time; larger benchmarks take several passes.
BLOCK_BYTES = 8_000_000
RUN_WORDS = 5


def selected(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and codes of the fingerprints of a text's words."""
    runs = window_codes(codes, RUN_WORDS)
    at = sliding_argmin(runs, window - RUN_WORDS + 1)
    at = at[np.flatnonzero(np.r_[True, at[1:] != at[:-1]])] if len(at) else at
    return at, runs[at]


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class BenchmarkIndex:
    """Fingerprints and windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window, self.names = window, sorted({name for name, _ in items if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        prints, windows = [], defaultdict(list)
        for name, text in items:
            codes = word_codes(plain_words(text))
            if len(codes):
                length = min(window, len(codes))  # an item shorter than a window is a window itself
                own = np.unique(window_codes(codes, length))
                windows[length].append((own, np.full(len(own), number.get(name, -1))))
                prints.append(selected(codes, window)[1])
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64)
        self.windows = {}
        for length, parts in windows.items():
            codes, owners = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((owners, codes))
            self.windows[length] = codes[order], owners[order]

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Which words lie in an occurring window, and the names of the items with one."""
        edges, owners = np.zeros(len(codes) + 1, np.int64), set()
        for length, (known, owner) in self.windows.items():
            starts = self._candidates(codes) if length == self.window else np.arange(max(0, len(codes) - length + 1))
            if not len(starts):
                continue
            own = window_codes(codes, length)[starts]
            hit = _within(own, known)
            np.add.at(edges, starts[hit], 1)
            np.add.at(edges, starts[hit] + length, -1)
            shared = np.unique(own[hit])
            for a, b in zip(np.searchsorted(known, shared), np.searchsorted(known, shared, "right")):
                owners.update(owner[a:b].tolist())
        return np.cumsum(edges[:-1]) > 0, sorted(self.names[i] for i in owners if i >= 0)

    def _candidates(self, codes: np.ndarray) -> np.ndarray:
        """Starts of all windows around the fingerprints that items share."""
        at, prints = selected(codes, self.window)
        if not len(at) or not len(self.prints):
            return at[:0]
        at = at[_within(prints, self.prints)]
        around = np.unique(at[:, None] - np.arange(self.window - RUN_WORDS + 1)[None, :])
        return around[(around >= 0) & (around <= len(codes) - self.window)]


_RANGES = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
_COLUMNS = "doc_id long, n_words long, hits array<struct<from: int, to: int>>, items array<string>"


def _mark(index: BenchmarkIndex, more: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, items = [], [], []
            for text, old_hits, old_items in zip(*(batch[c].to_pylist() for c in ("text", "hits", "items"))):
                codes = word_codes(plain_words(text or b""))
                covered, names = index.find(codes)
                for r in old_hits:
                    covered[r["from"]:r["to"]] = True
                turns = np.flatnonzero(np.diff(np.r_[False, covered, False])).tolist()
                counts.append(len(codes))
                hits.append([{"from": a, "to": b} for a, b in zip(turns[::2], turns[1::2])])
                items.append(sorted({*names, *old_items}))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hits, _RANGES), pa.array(items, pa.list_(pa.string()))]
            names = ["doc_id", "n_words", "hits", "items"]
            yield pa.record_batch([*columns, batch["text"]] if more else columns, [*names, "text"] if more else names)
    return run


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of every document that lie in ``window`` consecutive words of a benchmark item.

    Words are lower-cased runs of letters, digits and non-ASCII characters. An item
    with fewer words is one window. Returns ``doc_id``, ``n_words``, ``hits`` (word ranges,
    end exclusive) and ``items`` (sorted item ids as strings), one row per document row.
    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the benchmark. Null texts have no words;
    items without id mark words but are not listed.

    The benchmark is indexed in blocks of about ``block_bytes``; each is one pass over the documents.
    """
    if window < RUN_WORDS:
        raise ValueError(f"a window needs at least {RUN_WORDS} words")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item"),
                                                       F.col("text").cast("binary").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / block_bytes))
    state = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        F.array().cast("array<struct<from: int, to: int>>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        more = block < blocks - 1
        state = state.mapInArrow(_mark(BenchmarkIndex([(r["item"], bytes(r["text"])) for r in mine], window), more),
                                 _COLUMNS + ", text binary" * more)
        state = materialize(state, "benchmark-pass") if more else state
    return state
