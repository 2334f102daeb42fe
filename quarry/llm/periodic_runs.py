"""Stretches of text that repeat one sequence of words again and again.

Re-Pair turns the word numbers of a text into a grammar: pairs of symbols that occur
again are replaced by a new symbol, the most frequent first. Every run crosses the
boundary between the two halves of some symbol. It is searched there once per symbol,
carried over to all places that the symbol stands for, and merged with what other
symbols hold of the same run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A run repeats its period so often, and has so many words at least.
REPEATS, WORDS = 4, 6
# Words of texts whose grammars are made together; a longer text is taken alone.
_CHUNK = 250_000
_NO_RUNS = np.zeros((0, 3), np.int64)


@dataclass
class Symbols:
    """Symbols that stand for a boundary and the text around it: from ``low`` over ``middle`` to ``high``.

    ``rule`` and ``place`` list all places at which each of them starts.
    """
    low: np.ndarray
    middle: np.ndarray
    high: np.ndarray
    rule: np.ndarray
    place: np.ndarray


def re_pair(words: np.ndarray) -> Iterator[Symbols]:
    """Replace repeated pairs until none is left; yields the new symbols of every round, then those that join what remains.

    A round replaces each pair that is more frequent than the pairs it overlaps.
    """
    symbols, start = words.astype(np.int64), np.arange(len(words) + 1)
    live, fresh = np.ones(max(0, len(words) - 1), bool), int(words.max(initial=0)) + 1
    chance = np.random.default_rng(0)  # orders equally frequent pairs, so that few of them wait for their neighbours
    while live.any():
        at = np.flatnonzero(live)
        pair, kind, count = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
        again = count[kind] > 1  # a pair that occurs once never occurs more often
        live[at[~again]] = False
        at, kind = at[again], kind[again]
        weight = np.zeros(len(symbols) + 1, np.int64)
        weight[at + 1] = count[kind] * len(pair) + chance.permutation(len(pair))[kind]
        best = (weight[at + 1] >= weight[at]) & (weight[at + 1] >= weight[at + 2])
        at, kind = at[best], kind[best]
        if not len(at):
            break
        # Neighbours can only be equal pairs of one repeated symbol: every second one is taken.
        opens = np.concatenate([[True], np.diff(at) > 1])
        taken = (at - at[opens][np.cumsum(opens) - 1]) % 2 == 0
        at, kind = at[taken], kind[taken]
        _, first, rule = np.unique(kind, return_index=True, return_inverse=True)
        one = at[first]
        yield Symbols(start[one], start[one + 1], start[one + 2], rule, start[at])
        symbols[at] = fresh + rule
        fresh += len(first)
        live[at[at > 0] - 1] = True
        live[at[at + 1 < len(live)] + 1] = True
        live, symbols, start = np.delete(live, at), np.delete(symbols, at + 1), np.delete(start, at + 1)
    yield from _joined(start)


def _joined(start: np.ndarray) -> Iterator[Symbols]:
    """Halve the remaining symbols again and again: each boundary between them is the middle of one part."""
    low, high = np.array([0]), np.array([len(start) - 1])
    while len(low):
        wide = (high - low > 1) & (start[high] - start[low] >= WORDS)
        low, high = low[wide], high[wide]
        middle = (low + high) // 2
        yield Symbols(start[low], start[middle], start[high], np.arange(len(low)), start[low])
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading elements that both arrays share."""
    at, step, n = 0, 32, min(len(a), len(b))
    while at < n:
        differ = a[at:at + step][:n - at] != b[at:at + step][:n - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def _candidates(words: np.ndarray, found: Symbols) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Periods that a run over each boundary may have, by symbol and by the side that holds two periods of it."""
    room = (found.high - found.low) // REPEATS
    for right in (True, False):
        side = found.high - found.middle if right else found.middle - found.low
        n = np.minimum(room, side // 2)
        node = np.repeat(np.arange(len(n)), n)
        period = np.arange(len(node)) - np.repeat(np.cumsum(n) - n, n) + 1
        # Words a period apart are compared at the boundary first, then at the far end.
        near = (0, -1, 1) if right else (0, -1, -2)
        for offset in (*near, None):
            if offset is None:
                offset = period - 1 if right else -period
            at = found.middle[node] + offset - (0 if right else period)
            same = words[at] == words[np.minimum(at + period, len(words) - 1)]
            node, period = node[same], period[same]
        edges = np.flatnonzero(np.diff(node, prepend=-1))
        for a, b in zip(edges, [*edges[1:], len(node)]):
            yield int(node[a]), right, period[a:b]


def crossing_runs(words: np.ndarray, found: Symbols) -> dict[int, set[tuple[int, int, int]]]:
    """Runs over the boundary of each symbol, within it, as (start, end, period) from its start."""
    runs: dict[int, set[tuple[int, int, int]]] = {}
    for node, right, periods in _candidates(words, found):
        low, middle, high = (int(x[node]) for x in (found.low, found.middle, found.high))
        text, own = words[low:high], runs.setdefault(node, set())
        while len(periods):
            p, periods = int(periods[0]), periods[1:]
            at = middle - low - (0 if right else p)
            end = at + p + _common(text[at:], text[at + p:])
            start = at - _common(text[:at][::-1], text[:at + p][::-1])
            if end - start >= max(WORDS, REPEATS * p) and start < middle - low < end:
                own.add((start, end, p))
                # Multiples of a period that fit in its run give the same run.
                reach = end - (middle - low) if right else middle - low - start
                periods = periods[(periods % p > 0) | (2 * periods > reach)]
    return {node: own for node, own in runs.items() if own}


def merged(runs: np.ndarray) -> np.ndarray:
    """Whole runs from parts of them: rows of start, end and period, by start, then period."""
    if not len(runs):
        return _NO_RUNS
    start, end, period = runs[np.lexsort((runs[:, 0], runs[:, 2]))].T
    shift = period * (end.max() + 1)
    reach = np.maximum.accumulate(end + shift)
    # Runs of one period share fewer words than the period, parts of one run share more.
    first = np.flatnonzero(np.concatenate([[True], (start + shift)[1:] > reach[:-1] - period[1:]]))
    whole = np.stack([start[first], np.maximum.reduceat(end, first), period[first]], axis=1)
    whole = whole[np.lexsort((whole[:, 2], whole[:, 1], whole[:, 0]))]
    smallest = np.concatenate([[True], (np.diff(whole[:, :2], axis=0) != 0).any(axis=1)])
    whole = whole[smallest]
    return whole[np.lexsort((whole[:, 2], whole[:, 0]))]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers: rows of start, end and period."""
    found = [_NO_RUNS]
    for symbols in re_pair(words):
        for node, own in crossing_runs(words, symbols).items():
            places = symbols.place[symbols.rule == node]
            for start, end, period in own:
                found.append(np.stack([places + start, places + end, np.full(len(places), period)], axis=1))
    return merged(np.concatenate(found))


def _collapse(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Runs of each text, and its words without the repeats."""
    ids, bounds = [], [0]
    for words in texts:  # numbers of one text never occur in another, so no run or pair spans two
        last = dict(zip(words, range(bounds[-1], bounds[-1] + len(words))))
        ids.extend(map(last.__getitem__, words))
        bounds.append(len(ids))
    runs = find_runs(np.array(ids, np.int64))
    repeats = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    split = np.searchsorted(runs[:, 0], bounds)
    for i, words in enumerate(texts):
        own = runs[split[i]:split[i + 1]] - [bounds[i], bounds[i], 0]
        yield own, words if not len(own) else [w for w, k in zip(words, kept[bounds[i]:]) if k]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch["doc_id"], batch["text"].cast(pa.binary())
        at = 0
        while at < len(texts):
            chunk, size = [], 0
            while at + len(chunk) < len(texts) and size < _CHUNK:
                chunk.append((texts[at + len(chunk)].as_py() or b"").split())
                size += len(chunk[-1])
            found = list(_collapse(chunk))
            runs = [[{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()] for own, _ in found]
            yield pa.record_batch([ids.slice(at, len(chunk)), pa.array(map(len, chunk), pa.int64()), pa.array(runs, _RUNS),
                                   pa.array([b" ".join(kept) for _, kept in found], pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "runs", "kept_text"])
            at += len(chunk)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``n_words``, ``runs`` (start, length and period in words) and ``kept_text`` of every document's whole text.

    Words are separated by ASCII white space. A run has a smallest period, repeats it four times or
    more, has six words or more, and goes on as far as the period holds; runs may overlap. The text
    is kept without the words that any run holds after its first period. Null and empty texts have no
    words. Only ``doc_id`` and ``text`` are read; one row per input row, repeated ones included.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string")
