"""Removal of word passages that an earlier document already holds.

A passage is a window of consecutive words. Windows are compared in suffix
trees that are split by prefix, so that no task needs more than its own part:

1. Every window holds an anchor, the leftmost smallest code among its short word
   runs. Equal windows have equal anchors, so suffixes are partitioned by the
   words at their anchor. The windows around one anchor form a context.
2. Equal contexts are merged before anything else; only the first document of a
   context can keep it. Long copies and hot passages end here.
3. Differing contexts of one anchor meet in one subtree. Its nodes as deep as a
   window are the repeats. An anchor with more contexts than fit in memory is
   split by prefixes twice as long, again and again, until each part fits or the
   prefix is the whole window, whose suffixes are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import sliding_argmin, window_codes, word_codes
from quarry.session import materialize

# Words of the prefix that partitions the suffixes.
PREFIX_WORDS = 8
# Contexts that one anchor's subtree may hold in memory; beyond it the prefix is doubled, up to the whole window.
# So many contexts are about 12 MB of word codes and ten times that while their tree is built.
SUBTREE_CONTEXTS = 16_000
# Contexts whose subtrees a task builds together.
FOREST_CONTEXTS = 8_000

_CONTEXT = "context long, anchor long, doc_id long, text_key long, start int, windows int"


def _contexts(codes: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Context code, anchor code, first window and number of windows of each anchor of a document."""
    whole = window_codes(codes, window)
    runs = window_codes(codes, prefix)
    anchor = sliding_argmin(runs, window - prefix + 1)[:len(whole)]
    if not len(anchor):
        return anchor, anchor, anchor, anchor
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], len(anchor)] - 1
    # First and last window overlap, so together with their distance they fix every word between.
    shape = ((last - first) * 4096 + anchor[first] - first).astype(np.uint64)
    context = window_codes(np.stack([whole[first], whole[last], shape], axis=1).ravel(), 3)[::3]
    return context.view(np.int64), runs[anchor[first]].view(np.int64), first, last - first + 1


def _find_contexts(window: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text"))):
                context, anchor, start, n = _contexts(word_codes(text.split()), window, prefix)
                if len(context):
                    size = len(context)
                    parts.append((context, anchor, np.full(size, doc_id), np.full(size, key), start, n))
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                types = [pa.int64()] * 4 + [pa.int32()] * 2
                yield pa.record_batch([pa.array(c).cast(t) for c, t in zip(columns, types)],
                                      ["context", "anchor", "doc_id", "text_key", "start", "windows"])
    return run


def _cut_contexts(window: int):
    """Word codes of the contexts asked for, taken from their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, asked in zip(batch["text"].to_pylist(), batch["asked"].to_pylist()):
                if asked:
                    codes = word_codes(text.split())
                    rows += [{**a, "codes": codes[a["start"]:a["start"] + a["windows"] + window - 1].tobytes()}
                             for a in asked]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("context", pa.int64()), ("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()),
                    ("windows", pa.int32()), ("wide", pa.bool_()), ("codes", pa.binary())]))
    return run


_CUT = "context long, anchor long, doc_id long, shift int, codes binary"


def _split_contexts(window: int, prefix: int):
    """Each context cut again at anchors of a longer prefix; ``shift`` counts the windows before a part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                codes = np.frombuffer(row["codes"], np.uint64)
                _, anchor, start, n = _contexts(codes, window, prefix)
                rows += [{**row, "anchor": a, "shift": row["shift"] + at, "codes": codes[at:at + k + window - 1].tobytes()}
                         for a, at, k in zip(anchor.tolist(), start.tolist(), n.tolist())]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("context", pa.int64()), ("anchor", pa.int64()), ("doc_id", pa.int64()), ("shift", pa.int32()), ("codes", pa.binary())]))
    return run


def deep_nodes(texts: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes at ``depth`` of the suffix tree over ``texts``.

    Returns for every suffix of at least ``depth`` words, in order, the text
    it belongs to and the number of its node: suffixes share a node exactly if
    their first ``depth`` words agree. Nodes are refined by prefix doubling.
    """
    size = np.array([len(t) for t in texts])
    left = np.concatenate([np.arange(n, 0, -1) for n in size])  # words from here to the text's end
    node = np.unique(np.concatenate(texts), return_inverse=True)[1].astype(np.int64)
    at, covered = np.arange(len(node)), 1
    while covered < depth:
        step = min(covered, depth - covered)
        at = at[left[at] >= covered + step]
        pair = node[at] * (len(node) + 1) + node[at + step]
        node = np.zeros_like(node)
        node[at] = np.unique(pair, return_inverse=True)[1]
        covered += step
    return np.repeat(np.arange(len(size)), size)[at], node[at]


def _runs(offsets: np.ndarray, window: int) -> list[dict]:
    """Removed word ranges for sorted window offsets."""
    cut = np.flatnonzero(np.diff(offsets) > 1)
    return [{"from": int(a), "to": int(b) + window}
            for a, b in zip(offsets[np.r_[0, cut + 1]], offsets[np.r_[cut, len(offsets) - 1]])]


_RUNS = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))


def _search_subtrees(window: int, forest: int):
    """Repeats among the contexts of each anchor; rows arrive sorted by anchor."""
    def solve(rows: list[dict]) -> pa.RecordBatch:
        docs = np.array([r["doc_id"] for r in rows])
        owner, node = deep_nodes([np.frombuffer(r["codes"], np.uint64) for r in rows], window)
        first = np.full(node.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, node, docs[owner])
        offset = np.arange(len(owner)) - np.searchsorted(owner, owner) + np.array([r["shift"] for r in rows])[owner]
        repeat = first[node] < docs[owner]
        owner, offset = owner[repeat], offset[repeat]
        found = np.unique(owner)
        runs = [_runs(offset[owner == i], window) for i in found] if len(found) < 50 else [
            _runs(o, window) for o in np.split(offset, np.searchsorted(owner, found[1:]))]
        return pa.record_batch([pa.array([rows[i]["context"] for i in found], pa.int64()),
                                pa.array(docs[found], pa.int64()), pa.array(runs, _RUNS)],
                               ["context", "first_doc", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(rows) >= forest and row["anchor"] != rows[-1]["anchor"]:
                    yield solve(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield solve(rows)
    return run


def _spread_windows(window: int):
    """One row per window of a context, keyed by all its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = window_codes(np.frombuffer(row["codes"], np.uint64), window).view(np.int64)
                yield pa.record_batch([pa.array(keys), pa.array(np.full(len(keys), row["context"])),
                                       pa.array(np.full(len(keys), row["doc_id"])),
                                       pa.array(np.arange(len(keys), dtype=np.int32) + np.int32(row["shift"]))],
                                      ["words", "context", "first_doc", "offset"])
    return run


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept_text = [], [], []
        for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
            words = (text or b"").split()
            kept, at, total = [], 0, len(words)
            for r in sorted(ranges or [], key=lambda r: r["from"]):
                kept += words[at:r["from"]] if r["from"] > at else []
                at = max(at, r["to"])
            kept += words[at:]
            counts.append(total)
            removed.append(total - len(kept))
            kept_text.append(b" ".join(kept))
        yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept_text, pa.binary())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 50, prefix: int = PREFIX_WORDS,
                             subtree: int = SUBTREE_CONTEXTS) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller ``doc_id``.

    Words are runs of anything but ASCII white space. Windows are judged on
    the input, not on what is left. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (kept words joined by single spaces), one row
    per input row. Only columns ``doc_id`` and ``text`` are read. A null text has
    no words; a document without ``doc_id`` precedes none, follows none and stays
    whole; rows that repeat a ``doc_id`` never remove each other's words.
    """
    if not 0 < prefix <= window // 2 + 1:
        raise ValueError("the prefix must be at most half a window")
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = materialize(known.mapInArrow(_find_contexts(window, prefix), _CONTEXT), "passage-contexts")

    place = F.struct("doc_id", "text_key", "start", "windows")
    contexts = found.groupBy("anchor", "context").agg(F.min(place).alias("p"), F.max("doc_id").alias("last_doc"))
    contexts = materialize(contexts.select("anchor", "context", "p.*", "last_doc"), "passage-first")
    crowded = (contexts.groupBy("anchor")
               .agg(F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
               .where("n > 1 AND a < b").select("anchor", (F.col("n") > subtree).alias("wide")))
    asked = (contexts.join(crowded, "anchor").groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("context", "anchor", "doc_id", "start", "windows", "wide")).alias("asked")))
    cut = materialize(docs.join(asked, ["doc_id", "text_key"]).select("text", "asked").mapInArrow(
        _cut_contexts(window), "context long, anchor long, doc_id long, start int, windows int, wide boolean, "
                               "codes binary"), "passage-words")

    runs = "context long, first_doc long, runs array<struct<from: int, to: int>>"
    level = cut.select("context", "anchor", "doc_id", F.lit(0).alias("shift"), "codes", "wide")
    found_runs, length = [], prefix
    while True:
        found_runs.append(level.where("NOT wide").repartition("anchor").sortWithinPartitions("anchor")
                          .mapInArrow(_search_subtrees(window, FOREST_CONTEXTS), runs))
        crowded = level.where("wide").drop("wide")
        if crowded.limit(1).count() == 0:
            break
        length = min(2 * length, window)
        if length == window:  # windows with this prefix are all equal: a node without a subtree
            spread = crowded.mapInArrow(_spread_windows(window), "words long, context long, first_doc long, offset int")
            earliest = spread.groupBy("words").agg(F.min("first_doc").alias("earliest"))
            one_run = F.struct(F.col("offset").alias("from"), (F.col("offset") + window).alias("to"))
            found_runs.append(spread.join(earliest, "words").where("earliest < first_doc")
                              .groupBy("context", "first_doc").agg(F.collect_list(one_run).alias("runs")))
            break
        parts = materialize(crowded.mapInArrow(_split_contexts(window, length), _CUT), "passage-parts")
        sizes = parts.groupBy("anchor").agg((F.count("*") > subtree).alias("wide"))
        level = materialize(parts.join(sizes, "anchor"), "passage-level")

    shared = contexts.where("doc_id < last_doc").select(
        "context", F.col("doc_id").alias("first_doc"), F.lit(None).cast("array<struct<from: int, to: int>>").alias("runs"))
    # Written, so that the join reads both sides from a shuffle and can split a context that many documents hold.
    verdict = materialize(reduce(DataFrame.unionByName, [shared, *found_runs]).groupBy("context").agg(
        F.min("first_doc").alias("first_doc"), F.flatten(F.collect_list("runs")).alias("runs")), "passage-verdicts")
    whole = F.array(F.struct(F.col("start").alias("from"), (F.col("start") + F.col("windows") + window - 1).alias("to")))
    moved = F.transform(F.when(F.size("runs") > 0, F.col("runs")), lambda r: F.struct((r["from"] + F.col("start")).alias("from"),
                                                   (r["to"] + F.col("start")).alias("to")))
    ranges = (found.join(verdict, "context")
              .select("doc_id", "text_key", F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(moved).alias("r"))
              .where("r IS NOT NULL").groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("r")).alias("ranges")))
    return docs.join(ranges, ["doc_id", "text_key"], "left").select("doc_id", "text", "ranges").mapInArrow(
        _keep_words, "doc_id long, n_words long, n_removed long, kept_text binary").withColumn(
        "kept_text", F.col("kept_text").cast("string"))
