"""Tokenised documents packed into as few sequences of a fixed length as the search finds.

Packing runs per group of pieces by bin completion: around the longest piece left,
the fillings that no other filling dominates are tried, first those made greedily, then
all others, each tightest first; a branch ends once its waste rules out beating the best packing known, which starts as
best-fit decreasing.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

SEQUENCE_TOKENS = 2_048
# Pieces packed by one task; each group wastes less than one sequence more than a joint packing.
GROUP_PIECES = 16_384
# Branches the search may take beyond its first descent, unless callers set another limit or none.
SEARCH_BRANCHES = 2_000
# Byte-level BPE: words keep a leading space; possessive repeats keep long runs from backtracking.
_WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers JSON file; strings of special tokens are ordinary text."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", ())}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes the file writes as themselves
    letter = {chr(b): b for b in plain}
    letter |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(letter[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})


def token_ids(path: str, text: str | None) -> np.ndarray:
    """A document's ids, closed by id 0."""
    return np.array([*byte_encoding(path).encode_ordinary(text or ""), 0], "<u4")


def _cut(path: str, tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = token_ids(path, text)
                bounds = [0, *range(len(ids) % tokens or tokens, len(ids) + 1, tokens)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _largest(sizes: int, limit: int) -> int:
    """Largest size in a bit set that is at most ``limit``; 0 if none."""
    return max(0, (sizes & ((1 << (limit + 1)) - 1)).bit_length() - 1)


def _complete(sizes: int, left: dict[int, int], used: list[int], room: int) -> list[int]:
    """``used`` with the largest pieces that still fit added, one after another."""
    while size := _largest(sizes, room):
        if used.count(size) < left[size]:
            used, room = [*used, size], room - size
        else:
            sizes &= ~(1 << size)
    return used


def fillings(sizes: int, left: dict[int, int], room: int) -> list[list[int]]:
    """Greedy ways to fill ``room``, one per leading piece, tightest first.

    A single piece that fits exactly dominates all others. A filling that
    begins with a smaller piece is kept only if it holds more than the largest single piece.
    """
    first = size = _largest(sizes, room)
    if size in (0, room):
        return [[size] if size else []]
    found, best = [], 0
    while size and best < room:
        filling = _complete(sizes & ((2 << size) - 1), left, [size], room - size)
        if size == first or sum(filling) > max(first, best):
            found.append(filling)
            best = max(best, sum(filling))
        size = _largest(sizes, size - 1)
    return sorted(found, key=sum, reverse=True)


def dominated(filling: list[int], others: int, spare: int) -> bool:
    """Whether one of the ``others`` (a bit set of sizes) can take the place of some pieces that are no longer together.

    ``spare`` is the room that the filling leaves. A piece that merely fits beside it counts too.
    """
    single = several = 0  # sums of one piece, and of more
    for size in filling:
        several |= (several | single) << size
        single |= 1 << size
    longer, width = (1 | single | several) << 1 if spare else 0, 1
    while width < spare:
        step = min(width, spare - width)
        longer |= longer << step
        width += step
    return bool((several | longer) & others)


def all_fillings(left: dict[int, int], room: int, waste: int) -> Iterator[list[int]]:
    """Every way to fill ``room`` but for at most ``waste``, tightest first; an empty list stands for a dominated one."""
    count = {size: min(n, room // size) for size, n in sorted(left.items(), reverse=True) if n and size <= room}
    order, reach = list(count), [1]  # sums that the sizes from each place on can make
    for size in reversed(order):
        sums = reach[-1]
        for _ in range(count[size]):
            sums |= reach[-1] | sums << size
        reach.append(sums & ((2 << room) - 1))
    reach.reverse()
    spent = {size for size in order if left[size] == count[size]}
    sizes = sum(1 << size for size in order)

    def exactly(total: int, at: int) -> Iterator[list[int]]:
        if not total:
            yield []
        while total and reach[at] >> total & 1:
            size, at = order[at], at + 1
            for n in range(min(count[size], total // size), 0, -1):
                if reach[at] >> (total - n * size) & 1:
                    yield from ([size] * n + rest for rest in exactly(total - n * size, at))

    def search() -> Iterator[list[int]]:
        for total in range(room, max(0, room - waste - 1), -1):
            for filling in exactly(total, 0):
                used = sum(1 << size for size in set(filling) & spent if filling.count(size) == count[size])
                yield [] if dominated(filling, sizes & ~used, room - total) else filling

    return search()


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each piece goes where it leaves least room."""
    bins, by_room, rooms = [], defaultdict(list), 0
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(length)
        else:
            room, at = capacity, len(bins)
            bins.append([length])
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def fewest_possible(lengths: list[int], capacity: int) -> int:
    """Sequences that any packing needs: pieces over half the capacity never meet, and the rest must fit around them."""
    count = np.bincount(lengths, minlength=capacity + 1)
    held = np.cumsum(count * np.arange(capacity + 1))
    number = np.cumsum(count)
    small = np.arange(capacity // 2 + 1)  # shortest length counted; what is longer than the rest beside it stands alone
    half, top = capacity // 2, capacity - small
    room = (number[top] - number[half]) * capacity - (held[top] - held[half])
    beside = held[half] - np.r_[0, held[:half]]
    return int((number[-1] - number[half] + np.maximum(0, -((room - beside) // capacity))).max())


def pack(lengths: list[int], capacity: int, branches: int | None = SEARCH_BRANCHES) -> list[list[int]]:
    """Lengths of the pieces in each sequence, in as few sequences as the search finds; without a limit of ``branches``, in the fewest."""
    best, total = best_fit(lengths, capacity), sum(lengths)
    if not lengths or len(best) == fewest_possible(lengths, capacity):
        return best
    left: dict[int, int] = defaultdict(int)
    for length in lengths:
        left[length] += 1
    sizes = sum(1 << s for s in left)

    def take(filling, sign):
        nonlocal sizes
        for s in filling:
            left[s] -= sign
            sizes = sizes | 1 << s if left[s] else sizes & ~(1 << s)

    def completions(waste):
        longest = _largest(sizes, capacity)
        room = capacity - longest
        take([longest], 1)
        greedy = fillings(sizes, left, room)
        take([longest], -1)
        yield from ([longest, *f] for f in greedy)
        if greedy[0] and greedy[0] != [room]:
            # All pieces tried since are back by now.
            take([longest], 1)
            others = all_fillings(left, room, waste)
            take([longest], -1)
            yield from ([longest, *f] if f else f for f in others if f not in greedy)

    chosen, waste, open_levels = [], [0], []
    while True:
        spare = (len(best) - 1) * capacity - total  # waste that a better packing may have
        if spare < 0:
            return best
        if not sizes and waste[-1] <= spare:
            best = [list(f) for f in chosen]
            continue
        if sizes and waste[-1] <= spare:
            open_levels.append(completions(spare - waste[-1]))
        # Next filling of the deepest level that has one left.
        while open_levels:
            if len(chosen) == len(open_levels):
                take(chosen.pop(), -1)
                waste.pop()
            way = next(open_levels[-1], None)
            if way:
                take(way, 1)
                chosen.append(way)
                waste.append(waste[-1] + capacity - sum(way))
                if waste[-1] <= spare:
                    break
            elif way is None:
                open_levels.pop()
            if branches is not None:
                branches -= 1
                if branches < 0:
                    return best
        if not open_levels:
            return best


def _pack_group(capacity: int, branches: int | None):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("item", "ascending")])
        lengths = group["length"].to_pylist()
        waiting = defaultdict(list)
        for row, length in enumerate(lengths):
            waiting[length].append(row)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, pieces in enumerate(pack(lengths, capacity, branches)):
            at = 0
            for length in pieces:
                row = waiting[length].pop()
                sequence[row], offset[row] = number, at
                at += length
        number = group["part"].to_numpy() * (1 << 32) + sequence
        return group.drop_columns(["item", "part"]).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offset))
    return run


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES,
                   branches: int | None = SEARCH_BRANCHES) -> DataFrame:
    """Place every document's tokens, closed by id 0, in sequences of at most ``tokens``.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    machine. Longer documents are cut into full pieces behind a shorter first one; all others stay
    whole. Returns per piece ``doc_id``, ``piece``, ``start`` (tokens before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``. Only ``doc_id`` and ``text`` are read. A null or empty text is the
    closing id alone; repeated rows are packed as often as they occur. ``branches`` limits the search in
    each group of pieces; None searches until no group can be packed better, however long that takes.
    """
    cut = docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer, tokens), "doc_id long, piece int, start long, length long, ids_crc32 long")
    # Written before grouping, so that a row keeps its number when a task is repeated.
    pieces = materialize(cut.withColumn("item", F.monotonically_increasing_id()), "pieces")
    parts = max(1, ceil(pieces.count() / group))
    return pieces.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(parts))).groupBy("part").applyInArrow(
        _pack_group(tokens, branches), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def _slices(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, pieces in zip(batch["text"].to_pylist(), batch["pieces"].to_pylist()):
                ids = token_ids(path, text)
                yield pa.record_batch(
                    [pa.array([p["sequence_id"] for p in pieces], pa.int64()), pa.array([p["offset"] for p in pieces], pa.int64()),
                     pa.array([ids[p["start"]:p["start"] + p["length"]].tolist() for p in pieces], pa.list_(pa.int32()))],
                    ["sequence_id", "offset", "ids"])
    return run


def packed_sequences(docs: DataFrame, placement: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of every sequence that ``pack_documents`` laid out, for documents with unique ids."""
    pieces = placement.groupBy("doc_id").agg(F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("pieces"))
    slices = docs.select("doc_id", "text").join(pieces, "doc_id").select("text", "pieces").mapInArrow(
        _slices(tokenizer), "sequence_id long, offset long, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return slices.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda s: s["ids"])).alias("ids"))
