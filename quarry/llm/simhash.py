"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

For radius r, each of the 64 bits gets a non-zero vector of r + 1 binary digits.
Any r differing bits leave some non-zero direction orthogonal to all their
vectors, so of the 2^(r+1) - 1 masks "bits whose vector is not orthogonal to the
direction" one hides every difference: each pair within the radius agrees in at
least one masked table, without exception.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import materialize

# A group of colliding fingerprints above this size is divided by further masks before its pairs are compared.
COMPARED_GROUP = 2_000
_CHUNK = 1 << 16


def covering_masks(radius: int, family: int = 0) -> np.ndarray:
    """Masks of which one hides any ``radius`` differing bits; families deal out the vectors differently."""
    directions = np.arange(1, 2 ** (radius + 1))
    vectors = np.random.default_rng(family).permutation(64) % len(directions) + 1
    seen = np.bitwise_count(vectors[None, :] & directions[:, None]) % 2 == 1
    return (seen.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits set in more than half the hashes of a text's word shingles, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, stops = np.r_[0, ends[:-1]][:n], ends[-n:] - 1
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        pieces = map(joined.__getitem__, map(slice, starts[at:at + _CHUNK].tolist(), stops[at:at + _CHUNK].tolist()))
        hashes = np.fromiter(starmap(xxhash.xxh64_intdigest, ((p, 42) for p in pieces)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t or b"", shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])
    return run


def links_within(prints: np.ndarray, radius: int, family: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct ``prints`` joined by chains of at most ``radius`` differing bits each."""
    if len(prints) > COMPARED_GROUP and family < 8:
        found = []
        for mask in covering_masks(radius, family):
            order = np.argsort(prints & mask)
            hidden = prints[order] & mask
            parts = np.split(prints[order], np.flatnonzero(hidden[1:] != hidden[:-1]) + 1)
            found += [x for part in parts if len(part) > 1 for x in links_within(part, radius, family + 1)]
        return found
    found, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            if near.any():
                found.append((np.full(near.sum(), at), rest[near]))
                reached.extend(rest[near])
                rest = rest[~near]
    return found


def _link_groups(radius: int):
    """Links within each run of equal keys; rows arrive sorted by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        def solve(key, table, prints):
            cut = np.flatnonzero((key[1:] != key[:-1]) | (table[1:] != table[:-1])) + 1
            edges = np.r_[0, cut, len(key)]
            many = np.flatnonzero(np.diff(edges) > 1)
            found = [x for i in many for x in links_within(prints[edges[i]:edges[i + 1]], radius)]
            if found:
                a, b = (np.concatenate(c).view(np.int64) for c in zip(*found))
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
        for batch in batches:
            new = [batch["key"].to_numpy(), batch["table"].to_numpy(), batch["print"].to_numpy().view(np.uint64)]
            pending = new if pending is None else [np.concatenate(p) for p in zip(pending, new)]
            key, table, _ = pending
            start = np.searchsorted((key == key[-1]) & (table == table[-1]), True) if len(key) else 0
            yield from solve(*(c[:start] for c in pending))
            pending = [c[start:] for c in pending]
        if pending is not None:
            yield from solve(*pending)
    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """SimHash ``fingerprint`` and ``component_id`` of every document.

    Texts are lower-cased (A-Z) and split at ASCII white space; ``shingle``
    consecutive words are hashed, repeats included. Fingerprints that differ in at most
    ``radius`` bits are linked, and ``component_id`` is the smallest ``doc_id``
    reachable through links. Only ``doc_id`` and ``text`` are read; one row is
    returned per input row. Null and empty texts have fingerprint 0 and link like
    any other; a null ``doc_id`` counts as larger than every number.
    """
    prints = materialize(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                         .mapInArrow(_fingerprints(shingle), "doc_id long, print long"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    masks = covering_masks(radius).view(np.int64).tolist()
    keyed = distinct.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks]))
                            .alias("table", "key"))
    links = (keyed.repartition("table", "key").sortWithinPartitions("table", "key")
             .mapInArrow(_link_groups(radius), "a long, b long"))
    reached = connected_components(links)
    classes = (distinct.join(reached, distinct["print"] == reached["node"], "left")
               .select("print", "first_doc", F.coalesce("component", "print").alias("component")))
    least = classes.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = classes.join(least, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
