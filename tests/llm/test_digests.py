"""Digest columns of the corpus jobs against plain Python over the smallest tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from quarry.llm import queries

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text for r in queries.read_table(spark, small_dir, "documents").select("doc_id", "text").collect()}


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_phrases(spark, small_dir, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for r in queries.license_scan(spark, small_dir).collect():
        words = plain_words(texts[r.doc_id])
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in found], sorted({label for _, label in found})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_repeated_passages(spark, small_dir, texts):
    earliest = defaultdict(lambda: 1 << 62)
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    windows = lambda words: [(at, hash(tuple(words[at:at + 50]))) for at in range(len(words) - 49)]
    for i, words in split.items():
        for _, window in windows(words):
            earliest[window] = min(earliest[window], i)
    for r in queries.repeated_passages(spark, small_dir).collect():
        words = split[r.doc_id]
        gone = {j for at, window in windows(words) if earliest[window] < r.doc_id for j in range(at, at + 50)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (
            len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone)))


def test_benchmark_overlap(spark, small_dir, texts):
    items = defaultdict(set)
    for item in queries.read_table(spark, small_dir, "benchmark").collect():
        words = plain_words(item.text)
        for at in range(max(1, len(words) - 9) if words else 0):
            items[tuple(words[at:at + 10])].add(str(item.item_id))
    for r in queries.benchmark_overlap(spark, small_dir).collect():
        words = plain_words(texts[r.doc_id])
        found = [(at, n, items[tuple(words[at:at + n])]) for n in {len(w) for w in items} for at in range(len(words) - n + 1)
                 if tuple(words[at:at + n]) in items]
        names = sorted(set().union(*(i for *_, i in found)))
        hit = {j for at, n, _ in found for j in range(at, at + n)}
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(names), sha(",".join(names)), bool(hit))


def test_personal_data_spans(spark, small_dir, texts):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for r in queries.personal_data(spark, small_dir).collect():
        found = [f"email:{m.start()}:{m.end()}" for m in email.finditer(texts[r.doc_id] or "")]
        assert r.n_email == len(found) and set(found) <= set(r.spans.split(","))
        if r.n_ip == r.n_card == r.n_phone == 0:
            assert r.base_sha256 == sha(",".join(found))


@pytest.mark.parametrize("job", [queries.language_of_documents, queries.toxic_documents], ids=lambda f: f.__name__)
def test_held_out_documents(spark, small_dir, texts, job):
    got = {r.doc_id: r for r in job(spark, small_dir).collect()}
    assert set(got) == set(texts)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in got.items())
