"""Personal data spans against Python's regular expressions; all addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from quarry.llm.personal_data import find_personal_data, redact

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_search(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if passes(kind, m.group())]


def test_equals_python(spark):
    rng = random.Random(4)
    pieces = ["a@b.c", "x.y%z@mail.example", "@", ".", "-", " ", "_", "é", "𝄞", "1.2.3.4", "999.1.1.1", "0001.2.3.255", "4111 1111 1111 1111",
              "5500-0000-0000-0004", "12", "3", "+49 30 1234567", "+1 (555) 010-9999", "+", "\n", "tel ", "4111111111111111", "٣"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25))), "x") for i in range(1500)]
    rows += [(2000, None, None), (2001, "1 " * 50_000, "x"), (2002, "a." * 8_000, "x"), (2003, "a@b.c " * 3_000, "x"),
             (2004, "1.2.3.4." * 2_000, "x"), (2005, "1" * 8_000, "x"), (None, "a@b.c", "x"), (2006, "a@" + "b." * 8_000 + "c", "x")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for row in got:
        base = [(s.kind, s.start, s.end) for s in row.spans if s.kind in PATTERNS]
        assert base == plain_search(texts[row.doc_id]), texts[row.doc_id][:200]


def test_checksums_and_context(spark):
    rows = [(1, "IBAN: GB82 WEST 1234 5698 7654 32."), (2, "IBAN: GB82 WEST 1234 5698 7654 33."), (3, "order 123-45-6789"), (4, "SSN 123-45-6789"),
            (5, "mail x a@b.cd"), (6, "e-mail: a@b.cd")]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in got[1]] == [("iban", 6, 33)]
    assert got[2] == [] and got[3] == [] and [s.kind for s in got[4]] == ["ssn"]
    assert got[5][0].score < got[6][0].score <= 1


def test_redaction(spark):
    rows = [(1, "é a@b.cd, +49 30 1234567; 1.2.3.4 and 999.1.1.1", 7), (2, None, 8), (3, "clean text, 12 words", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, email_found int")
    got = redact(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "é [EMAIL], [PHONE]; [IP] and 999.1.1.1", 7), (2, None, 8), (3, "clean text, 12 words", 9)]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
