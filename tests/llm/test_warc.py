"""Round trip of pages through archives and index; all pages are made up."""

from __future__ import annotations

import hashlib

from quarry.llm.warc import archive_pages, archive_round_trip, captures, read_records, url_key

SCHEMA = "page_id long, url string, html string, digest string"
PAGES = [(i, f"http://www{i % 7}.example.org/a b/{i}?q=é", f"<p>{i % 5}</p>" * (200 if i % 2 else 3), "x") for i in range(60)]
PAGES += [(100, None, None, None), (101, "http://[bad", "é" * 500, "x"), (102, "", "", "x"), (None, "http://n.example.org", "z" * 2000, "x"),
          (None, None, PAGES[1][2], "x"), (103, "HTTP://WWW1.example.org:80/x y\r\nHost: z", "\r\n\r\n" * 400, "x"), PAGES[3]]


def expected():
    out = []
    for page, _, html, _ in PAGES:
        body = (html or "").encode()
        same = [p for p, _, h, _ in PAGES if (h or "") == (html or "") and p is not None]
        refers = max(same) if len(body) >= 1000 and same and page != max(same) else None
        out.append((page, len(body), hashlib.sha1(body).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=repr)


def test_round_trip(spark):
    got = archive_round_trip(spark.createDataFrame(PAGES, SCHEMA)).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == expected()
    assert archive_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lookup_reads_single_captures(spark, tmp_path):
    directory = archive_pages(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path), lines=4)
    assert directory.count() >= len(PAGES) // 4
    for page, url, html, _ in [PAGES[4], PAGES[8], PAGES[45]]:
        found = captures(directory, str(tmp_path), [url, "http://absent.example.org/"])
        (record,) = read_records(found, str(tmp_path)).collect()
        assert record.page_id == page and (record.payload is None or bytes(record.payload).decode() == html)
    assert captures(directory, str(tmp_path), [PAGES[3][1]]).count() == 2


def test_keys_reverse_the_host():
    assert url_key("https://a.example.org:81/x?y") == "org,example,a:81)/x?y"
    assert url_key("http://example.org") == "org,example)/" and url_key(None) == ""
