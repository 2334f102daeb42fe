"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, by the tasks that hold
them. The capture index lists every record under its URL with the host reversed; its
sorted lines lie in compressed blocks, and a sparse directory keeps the first key of each
block. A lookup searches the directory and then a block, and reads only the bytes of its record.

Archive and index files go to one folder that all machines share: a path or a URI that
pyarrow's file systems open. Files are never overwritten; those of a failed task stay unlisted.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, scratch_path

# Payloads of at least so many bytes are stored once; later captures refer to the stored one.
REVISIT_BYTES = 1_000
BLOCK_LINES = 3_000
# Stored bytes of the records that one task reads back.
READ_BYTES = 8 << 20
_PAGE = "urn:x-page:"
_ENTRY = "key string, file string, offset long, length long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from last to first, then port, path and query, without spaces."""
    url = quote(url or "", safe="%/:=&?~#+!$,;'@()*[]|")
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    if not host:
        return url
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def _record(row: dict, date: str) -> bytes:
    """One WARC record as a gzip member; revisits keep the HTTP header alone."""
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{_PAGE}{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if row["url"]:
        head.append("WARC-Target-URI: " + quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]|"))
    if revisit:
        head += [f"WARC-Refers-To: <{_PAGE}{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def _write_archives(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, at, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            entries = []
            for row in batch.to_pylist():
                record = _record(row, date)
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record)
                entries.append((url_key(row["url"]), name, at, len(record)))
                at += len(record)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*entries), (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                  ["key", "file", "offset", "length"]) if entries else pa.RecordBatch.from_pylist([], _ENTRY_SCHEMA)
        if out:
            out.close()
    return run


_ENTRY_SCHEMA = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _write_blocks(folder: str, lines: int):
    """Pack sorted entries into compressed blocks; returns the directory's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, at, out, waiting = f"index-{uuid.uuid4().hex}.cdx.gz", 0, None, []

        def flush(upto: int) -> Iterator[pa.RecordBatch]:
            nonlocal at, out
            while len(waiting) >= upto and waiting:
                block, waiting[:] = waiting[:lines], waiting[lines:]
                text = "".join(f"{e['key']} {json.dumps([e['file'], e['offset'], e['length']])}\n" for e in block)
                pack = zlib.compressobj(6, wbits=31)
                data = pack.compress(text.encode()) + pack.flush()
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(data)
                yield pa.RecordBatch.from_pylist([{"first_key": block[0]["key"], "last_key": block[-1]["key"], "file": name,
                                                   "offset": at, "length": len(data)}])
                at += len(data)

        for batch in batches:
            waiting += batch.to_pylist()
            yield from flush(lines)
        yield from flush(0)
        if out:
            out.close()
    return run


def archive_pages(pages: DataFrame, folder: str, date: str | None = None, lines: int = BLOCK_LINES) -> DataFrame:
    """Write every page as a WARC record below ``folder``; returns the directory of the capture index.

    Reads ``page_id``, ``url`` and ``html``; the payload is the html in UTF-8, empty if null.
    Of equal payloads of ``REVISIT_BYTES`` or more, the page with the largest ``page_id`` holds the
    payload and the others revisit it. Without any id among them, all hold it. The directory has a row per
    index block: first and last key, file, offset and length.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    large = F.octet_length("payload") >= REVISIT_BYTES
    stored = (rows.where(large).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1 AND original IS NOT NULL").select(F.col("digest").alias("same"), "original"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    records = rows.join(stored, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "payload", "digest", refers.alias("refers_to"))
    # Written at once: a second run of the tasks would write other files.
    entries = materialize(records.mapInArrow(_write_archives(folder, date), _ENTRY), "captures")
    ordered = entries.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return materialize(ordered.mapInArrow(
        _write_blocks(folder, lines), "first_key string, last_key string, file string, offset long, length long"), "capture-directory")


def _read(store: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with store.open_input_file(path) as file:
        file.seek(offset)
        return zlib.decompress(file.read(length), wbits=31)


def captures(directory: DataFrame, folder: str, urls: Iterable[str] | None = None) -> DataFrame:
    """Index entries of all captures, or of those of the given URLs."""
    keys = None if urls is None else sorted(set(map(url_key, urls)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for block in batch.to_pylist():
                at = 0 if keys is None else bisect_left(keys, block["first_key"])
                if keys is not None and (at == len(keys) or keys[at] > block["last_key"]):
                    continue
                lines = _read(store, f"{path}/{block['file']}", block["offset"], block["length"]).decode().splitlines()
                if keys is not None:
                    found = []
                    for key in keys[at:bisect_left(keys, block["last_key"] + "\0")]:
                        i = bisect_left(lines, key + " ")
                        while i < len(lines) and lines[i].startswith(key + " "):
                            found.append(lines[i])
                            i += 1
                    lines = found
                split = [(key, *json.loads(place)) for key, place in (line.split(" ", 1) for line in lines)]
                yield pa.RecordBatch.from_pylist([dict(zip(_ENTRY_SCHEMA.names, e)) for e in split], _ENTRY_SCHEMA)

    return directory.mapInArrow(run, _ENTRY)


def parse_record(data: bytes) -> dict:
    """The fields of one record; the digest of a stored payload is checked."""
    head, body = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page = lambda name: int(m[1]) if (m := re.fullmatch(f"<{_PAGE}(-?\\d+)>", fields.get(name, ""))) else None
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": size, "payload_digest": digest, "refers_to": page("WARC-Refers-To"), "payload": payload if stored else None}


_RECORD = {"page_id": "long", "url": "string", "record_type": "string", "payload_bytes": "long", "payload_digest": "string",
           "refers_to": "long", "payload": "binary"}
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def read_records(entries: DataFrame, folder: str, fields: list[str] | None = None) -> DataFrame:
    """The records of index entries, each read by its byte range; ``fields`` names those wanted, by default all."""
    fields = fields or list(_RECORD)
    schema = pa.schema([(f, _TYPES[_RECORD[f]]) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    if file:
                        file.close()
                    name, file = entry["file"], store.open_input_file(f"{path}/{entry['file']}")
                file.seek(entry["offset"])
                record = parse_record(zlib.decompress(file.read(entry["length"]), wbits=31))
                rows.append({f: record[f] for f in fields})
            yield pa.RecordBatch.from_pylist(rows, schema)
        if file:
            file.close()

    # Tasks are sized by the records they read, not by the entries; neighbours in a file are read one after another.
    size = entries.agg(F.sum("length")).first()[0] or 0
    near = entries.repartitionByRange(1 + size // READ_BYTES, "file", "offset").sortWithinPartitions("file", "offset")
    return near.mapInArrow(run, ", ".join(f"{f} {_RECORD[f]}" for f in fields))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder on shared storage and read every record back through the index."""
    folder = scratch_path(pages.sparkSession, "archive")
    directory = archive_pages(pages, folder)
    return read_records(captures(directory, folder), folder,
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])
