"""Web archives in WARC format with a two-level capture index.

``write_archive`` writes one gzip member for each record.  A payload that an
earlier record holds already becomes a revisit of it.  ``build_index`` sorts the
captures by reversed-host URL key into compressed blocks; each index file ends
with its sparse directory of first keys.  ``locate`` finds captures by two binary
searches, in the directory and in the block read for it, and ``fetch`` reads just
the bytes of the records found.

Archives and indexes are written by the tasks through pyarrow's file systems, so
``folder`` must be a store that every executor reaches by its URI.  File names are
new for each attempt and only those of finished tasks are in the tables, so a
retried task leaves at most an unused file.

Null payloads are empty payloads; null URLs have an empty key.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections import OrderedDict
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import corpus_table, in_slices, mapped, written
from clickpulse.sinks.versioned import run_folder

#: Shorter payloads are always written in full.
SMALLEST_REVISIT = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 1000
FOOTER = struct.Struct("<QQ")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top-level domain down, then port, path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").strip()
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
    return key + (f"?{parts.query}" if parts.query else "") if host else (url or "").strip()


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member.  A revisit keeps the HTTP header, with the full payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:capture:{quote(record_id)}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url))
    lines.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:capture:{quote(refers_to)}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        payload = b""
    lines.append("Content-Type: application/http; msgtype=response")
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n") + member.flush()


def parse(member: bytes) -> dict:
    """Headers (lower-case names), HTTP length and payload of a record's gzip member."""
    head, _, body = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = {name.lower(): value for name, value in headers.items()}
    http, _, payload = body[: int(headers["content-length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)[1])
    return {"headers": headers, "http_length": length, "payload": payload}


def _store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def with_revisits(records: DataFrame) -> DataFrame:
    """``records`` (record_id, url, payload) with ``digest`` and ``refers_to``, the smallest id of an equal payload.

    Null in ``refers_to`` stands for a record to write in full.
    """
    known = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("digest", F.sha2("payload", 256))
    repeated = known.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest")
    repeated = repeated.agg(F.min("record_id").alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")
    joined = known.join(repeated.drop("_copies"), "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("_first") != F.col("record_id"), F.col("_first"))).drop("_first")


def write_archive(records: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (record_id, url, payload, digest, refers_to); returns key, record_id, file, offset, length."""

    def write(batches):
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        out, file, at = None, "", 0
        for batch in in_slices(batches, "payload"):
            rows = []
            for row in batch.to_pylist():
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    file, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{file}", compression=None)
                member = record(row["record_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                out.write(member)
                rows.append({"key": url_key(row["url"]), "record_id": row["record_id"], "file": file, "offset": at, "length": len(member)})
                at += len(member)
            yield pa.Table.from_pylist(rows, CAPTURE)
        if out is not None:
            out.close()

    text = records.select(F.col("record_id").cast("string").alias("record_id"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    return written(mapped(text, write, "key string, record_id string, file string, offset long, length long"), "captures")


CAPTURE = pa.schema([("key", pa.string()), ("record_id", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the index files of ``captures``; returns one row for each: first key and record id, file, directory's place."""

    def write(batches):
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        file, directory, at, block, out = f"{uuid.uuid4().hex}.idx", [], 0, [], None

        def close_block():
            nonlocal at, block
            data = zlib.compress(json.dumps(block, ensure_ascii=False).encode())
            directory.append([block[0][0], block[0][1], at, len(data)])
            out.write(data)
            at, block = at + len(data), []

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    out = store.open_output_stream(f"{path}/{file}", compression=None)
                block.append(row)
                if len(block) == BLOCK_CAPTURES:
                    close_block()
        if out is None:
            return
        if block:
            close_block()
        data = zlib.compress(json.dumps(directory, ensure_ascii=False).encode())
        out.write(data)
        out.close()
        yield pa.table({"key": [directory[0][0]], "record_id": [directory[0][1]], "file": [file], "offset": [at], "length": [len(data)]})

    ordered = captures.repartitionByRange("key", "record_id").sortWithinPartitions("key", "record_id")
    return written(mapped(ordered.select("key", "record_id", "file", "offset", "length"), write, "key string, record_id string, file string, offset long, length long"), "index")


class Index:
    """Reads an index by binary search; holds the directories and blocks used last."""

    def __init__(self, folder: str, files: list[tuple]):
        self.store, self.path = _store(folder)
        self.files = sorted(files)
        self.held: OrderedDict = OrderedDict()

    def _read(self, file: str, offset: int, length: int) -> list:
        place = (file, offset)
        if place not in self.held:
            with self.store.open_input_file(f"{self.path}/{file}") as source:
                source.seek(offset)
                self.held[place] = [tuple(x) for x in json.loads(zlib.decompress(source.read(length)))]
            if len(self.held) > 64:
                self.held.popitem(last=False)
        self.held.move_to_end(place)
        return self.held[place]

    def find(self, key: str, record_id: str | None = None):
        """Captures of a URL key, or of one record under it."""
        wanted = (key, record_id or "")
        first = max(0, bisect.bisect_right(self.files, wanted, key=lambda x: x[:2]) - 1)
        for _, _, file, offset, length in self.files[first:]:
            directory = self._read(file, offset, length)
            block = max(0, bisect.bisect_right(directory, wanted, key=lambda x: x[:2]) - 1)
            for _, _, at, size in directory[block:]:
                captures = self._read(file, at, size)
                for capture in captures[bisect.bisect_left(captures, wanted, key=lambda x: x[:2]) :]:
                    if capture[0] != key or record_id is not None and capture[1] != record_id:
                        return
                    yield capture


def locate(index: DataFrame, folder: str, wanted: DataFrame) -> DataFrame:
    """Captures of ``wanted`` (url, record_id; a null record_id stands for every capture of the URL).

    The driver hands each task the list of index files, one row for each task that built the index.
    """
    files = [tuple(row) for row in index.select("key", "record_id", "file", "offset", "length").collect()]

    def find(batches):
        if not files:
            return
        reader = Index(folder, files)
        for batch in batches:
            asked = sorted(zip((url_key(url) for url in batch["url"].to_pylist()), batch["record_id"].to_pylist()), key=lambda x: (x[0], x[1] or ""))
            found = [capture for key, record_id in asked for capture in reader.find(key, record_id)]
            yield pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), CAPTURE.types)] if found else [pa.array([], kind) for kind in CAPTURE.types], schema=CAPTURE)

    return mapped(wanted.select("url", F.col("record_id").cast("string").alias("record_id")), find, "key string, record_id string, file string, offset long, length long")


def fetch(captures: DataFrame, folder: str) -> DataFrame:
    """Records of ``captures`` by range reads in file order; a payload that fails its digest is an error.

    Returns record_id, record_type, refers_to, payload_bytes, payload_digest (both of the full payload) and
    payload, which is null for revisits.
    """

    def read(batches):
        store, path = _store(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                source.seek(offset)
                found = parse(source.read(length))
                headers, full = found["headers"], found["headers"]["warc-type"] == "response"
                digest = headers["warc-payload-digest"].removeprefix("sha256:")
                if full and hashlib.sha256(found["payload"]).hexdigest() != digest:
                    raise ValueError(f"{file} at {offset}: the payload does not match its digest")
                rows.append(
                    {
                        "record_id": headers["warc-record-id"][13:-1],
                        "record_type": headers["warc-type"],
                        "refers_to": headers["warc-refers-to"][13:-1] if "warc-refers-to" in headers else None,
                        "payload_bytes": found["http_length"],
                        "payload_digest": digest,
                        "payload": found["payload"] if full else None,
                    }
                )
            yield pa.Table.from_pylist(rows, pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))

    ordered = captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    schema = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return mapped(ordered, read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, look each one up again through the capture index, and report what its record holds."""
    pages = corpus_table(spark, folder, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    archive = run_folder(spark, "corpus/archive")
    captures = write_archive(with_revisits(records), archive)
    index = build_index(captures, archive)
    found = written(locate(index, archive, records), "located")
    kind = pages.schema["page_id"].dataType
    return fetch(found, archive).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
