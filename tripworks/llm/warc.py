"""Write web pages as WARC archives and assemble captures from archives again.

Each capture is three records: the request, the response (or, if an earlier page has the same payload, a
revisit that refers to it) and metadata. Request and metadata name the response in WARC-Concurrent-To.
Reading takes the records of all archives of a folder, wherever they lie, and joins them through these
identifiers into one nested row per capture.

Archives are gzip files written and listed by Spark, so any file system it knows will do. A reading task
holds one compressed archive at a time, which ``CAPTURES_PER_FILE`` bounds, and unpacks it record by record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripworks.llm.tables import bounded, read, stored
from tripworks.workspace import run_folder

CAPTURES_PER_FILE = 5000
RECORD_END = "\r\n\r\n"
_RECORDS = pa.schema([(name, pa.string()) for name in ("record_id", "type", "concurrent_to", "refers_to", "uri", "digest")]
                     + [("payload_bytes", pa.int64()), ("page_id", pa.int64()), ("payload", pa.binary())])


def _record(kind: str, record_id: str, date: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    lines += [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _record_id(page_id: int | None, kind: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}/{kind}").urn


def _base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _capture(date: str, page_id: int | None, url: str | None, payload: bytes, sha1: str, revisits: bool, first: int | None) -> bytes:
    main = _record_id(page_id, "response")
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    digest = f"sha1:{_base32(sha1)}"
    request = f"GET {uri or '/'} HTTP/1.1\r\n\r\n".encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    about = {"WARC-Target-URI": uri, "WARC-Concurrent-To": f"<{main}>"}
    held = {"WARC-Target-URI": uri, "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response"}
    if revisits:
        held |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<{_record_id(first, 'response')}>"}
    return RECORD_END.encode().join([
        _record("request", _record_id(page_id, "request"), date, about | {"Content-Type": "application/http; msgtype=request"}, request),
        _record("revisit" if revisits else "response", main, date, held, http if revisits else http + payload),
        _record("metadata", _record_id(page_id, "metadata"), date, about | {"Content-Type": "application/warc-fields"},
                b"" if page_id is None else f"page-id: {page_id}\r\n".encode())])


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files below ``path``, a folder that doesn't exist yet.

    The payload is the html in UTF-8, empty for a null. Of pages with equal payloads the one with the
    smallest page_id is a response and the others revisit it; a row without page_id revisits if it can.
    Rows that repeat a page_id with equal html are written alike. No pages give no captures.
    """
    stamp = f"{date or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    known = rows.select("page_id", "sha1")
    firsts = known.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    again = stored(known.join(bounded(stored(firsts, "repeated-payloads")), "sha1").where("not page_id <=> first")
                   .select(F.col("page_id").alias("id"), F.col("sha1").alias("same"), "first").distinct(), "revisits")
    joined = rows.join(bounded(again), F.col("page_id").eqNullSafe(F.col("id")) & (F.col("sha1") == F.col("same")), "left")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            captures = [_capture(stamp, *row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(captures, pa.binary())], names=["captures"])

    (joined.select("page_id", "url", "payload", "sha1", F.col("same").isNotNull(), "first").mapInArrow(build, "captures binary")
     .select(F.col("captures").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path))


def _records(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one unpacked archive, told apart by their lengths alone."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"expected a WARC record, found {line[:40]!r}")
            continue
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        kind, payload, size, page_id = headers["warc-type"], None, None, None
        if kind in ("response", "revisit"):
            http, _, body = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
            payload = body if kind == "response" else None
        elif kind == "metadata" and (found := re.search(rb"page-id: (-?\d+)", block)):
            page_id = int(found[1])
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if payload is not None and (len(payload) != size or _base32(hashlib.sha1(payload).hexdigest()) != digest):
            raise ValueError(f"payload of {headers['warc-record-id']} doesn't match its length and digest")
        bare = lambda name: headers[name].strip("<>") if name in headers else None
        yield (bare("warc-record-id"), kind, bare("warc-concurrent-to"), bare("warc-refers-to"), headers.get("warc-target-uri"),
               digest, size, page_id, payload)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORDS.types)], schema=_RECORDS)
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for record in _records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                rows.append(record)
                size += len(record[-1] or b"")
                if size > 1 << 23 or len(rows) == 10_000:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder; payloads are checked against their length and digest."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return archives.mapInArrow(_parse, ", ".join(f"{f.name} {kinds[f.type]}" for f in _RECORDS))


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata nested beside it (null if missing).

    ``refers_to_page`` is the page whose response a revisit refers to. ``records`` is read several times;
    where payloads aren't needed, drop that column and store the rest first.
    """
    fields = [c for c in records.columns if c not in ("record_id", "concurrent_to", "page_id")]
    main = records.where("type in ('response', 'revisit')").select("record_id", F.struct(*fields).alias("response"))
    beside = lambda kind, *fields: records.where(F.col("type") == kind).select(
        F.col("concurrent_to").alias("record_id"), F.struct("record_id", *fields).alias(kind)).dropDuplicates(["record_id"])
    joined = main.join(beside("request", "uri"), "record_id", "left").join(beside("metadata", "page_id"), "record_id", "left")
    # One row per page that is revisited, stored, so that Spark can send it to all tasks or split a page's revisits.
    revisited = records.where("type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    pages = stored(revisited.join(beside("metadata", "page_id"), "record_id")
                   .select(F.col("record_id").alias("first"), F.col("metadata.page_id").alias("refers_to_page")), "revisited-pages")
    return joined.join(bounded(pages), F.col("response.refers_to") == F.col("first"), "left").drop("first")


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive a folder's pages, read the archives back and describe each capture."""
    path = run_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return captures(stored(read_records(spark, path).drop("payload"), "records")).select(
        F.col("metadata.page_id").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.col("refers_to_page").alias("refers_to"))
