"""Write web pages as WARC archives and read such archives back in parallel.

Every record is a gzip member of its own, so a reader can start anywhere: a
task scans its byte range for the gzip magic, checks each candidate by decoding
the record's header, and owns the records that start inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
HEADER_BYTES = 1 << 16
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: bytes) -> str:
    """The digest form that WARC headers use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record of a page: a response with its payload, or a revisit that names another page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + squeeze.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write every page as a record into archives under ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is empty. Of
    pages with equal payloads of at least ``least_bytes`` bytes, that with the
    largest page_id is a response and the others revisit it. Pages without an
    id are responses that nothing refers to. Spark's own writer commits the
    files, so a lost task leaves none behind.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    sums = rows.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    firsts = (sums.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1"))
    revisits = (sums.where(F.col("page_id").isNotNull()).join(firsts, "digest").where("page_id <> refers_to")
                .select("page_id", "refers_to").distinct())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                out = []
                for row in batch.slice(start, 500).to_pylist():
                    member = record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                    if member[-1]:  # 16 MB and more: end with an empty member, whose last byte is 0
                        member += zlib.compressobj(6, zlib.DEFLATED, 31).flush()
                    out.append(member[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    # the text writer puts the separator behind every row: the byte that ends each member
    (rows.join(revisits, "page_id", "left").mapInArrow(encode, "member binary")
     .select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\x00").text(folder))


def _open(path: str) -> tuple[pa.NativeFile, int]:
    """A file of any store that Arrow knows, and its size."""
    system, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name), system.get_file_info(name).size


def read_member(file: pa.NativeFile, start: int, data: bytes) -> tuple[bytes, int] | None:
    """Decode the gzip member at ``start``, whose first bytes are ``data``: its content and end, or None if it is no record."""
    inflate = zlib.decompressobj(31)
    try:
        parts = [inflate.decompress(data, HEADER_BYTES)]
        if not parts[0].startswith(b"WARC/"):
            return None
        parts.append(inflate.decompress(inflate.unconsumed_tail))
        end = start + len(data)
        while not inflate.eof:
            more = file.read_at(READ_BYTES, end)
            if not more:
                return None
            parts.append(inflate.decompress(more))
            end += len(more)
    except zlib.error:
        return None
    return b"".join(parts), end - len(inflate.unused_data)


def records_in_range(path: str, start: int, stop: int) -> Iterator[bytes]:
    """Contents of the records that start in bytes ``start`` to ``stop`` of an archive."""
    file, size = _open(path)
    with file:
        at, base, window = start, start, b""
        while at < stop:
            if at < base or at + len(MAGIC) > base + len(window):
                base, window = at, file.read_at(min(READ_BYTES, size - at), at)
            found = window.find(MAGIC, at - base)
            if found < 0:
                if base + len(window) >= size:
                    return
                at = base + len(window) - len(MAGIC) + 1
                base, window = at, file.read_at(min(READ_BYTES, size - at), at)
                if len(window) < len(MAGIC):
                    return
                continue
            at = base + found
            if at >= stop:
                return
            if len(window) - found < HEADER_BYTES:  # else a header could be cut off
                base, found, window = at, 0, file.read_at(min(READ_BYTES, size - at), at)
            member = read_member(file, at, window[found:])
            if member is None:
                at += 1
            else:
                content, at = member
                yield content


def parse_record(content: bytes) -> dict[str, object]:
    """Headers that identify a record, and the payload behind its HTTP headers."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    body = body[:int(fields.get("content-length", len(body)))]
    payload = body.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else body
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"), "payload": payload}


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives in a folder: ``record_type, record_id, url, refers_to, digest, payload``.

    Large archives are read by several tasks, each scanning ``range_bytes``.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint"))).alias("start"))
    tasks = max(1, ranges.count())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in columns])
        for batch in batches:
            for row in batch.to_pylist():
                out, held = [], 0
                for content in records_in_range(row["path"], row["start"], min(row["length"], row["start"] + range_bytes)):
                    out.append(parse_record(content))
                    held += len(content)
                    if held > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, held = [], 0
                yield pa.RecordBatch.from_pylist(out, schema)

    columns = ["record_type", "record_id", "url", "refers_to", "digest", "payload"]
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        scan, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in columns))


def page_records(archives: DataFrame) -> DataFrame:
    """One row per page record: its payload's size and digest, taken from the response for a revisit.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    def number(column: str):
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch["payload"].to_pylist()
            kinds, told = batch["record_type"].to_pylist(), batch["digest"].to_pylist()
            digests = [sha1_base32(p) if k == "response" else d for p, k, d in zip(payloads, kinds, told, strict=True)]
            kept = [batch[n] for n in ("record_type", "record_id", "refers_to")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(digests, pa.string()), pa.array(map(len, payloads), pa.int64())],
                                             ["record_type", "record_id", "refers_to", "payload_digest", "size"])

    rows = (archives.mapInArrow(summarise, "record_type string, record_id string, refers_to string, payload_digest string, size bigint")
            .select(number("record_id").alias("page_id"), number("refers_to").alias("refers_to"), "record_type", "payload_digest", "size"))
    sizes = (rows.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("same")).agg(F.max("size").alias("full")))
    return rows.join(sizes, F.col("payload_digest") == F.col("same"), "left").select(
        "page_id", F.when(F.col("record_type") == "revisit", F.col("full")).otherwise(F.col("size")).alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")
