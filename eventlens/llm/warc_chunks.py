"""Web pages to WARC archives and back, in chunks.

Payloads pass through in chunks with a running digest, so neither writing nor
reading holds a whole archive record beyond the page that Spark hands over.
Pages with equal payloads are stored once: the one with the largest page_id
as `response`, the others as `revisit` records that refer to it.

Archives lie in the shared folder, one per task and attempt; a table of
records names those of successful attempts, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import fresh_dir

CHUNK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk_no int, data binary, "
          "running_sha1 string, running_bytes bigint, payload_digest string, payload_bytes bigint, is_last boolean")


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location with or without a scheme."""
    return fs.FileSystem.from_uri(location if "://" in location or location.startswith("file:") else f"file://{location}")


def record_head(kind: str, record_id: str, uri: str, digest: str, size: int, refers_to: str | None) -> tuple[bytes, int]:
    """WARC and HTTP headers of a record, and the bytes of payload that follow."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    payload = size if kind == "response" else 0
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", uri or "urn:unknown")),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(http) + payload))]
    if refers_to:
        fields[5:5] = [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", PROFILE)]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http, payload


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one compressed archive per partition; return a row per archive.

    ``pages`` has record_id, record_type, refers_to, url, sha1 (hex) and html.
    Every record is a gzip member of its own, as readers of WARC expect.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        path, records = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                columns = [batch.column(name) for name in ("record_id", "record_type", "refers_to", "url", "sha1", "html")]
                for *fields, html in zip(*columns):
                    record_id, kind, refers_to, url, sha1 = (field.as_py() for field in fields)
                    payload = memoryview(html.as_buffer() or b"")
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    head, size = record_head(kind, record_id, url, digest, len(payload), refers_to)
                    packer = zlib.compressobj(1, wbits=31)
                    out.write(packer.compress(head))
                    for at in range(0, size, chunk_bytes):
                        out.write(packer.compress(payload[at:at + chunk_bytes]))
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return pages.mapInArrow(write, "path string, records bigint")


class ArchiveReader:
    """Reads a compressed archive front to back with bounded memory."""

    def __init__(self, stream, chunk_bytes: int):
        self.stream, self.chunk_bytes = stream, chunk_bytes
        self.unpacker, self.held = zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Unpack some more bytes; False at the end of the archive."""
        while True:
            if self.unpacker.eof:
                packed, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
            else:
                packed = self.unpacker.unconsumed_tail
            packed = packed or self.stream.read(self.chunk_bytes)
            if found := self.unpacker.decompress(packed, self.chunk_bytes):
                self.held += found
                return True
            if not packed:
                return False

    def until(self, mark: bytes) -> bytes | None:
        while (at := self.held.find(mark)) < 0:
            if not self.more():
                return None
        found, self.held = self.held[:at], self.held[at + len(mark):]
        return found

    def take(self, size: int) -> bytes:
        while len(self.held) < size and self.more():
            pass
        if len(self.held) < size:
            raise EOFError("the archive ends within a record")
        found, self.held = self.held[:size], self.held[size:]
        return found


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Archives as a table of chunks, keyed by record_id and chunk_no.

    Each row carries the SHA-1 and the length of the payload so far.  The last
    row of a record also has its whole payload's digest and length: of the
    bytes read, which must agree with a SHA-1 in the header, or as recorded for
    a revisit, whose payload lies with another record.  Records of every type
    are read; those that don't hold an HTTP message are payload as a whole.
    """
    def records(path: str) -> Iterator[tuple]:
        store, _ = open_store(path)
        with store.open_input_stream(path, compression=None) as stream:
            reader = ArchiveReader(stream, chunk_bytes)
            while (head := reader.until(b"\r\n\r\n")) is not None:
                fields = header_fields(head)
                left, http = int(fields["content-length"]), {}
                if fields.get("content-type", "").startswith("application/http"):
                    told_by_server = reader.until(b"\r\n\r\n")
                    left, http = left - len(told_by_server) - 4, header_fields(told_by_server)
                method, _, told = fields.get("warc-payload-digest", "").partition(":")
                keys = (fields["warc-record-id"].strip("<>"), fields["warc-type"],
                        fields.get("warc-refers-to", "").strip("<>") or None, fields.get("warc-target-uri"))
                revisit = keys[1] == "revisit"
                running, done, number = hashlib.sha1(), 0, 0
                while True:
                    data = reader.take(min(chunk_bytes, left))
                    running.update(data)
                    left, done = left - len(data), done + len(data)
                    digest = base64.b32encode(running.digest()).decode()
                    if not left and not revisit and method == "sha1" and digest != told:
                        raise ValueError(f"{keys[0]} in {path}: the payload doesn't match its digest")
                    size = http.get("content-length")
                    whole = (told or None, size and int(size)) if revisit else (digest, done)
                    yield (*keys, number, data if with_data else None, running.hexdigest(), done,
                           *((None, None) if left else whole), not left)
                    number += 1
                    if not left:
                        break
                reader.take(4)

    names = [field.split()[0] for field in CHUNKS.split(", ")]
    types = pa.schema([*((name, pa.string()) for name in names[:4]), ("chunk_no", pa.int32()), ("data", pa.binary()),
                       ("running_sha1", pa.string()), ("running_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload_bytes", pa.int64()), ("is_last", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in records(path):
                    rows.append(row)
                    held += len(row[5] or b"") + 200
                    if held >= 4 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    return archives.select("path").mapInArrow(read, CHUNKS)


def store_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in the shared folder; a row per archive.

    A null html is an empty payload, a null url is recorded as unknown.  Equal
    payloads are one response and revisits; rows that share the largest
    page_id of such a group are all responses.  A null page_id is smaller than
    any other.  An empty table gives no archive.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit(""))
    name = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))
    # copies are found by their sums alone; the pages themselves are dealt by page, so no group of equal ones meets
    sums = pages.select("page_id", F.sha1(F.encode(html, "UTF-8")).alias("sha1")).distinct()
    kept = sums.groupBy("sha1").agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copies = (sums.join(kept, "sha1").where(~F.col("page_id").eqNullSafe(F.col("first_id")))
              .select(F.col("page_id").alias("copy_id"), F.col("sha1").alias("copy_sha1"), "first_id"))
    decided = (pages.select("page_id", "url", html.alias("html")).withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
               .join(copies, F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("sha1") == F.col("copy_sha1")), "left"))
    revisit = F.col("copy_sha1").isNotNull()
    records = decided.select(
        name(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, name(F.col("first_id"))).alias("refers_to"), "url", "sha1", "html")
    written = fresh_dir(spark, "archives")
    write_archives(records, f"{written}/warc").write.parquet(f"{written}/list")
    return spark.read.parquet(f"{written}/list")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and describe each page as read back from them."""
    page = lambda name: F.nullif(F.substring(name, len("urn:page:") + 1, 20), F.lit("")).cast("bigint")
    archives = store_pages(pages)
    one_each = archives.repartition(max(1, archives.count()))
    return (read_chunks(one_each, with_data=False).where("is_last")
            .select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page(F.col("refers_to")).alias("refers_to")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
