"""Archives that other programs write: more record types, fewer headers."""

from __future__ import annotations

import base64
import gzip
import hashlib

from eventlens.llm import warc_chunks


def record(kind: str, number: int, block: bytes, **fields: str) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:x:{number}>", "Content-Length": str(len(block))}
    lines = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in (head | fields).items())
    return gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n")


def test_other_records_are_read(spark, tmp_path):
    http, page = "application/http; msgtype=response", b"<p>made up for the test</p>" * 9
    sha256 = "sha256:" + hashlib.sha256(page).hexdigest()
    (tmp_path / "a.warc.gz").write_bytes(b"".join([
        record("warcinfo", 1, b"software: test\r\n", Content_Type="application/warc-fields"),
        record("request", 2, b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n", Content_Type="application/http; msgtype=request"),
        record("response", 3, b"HTTP/1.1 200 OK\r\n\r\n" + page, Content_Type=http, WARC_Target_URI="http://example.org/"),
        record("response", 4, b"HTTP/1.1 200 OK\r\n\r\n" + page, Content_Type=http, WARC_Payload_Digest=sha256),
        record("revisit", 5, b"HTTP/1.1 304 Not Modified\r\n\r\n", Content_Type=http, WARC_Refers_To="<urn:x:3>"),
        record("metadata", 6, b"")]))
    archives = spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "path string")
    rows = warc_chunks.read_chunks(archives, chunk_bytes=100).collect()
    payloads = {n: b"".join(r.data for r in sorted(rows, key=lambda r: r.chunk_no) if r.record_id == f"urn:x:{n}") for n in range(1, 7)}
    assert payloads == {1: b"software: test\r\n", 2: b"", 3: page, 4: page, 5: b"", 6: b""}
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    last = {r.record_id[-1]: (r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in rows if r.is_last}
    assert last["1"] == ("warcinfo", None, digest(payloads[1]), 16) and last["3"] == ("response", None, digest(page), len(page))
    assert last["4"][2] == digest(page) and last["5"] == ("revisit", "urn:x:3", None, None) and last["6"][3] == 0
