"""Converting ARC archives to WARC. All archives are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re

import pytest
from pyspark.sql import functions as F

from zonelake.llm.archives import convert_archives, follow_revisits, parse_arc, read_arc, read_warc

V1 = b"URL IP-address Archive-date Content-type Archive-length\n"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version: int, records: list[tuple[str, str, bytes]], cut: int = 0) -> bytes:
    """An ARC file of (url, date, block) records; ``cut`` bytes are missing at its end."""
    about = b"%d 0 Tester\n" % version + (V1, V2)[version - 1]
    extra = (b"", b" 200 - - 0 a.arc")[version - 1]
    parts = [b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain%s %d\n" % (extra, len(about)) + about]
    parts += [f"{url} 1.2.3.4 {date} text/html".encode() + extra + b" %d\n" % len(block) + block
              for url, date, block in records]
    data = b"\n".join(parts)
    return data[:len(data) - cut] if cut else data + b"\n"


def http(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nX-Made-Up: yes\r\n\r\n" + payload


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_both_versions_survive_the_round_trip(spark, tmp_path):
    odd = b"\xff\x00 not UTF-8 \r\n\r\nWARC/1.1\r\n\n\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(arc(1, [
        ("http://a/x y", "20010203040506", http(b"same")), ("http://b/", "20000203040506", http(b"same")),
        ("dns:a", "200102030405", b"20010203040506\na. IN A 1.2.3.4"), ("http://c/", "20010203040506", http(odd))]))
    members = arc(2, [("http://d/", "20010203040506", http(b"")), ("http://e/", "20010203040507", http(b""))])
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(members[:150]) + gzip.compress(members[150:]))
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))

    records = follow_revisits(read_warc(spark, str(tmp_path / "warc")), F.col("url"))
    got = {r.url: r for r in records.collect() if r.type != "warcinfo"}
    assert records.where("type = 'warcinfo'").count() == 2
    assert {url: (r.type, r.refers_to, r.payload_bytes) for url, r in got.items()} == {
        "http://a/x y": ("revisit", "http://b/", 4), "http://b/": ("response", None, 4),
        "dns:a": ("resource", None, 30), "http://c/": ("response", None, len(odd)),
        "http://d/": ("response", None, 0), "http://e/": ("revisit", "http://d/", 0)}
    assert bytes(got["http://c/"].payload) == odd and got["http://c/"].payload_digest == digest(odd)
    assert got["http://a/x y"].payload_digest == digest(b"same") and got["http://a/x y"].payload is None
    assert bytes(got["http://a/x y"].http_header) == http(b"")
    assert got["dns:a"].date == "2001-02-03T04:05:00Z"

    # Digests and lengths in the files agree with the blocks they describe.
    text = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("part-*"))
    at = text.index(b"WARC-Target-URI: http://c/")
    head, _, rest = text[at:].partition(b"\r\n\r\n")
    block = rest[:int(re.search(rb"Content-Length: (\d+)", head)[1])]
    assert block == http(odd) and f"WARC-Block-Digest: sha1:{digest(block)}".encode() in head
    assert rest[len(block):].startswith(b"\r\n\r\n")


def test_preferred_record_keeps_the_payload(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(arc(1, [(f"http://{n}/", "20010203040506", http(b"x")) for n in "bca"]))
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), F.col("url"))
    kept = read_warc(spark, str(tmp_path / "warc"), payloads=False).where("type = 'response'").collect()
    assert [r.url for r in kept] == ["http://c/"]


def test_short_records_are_marked_and_broken_headers_refused(spark, tmp_path):
    short = arc(1, [("http://a/", "20010203040506", http(b"0123456789"))], cut=4)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(short)
    record = read_arc(spark, str(tmp_path / "arc")).where("type = 'response'").first()
    assert record.truncated and bytes(record.payload) == b"012345"
    for bad in (b"http://a/ 1.2.3.4 20010203040506 text/html 3\nabc", arc(1, []) + b"\nhttp://a/ text/html 3\nabc"):
        with pytest.raises(ValueError, match="no valid header line"):
            list(parse_arc(io.BytesIO(bad), "a.arc"))
    assert list(parse_arc(io.BytesIO(b""), "a.arc")) == []
