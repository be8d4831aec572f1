"""Converting legacy ARC web archives to WARC, and reading the result back.

An ARC file starts with a version block that names the fields of its record headers:
five in version 1, ten in version 2. Each record is one header line, whose last field
declares the length of what follows. The converter reads records by that length and
gives each what WARC asks for and ARC lacks: an identifier, an ISO timestamp, a type
and digests. Of several responses with the same payload one keeps it, and the others
become revisits that refer to it.

Archives are read through Spark's ``binaryFile`` source, one file in one task, and
decompressed as a stream. They are written through its text source, whose line
separator is the blank lines that end a WARC record, so a lost task is simply redone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.operators.enrich import broadcast_if_small

#: Bytes of records that a task hands over together.
BATCH_BYTES = 1 << 23
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_RECORD = "\r\n\r\n"

ARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
    ("content_type", pa.string()), ("http_header", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("block_digest", pa.string()), ("header_digest", pa.string()), ("truncated", pa.bool_())])
WARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("date", pa.string()),
    ("http_header", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("refers_to_id", pa.string())])


def sha1(*parts: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    digest = hashlib.sha1()
    for part in parts:
        digest.update(part)
    return base64.b32encode(digest.digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's header with its blank line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    stop = sum(min(ends)) if ends else len(block)
    return block[:stop], block[stop:]


def _next_line(source: io.BufferedIOBase) -> bytes:
    """The next line that is not empty, or nothing at the end."""
    while (line := source.readline()) and not line.strip():
        pass
    return line.rstrip(b"\r\n")


def parse_arc(source: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The records of one ARC file, the version block as one of type ``warcinfo``.

    A record that ends before its declared length is kept as far as it goes and marked
    as truncated. A header line that does not match the version's fields is an error.
    """
    fields: list[bytes] = []
    place = 0
    while line := _next_line(source):
        length = line.rpartition(b" ")[2]
        values = line.rsplit(b" ", len(fields) - 1) if fields else [line.split(b" ")[0]]
        if not length.isdigit() or (fields and len(values) != len(fields)) or not (fields or line.startswith(b"filedesc:")):
            raise ValueError(f"{name}: record {place} has no valid header line: {line[:200]!r}")
        block = source.read(int(length))
        if not fields:
            fields = block.splitlines()[1].split()
            digits = line.split(b" ")[2].decode()
            header, payload, kind = b"", f"format: WARC File Format 1.1\r\nisPartOf: {name}\r\n".encode(), "warcinfo"
            values = {b"URL": values[0]}
        else:
            values = dict(zip(fields, values))
            digits = values[b"Archive-date"].decode()
            header, payload = _split_http(block)
            kind = "response" if header else "resource"
        # Early archives leave the seconds out.
        digits += "00000101000000"[len(digits):]
        text = {k: v.decode("utf-8", "replace") for k, v in values.items()}
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}", "type": kind,
               "url": text[b"URL"], "ip": text.get(b"IP-address"),
               "date": "{}{}{}{}-{}{}-{}{}T{}{}:{}{}:{}{}Z".format(*digits[:14]),
               "content_type": {"response": "application/http; msgtype=response",
                                "warcinfo": "application/warc-fields"}.get(kind, text.get(b"Content-type")),
               "http_header": header, "payload": payload, "payload_bytes": len(payload), "payload_digest": sha1(payload),
               "block_digest": sha1(header, payload), "header_digest": sha1(header),
               "truncated": kind != "warcinfo" and len(block) < int(length)}
        place += 1


def parse_warc(source: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The records of one WARC file. A revisit has the digest of the payload it stands for, but no payload."""
    while version := _next_line(source):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record starts with {version[:200]!r}")
        fields = {}
        while line := source.readline().rstrip(b"\r\n"):
            key, _, value = line.partition(b":")
            fields[key.lower()] = value.strip().decode("utf-8", "replace")
        header, payload = _split_http(source.read(int(fields[b"content-length"])))
        revisit = fields[b"warc-type"] == "revisit"
        yield {"record_id": fields[b"warc-record-id"].strip("<>"), "type": fields[b"warc-type"],
               "url": fields.get(b"warc-target-uri"), "date": fields[b"warc-date"], "http_header": header,
               "payload": None if revisit else payload, "payload_bytes": None if revisit else len(payload),
               "payload_digest": fields[b"warc-payload-digest"].removeprefix("sha1:") if revisit else sha1(payload),
               "refers_to_id": fields.get(b"warc-refers-to", "").strip("<>") or None}


def _read(spark: SparkSession, folder: str, parse, schema: pa.Schema, payloads: bool) -> DataFrame:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                source = io.BytesIO(content.as_buffer())
                if source.read(2) == b"\x1f\x8b":
                    source.seek(0)
                    source = io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20)
                else:
                    source.seek(0)
                for record in parse(source, path.rpartition("/")[2]):
                    if not payloads:
                        record["payload"] = None
                    held.append(record)
                    size += len(record["payload"] or b"") + 1000
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    ddl = ", ".join(f"{f.name} {({'bool': 'boolean', 'int64': 'long'}).get(str(f.type), f.type)}" for f in schema)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select("path", "content").mapInArrow(records, ddl)


def read_arc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the ARC files in ``folder``; without ``payloads`` that column is null."""
    return _read(spark, folder, parse_arc, ARC_RECORD, payloads)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files in ``folder``; without ``payloads`` that column is null."""
    return _read(spark, folder, parse_warc, WARC_RECORD, payloads)


def http_field(name: str) -> Column:
    """The value of a field in a record's HTTP header, as text; null if it is missing."""
    found = F.regexp_extract(F.col("http_header").cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def warc_text(record_type: Column, revisited: Column) -> Column:
    """A whole WARC record of an ARC record's columns, without the blank lines that end it."""
    is_revisit = record_type == "revisit"
    header = F.col("http_header").cast("string")
    block = F.when(is_revisit, header).otherwise(F.concat(header, F.col("payload").cast("string")))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    has_target = record_type != "warcinfo"
    return F.concat(F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        line("WARC-Type", record_type),
        F.format_string("WARC-Record-ID: <%s>", "record_id"),
        line("WARC-Date", F.col("date")),
        F.when(has_target, line("WARC-Target-URI", F.col("url"))),
        F.when(has_target, line("WARC-IP-Address", F.col("ip"))),
        F.when(has_target, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest"))),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.when(is_revisit, F.col("header_digest"))
                                           .otherwise(F.col("block_digest")))),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: <"), revisited, F.lit(">"))),
        F.when(is_revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string"))), F.lit("\r\n\r\n"), block)


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, preferred: Column | None = None) -> None:
    """Write all records of the ARC files as WARC files into a new folder.

    Of the responses with equal payloads, empty ones too, the one with the greatest
    ``preferred`` value keeps the payload (by default the earliest capture; ties go to the
    greatest record id, nulls lose). The others become revisits. Payloads are not
    shuffled: a first pass finds the digests held more than once.
    """
    earliest = -F.regexp_replace("date", r"\D", "").cast("long")
    order = F.struct(earliest if preferred is None else preferred, "record_id")
    repeated = (read_arc(spark, arc_folder, payloads=False).where(F.col("type") == "response")
                .groupBy(F.col("payload_digest").alias("_digest"))
                .agg(F.count(F.lit(1)).alias("_copies"), F.max_by("record_id", order).alias("_kept"))
                .where(F.col("_copies") > 1).select("_digest", "_kept"))
    records = read_arc(spark, arc_folder).join(
        broadcast_if_small(repeated), (F.col("payload_digest") == F.col("_digest")) & (F.col("type") == "response"), "left")
    record_type = F.when(F.col("_kept") != F.col("record_id"), F.lit("revisit")).otherwise(F.col("type"))
    (records.select(warc_text(record_type, F.col("_kept")).alias("value"))
     .write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(warc_folder))


def follow_revisits(records: DataFrame, name: Column) -> DataFrame:
    """WARC records with ``refers_to``, the ``name`` of the response that a revisit stands for, and
    that response's ``payload_bytes``. ``records`` is read several times: pass stored rows."""
    asked = records.where(F.col("refers_to_id").isNotNull()).select(F.col("refers_to_id").alias("record_id")).distinct()
    targets = records.join(asked, "record_id").select(
        F.col("record_id").alias("_id"), name.alias("refers_to"), F.col("payload_bytes").alias("_bytes"))
    return (records.join(broadcast_if_small(targets), F.col("refers_to_id") == F.col("_id"), "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_id", "_bytes"))
