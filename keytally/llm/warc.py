"""Converts ARC archives, the crawlers' older format, to WARC, and reads WARC archives.

An ARC file says in its first record which version its header lines have; each line ends in
the length of the record that follows.  WARC records carry more, which is made up from what
is there: an identifier from the file's name and the record's place, so that converting a
file again gives the same; the date in its other form; a type from the record's content; and
digests.  Of records with equal payloads one keeps it, as a response; the others refer to it
and keep their HTTP headers alone.

Archives are read whole, file by file, compressed or not, and written by Spark's own writer
in gzip files of a partition each, so both work on any storage that Spark reaches.

Defined results for odd input: a record cut off by the end of its file is kept and marked
``WARC-Truncated``; records without HTTP headers become resources, which nothing refers to;
an ARC date that is no time becomes 1970-01-01; a header line that is none is an error which
names the file, as what follows it can't be told apart; a folder of archives without records
gives no rows.
"""

from __future__ import annotations

import gzip
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The header line's fields by ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
INDEX = ("record_id string, type string, uri string, ip string, date string, content_type string, truncated boolean, "
         "payload_bytes long, payload_digest string")
CONTENT = INDEX + ", headers binary, payload binary"
CAPTURE = ("record_id string, type string, uri string, date string, payload_bytes long, payload_digest string, "
           "refers_to string, refers_to_uri string")

#: How many rows are yielded at once, at most, by their payload bytes.
SLICE_BYTES = 16 << 20


def _opened(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the blank line that ends them, and payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(at, mark) for mark in (b"\r\n\r\n", b"\n\n") if (at := content.find(mark)) >= 0]
    at, mark = min(ends, default=(len(content), b""))
    return content[:at + len(mark)], content[at + len(mark):]


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def warc_date(arc_date: str) -> str:
    """``yyyyMMddHHmmss``, or without seconds, as WARC writes it."""
    try:
        return datetime.strptime(arc_date[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file as rows of CONTENT."""
    stream, fields, name = _opened(content), ARC_FIELDS[b"1"], name.rsplit("/", 1)[-1]
    while line := stream.readline():
        if not line.strip():
            continue
        at = stream.tell() - len(line)
        # Old URLs may hold blanks; the fields behind them don't.
        found = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)))
        if not found.get("length", "").isdecimal():
            raise ValueError(f"no ARC header line in {name} at byte {at}")
        body = stream.read(int(found["length"]))
        if found["url"].startswith("filedesc:"):
            fields = ARC_FIELDS.get(body[:1], fields)
        headers, payload = split_http(body)
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
               "type": "warcinfo" if found["url"].startswith("filedesc:") else "response" if headers else "resource",
               "uri": found["url"], "ip": found["ip"], "date": warc_date(found["date"]), "content_type": found["type"],
               "truncated": len(body) < int(found["length"]), "payload_bytes": len(payload),
               "payload_digest": payload_digest(payload), "headers": headers, "payload": payload}


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of a WARC file as rows of CAPTURE, with headers and payload.  Length and
    digest are taken from the payload itself where the record has it."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record in {name} at byte {stream.tell() - len(line)}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        headers, payload = split_http(stream.read(int(fields["content-length"])))
        revisit = fields["warc-type"] == "revisit"
        yield {"record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"],
               "uri": fields.get("warc-target-uri"), "date": fields["warc-date"],
               "payload_bytes": int(fields.get("x-payload-length", 0)) if revisit else len(payload),
               "payload_digest": (fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit
                                  else payload_digest(payload)),
               "refers_to": (fields.get("warc-refers-to") or "").strip("<>") or None,
               "refers_to_uri": fields.get("warc-refers-to-target-uri"), "headers": headers, "payload": payload}


def _read(spark: SparkSession, path: str, records, schema: str) -> DataFrame:
    """The rows of ``schema`` that ``records`` finds in the files below ``path``."""
    empty = spark.createDataFrame([], schema)
    kind = pa.schema([(f.name, {"string": pa.string(), "boolean": pa.bool_(), "bigint": pa.int64(), "binary": pa.binary()}
                       [f.dataType.simpleString()]) for f in empty.schema])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in records(name.as_py(), content.as_py()):
                    rows.append({field: row[field] for field in kind.names})
                    size += row["payload_bytes"] + 1000
                    if size > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kind)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """The records of the ARC files below ``path``, with headers and payloads if ``content``."""
    return _read(spark, path, arc_records, CONTENT if content else INDEX)


def read_warc(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """The records of the WARC files below ``path``, with headers and payloads if ``content``."""
    return _read(spark, path, warc_records, CAPTURE + ", headers binary, payload binary" if content else CAPTURE)


def find_revisits(index: DataFrame, prefer: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """The responses whose payload another one keeps: record_id and its ``original``.

    Of equal payloads, the response with the largest ``prefer`` keeps it, by default the
    latest.  A payload of more than a thousandth of all responses is one of a thousand at
    most; those are sent to every task, so that no common page gathers in one.
    """
    rows = index.filter((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)).select(
        "record_id", "payload_digest", "uri", "date", (F.col("date") if prefer is None else prefer).alias("prefer"))
    groups = rows.groupBy("payload_digest").agg(
        F.max(F.struct("prefer", "record_id", "uri", "date")).alias("original"), F.count("*").alias("n")).filter("n > 1")
    limit = rows.count() // 1000
    common = rows.join(F.broadcast(groups.filter(F.col("n") > limit)), "payload_digest", "left")
    rest = common.filter("n is null").drop("original", "n").join(groups.filter(F.col("n") <= limit), "payload_digest")
    found = common.filter("n is not null").unionByName(rest)
    return found.filter(F.col("record_id") != F.col("original.record_id")).select("record_id", "original")


def write_warc(records: DataFrame, revisits: DataFrame, path: str) -> None:
    """Write the rows of ``read_arc`` as WARC files below ``path``."""
    rows = records.join(revisits, "record_id", "left")
    original, response = F.col("original"), F.col("type") == "response"
    block = F.when(original.isNull(), F.concat("headers", "payload")).otherwise(F.col("headers"))

    def named(name: str, value: Column, start: str = "", end: str = "") -> Column:
        return F.concat(F.lit(f"{name}: {start}"), value, F.lit(end))  # null, and so left out, where the value is

    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), named("WARC-Type", F.when(original.isNotNull(), "revisit").otherwise(F.col("type"))),
        named("WARC-Record-ID", F.col("record_id"), "<", ">"), named("WARC-Date", F.col("date")),
        named("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("uri"))),
        named("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        named("WARC-Payload-Digest", F.when(response, F.col("payload_digest")), "sha1:"),
        named("WARC-Truncated", F.when(F.col("truncated"), F.lit("unspecified"))),
        named("WARC-Profile", F.when(original.isNotNull(), F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        named("WARC-Refers-To", original["record_id"], "<", ">"), named("WARC-Refers-To-Target-URI", original["uri"]),
        named("WARC-Refers-To-Date", original["date"]),
        named("X-Payload-Length", F.when(original.isNotNull(), F.col("payload_bytes").cast("string"))),
        named("Content-Type", F.when(response, F.lit("application/http;msgtype=response")).otherwise(F.col("content_type"))),
        named("Content-Length", F.octet_length(block).cast("string")))
    # The writer ends each row with a line feed, the last character of a record.
    record = F.concat(head.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r"))
    rows.select(record.cast("string").alias("value")).write.option("compression", "gzip").text(path)


def convert_archives(spark: SparkSession, arc_path: str, path: str, prefer: Column | None = None,
                     least_bytes: int = 0) -> None:
    """Write the ARC archives below ``arc_path`` as WARC archives to ``path/warc``, with an
    index of their records in ``path/index``."""
    read_arc(spark, arc_path, content=False).write.parquet(f"{path}/index")
    revisits = find_revisits(spark.read.parquet(f"{path}/index"), prefer, least_bytes)
    write_warc(read_arc(spark, arc_path), revisits, f"{path}/warc")
