"""Made-up ARC files of both versions, converted to WARC and read back."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from keytally.llm import warc

LINES = {1: "{url} 10.0.0.1 {date} {kind} {length}", 2: "{url} 10.0.0.1 {date} {kind} 200 - - 0 f.arc {length}"}
PAGE = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"


def arc(version, records):
    start = ("filedesc://f.arc", "20010203040506", "text/plain", f"{version} 0 crawl\nfields\n".encode(), None)
    return b"".join(LINES[version].format(url=url, date=date, kind=kind, length=length or len(body)).encode() + b"\n" + body + b"\n"
                    for url, date, kind, body, length in [start, *records])


RECORDS = {
    1: [("http://a.org/1", "20010203040506", "text/html", PAGE + b"same\r\n\r\nWARC/1.1 \x00\xff", None),
        ("http://a.org/a b", "200102030405", "text/html", PAGE, None),
        ("dns:a.org", "20010203040506", "text/dns", b"a.org 10.0.0.1", None)],
    2: [("http://a.org/2", "20020203040506", "text/html", PAGE + b"same\r\n\r\nWARC/1.1 \x00\xff", None),
        ("http://a.org/3", "never", "image/png", b"HTTP/1.0 200 OK\n\n\x89PNG\n", None),
        ("http://a.org/4", "20020203040506", "text/html", PAGE + b"cut", 900)],
}


@pytest.fixture
def archives(tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/v1.arc").write_bytes(arc(1, RECORDS[1]))
    whole = arc(2, RECORDS[2])
    (tmp_path / "arc/v2.arc.gz").write_bytes(gzip.compress(whole[:300]) + gzip.compress(whole[300:]))
    return tmp_path


def test_payloads_survive_the_conversion(spark, archives):
    warc.convert_archives(spark, f"{archives}/arc", f"{archives}/out")
    found = {r.uri: r for r in warc.read_warc(spark, f"{archives}/out/warc").collect() if r.type != "warcinfo"}
    assert len(found) == 6
    for url, _, _, body, _ in RECORDS[1] + RECORDS[2]:
        headers, payload = warc.split_http(body)
        row = found[url]
        assert bytes(row.headers) == headers and row.payload_bytes == len(payload) + (url[-1] == "4")
        if row.type != "revisit" and url[-1] != "4":
            assert bytes(row.payload) == payload
            assert row.payload_digest == b32encode(sha1(payload).digest()).decode()
    first, second = found["http://a.org/1"], found["http://a.org/2"]
    assert (first.type, first.refers_to, first.refers_to_uri) == ("revisit", second.record_id, second.uri)
    assert (first.payload_bytes, first.payload_digest) == (second.payload_bytes, second.payload_digest)
    assert (second.type, found["dns:a.org"].type) == ("response", "resource")
    assert found["http://a.org/a b"].date == "2001-02-03T04:05:00Z" and found["http://a.org/3"].date == "1970-01-01T00:00:00Z"


def test_conversion_repeats_itself_and_marks_cut_records(spark, archives):
    index = warc.read_arc(spark, f"{archives}/arc", content=False)
    rows = {r.record_id: r for r in index.collect()}
    assert len(rows) == 8 and rows == {r.record_id: r for r in index.collect()}
    assert [r.uri for r in rows.values() if r.truncated] == ["http://a.org/4"]
    oldest = warc.find_revisits(index, prefer=-warc.F.unix_timestamp("date", "yyyy-MM-dd'T'HH:mm:ss'Z'")).collect()
    assert [rows[r.record_id].uri for r in oldest] == ["http://a.org/2"]
    assert warc.find_revisits(index, least_bytes=1000).collect() == []


def test_many_copies_refer_to_one(spark):
    rows = [(f"id{i}", "response", f"u{i}", f"{i:05}", 3, "common" if i % 3 else f"d{i // 6}") for i in range(3000)]
    index = spark.createDataFrame(rows, "record_id string, type string, uri string, date string, payload_bytes long, payload_digest string")
    last = {r[5]: r[0] for r in rows}
    assert {r.record_id: r.original.record_id for r in warc.find_revisits(index).collect()} == {
        r[0]: last[r[5]] for r in rows if last[r[5]] != r[0]}


def test_a_damaged_header_is_an_error(tmp_path):
    with pytest.raises(ValueError, match="f.arc at byte"):
        list(warc.arc_records("x/f.arc", arc(1, []) + b"no header\n"))
