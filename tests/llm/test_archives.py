import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm.archives import arc_to_warc, read_arc, read_warc, write_warc

FIELDS = {
    1: ("URL IP-address Archive-date Content-type Archive-length", ""),
    2: ("URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", " 200 - - 0 a.arc"),
}


def arc(version, blocks):
    """An ARC file of the given version, made up for the test."""
    names, more = FIELDS[version]
    start = f"{version} 0 Example\n{names}\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain{more} {len(start)}\n".encode() + start + b"\n"
    for url, block in blocks:
        out += f"{url} 192.0.2.1 20200102030405 text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


def http(payload):
    return b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload


LONG = b"<p>line\n\r\n\r\nWARC/1.0\r\nhttp://x 1 2 3 4\n" * 9
PAYLOADS = {
    "http://a.org/1": LONG,
    "http://a.org/2": b"",
    "http://a.org/with space": LONG,
    "http://a.org/3": "späť\n".encode(),
    "http://a.org/4": "späť\n".encode(),
    "http://a.org/5": bytes(range(256)) * 3,
}


@pytest.fixture(scope="module")
def archives(tmp_path_factory):
    folder = tmp_path_factory.mktemp("arc")
    answers = [(url, http(p)) for url, p in PAYLOADS.items()]
    (folder / "one.arc.gz").write_bytes(gzip.compress(arc(1, answers[:3])) + gzip.compress(b"\n"))
    (folder / "two.arc.gz").write_bytes(gzip.compress(arc(2, [*answers[3:], ("dns:a.org", b"192.0.2.1\n")])))
    return str(folder)


def test_reads_both_versions_by_declared_length(spark, archives):
    rows = read_arc(spark, archives).where("NOT url LIKE 'filedesc%'").collect()
    assert {r.url: bytes(r.payload) for r in rows} == PAYLOADS | {"dns:a.org": b"192.0.2.1\n"}
    assert all(r.intact and r.archive_date == "20200102030405" for r in rows)
    assert {r.version: r.status for r in rows} == {1: None, 2: "200"}


def test_warc_holds_the_same_payloads_once(spark, archives, tmp_path):
    records = arc_to_warc(read_arc(spark, archives), order=[F.col("url")])
    write_warc(records, str(tmp_path / "warc"))
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    assert sorted(r.record_type for r in rows) == ["resource"] + ["response"] * 5 + ["revisit"] + ["warcinfo"] * 2
    assert all(r.intact for r in rows) and len({r.record_id for r in rows}) == len(rows)
    by_url = {r.target_uri: r for r in rows}
    for url, payload in PAYLOADS.items():
        row = by_url[url]
        assert row.payload_digest == hashlib.sha256(payload).hexdigest() and row.date == "2020-01-02T03:04:05Z"
        if url == "http://a.org/with space":
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("revisit", by_url["http://a.org/1"].record_id, b"")
        else:
            assert (row.record_type, bytes(row.payload)) == ("response", payload)


def test_damaged_files_are_told(spark, tmp_path):
    whole = arc(1, [("http://a.org/1", http(b"x" * 500))])
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(whole[:-200]))
    (tmp_path / "odd.arc.gz").write_bytes(gzip.compress(b"not an archive\n"))
    (tmp_path / "empty.arc.gz").write_bytes(gzip.compress(b""))
    rows = read_arc(spark, str(tmp_path)).where("NOT url LIKE 'filedesc%'").collect()
    assert len(rows) == 2 and not any(r.intact for r in rows)
    warc = arc_to_warc(read_arc(spark, str(tmp_path)), order=[F.col("url")])
    assert warc.count() == 3
