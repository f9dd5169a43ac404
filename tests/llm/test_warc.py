"""Archives: exact round trip and assembly of captures."""

import base64
import hashlib

from fareflow.llm.warc import assemble_captures, mark_revisits, read_archives, write_archives

SCHEMA = "n long, record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, date string, http_head string, payload binary"
HEAD = "HTTP/1.1 200 OK\r\nServer: x"


def response(n, payload, with_=None):
    return (n, f"urn:r:{n}", "response", with_, None, f"http://x/{n}", "2024-01-01T00:00:00Z", HEAD, payload)


def other(kind, name, with_, payload=None):
    return (None, name, kind, with_, None, "http://x", "2024-01-01T00:00:00Z", "GET / HTTP/1.1" if kind == "request" else None, payload)


def round_trip(spark, scratch, rows, min_bytes=0):
    records = spark.createDataFrame(rows, SCHEMA).repartition(3)
    write_archives(mark_revisits(records, "n", min_bytes), f"{scratch}/warc")
    return read_archives(spark, f"{scratch}/warc")


def test_payloads_come_back(spark, scratch):
    # Made-up payloads: bytes that aren't text, and a record inside a record.
    inner = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n\r\n\r\n"
    payloads = [b"", None, b"\r\n\r\n", inner, inner, bytes(range(256)) * 3, "é\n".encode() * 50_000, b"a", b"a"]
    rows = [response(n, p) for n, p in enumerate(payloads)]
    got = {r.record_id: r for r in round_trip(spark, scratch, rows).collect()}
    assert len(got) == len(rows)
    first = {}
    for n, payload in enumerate(payloads):
        full, r = payload or b"", got[f"urn:r:{n}"]
        assert (r.payload_bytes, r.payload_digest) == (len(full), base64.b32encode(hashlib.sha1(full).digest()).decode())
        if full in first:
            assert (r.type, r.refers_to, r.payload) == ("revisit", f"urn:r:{first[full]}", None)
        else:
            first[full] = n
            assert (r.type, r.refers_to, bytes(r.payload)) == ("response", None, full)


def test_short_payloads_stay_responses(spark, scratch):
    rows = [response(n, p) for n, p in enumerate([b"ab", b"ab", b"abc", b"abc"])]
    got = sorted((r.record_id, r.type) for r in round_trip(spark, scratch, rows, min_bytes=3).collect())
    assert [t for _, t in got] == ["response", "response", "response", "revisit"]


def test_assembly(spark, scratch):
    rows = [
        response(1, b"one"), other("request", "q1", ["urn:r:1"]), other("metadata", "m1", ["q1"], b"a: 1"), other("metadata", "m2", ["urn:r:1"], b"a: 2"),
        response(2, b"two", ["q2"]), other("request", "q2", None),
        response(3, b"three"), other("request", "q4", ["urn:gone"]),
    ]
    rows.append(rows[1])  # a record that was stored twice
    got = {r.capture_id: r for r in assemble_captures(round_trip(spark, scratch, rows)).collect()}
    assert set(got) == {"urn:r:1", "urn:r:2", "urn:r:3", "urn:gone"}
    one = got["urn:r:1"]
    assert (one.request.record_id, one.metadata.record_id, one.n_requests, one.n_metadata) == ("q1", "m1", 1, 2)
    assert got["urn:r:2"].request.record_id == "q2"
    assert got["urn:r:3"].request is None and got["urn:r:3"].n_metadata == 0
    assert got["urn:gone"].response is None and got["urn:gone"].request.record_id == "q4"
