"""Web archive (WARC) records: write them, read them back, assemble captures.

A crawler stores one fetch as several records: the request, the response (or a
*revisit* record that points to an earlier response with the same payload) and
metadata, tied together by ``WARC-Concurrent-To``. ``assemble_captures`` joins
them again into one nested row per fetch.

Records travel as rows with these columns: ``record_id``, ``type``,
``concurrent_to`` (array of record ids), ``refers_to``, ``target_uri``,
``date``, ``http_head`` (status or request line and header fields, text) and
``payload`` (binary).

Archives are written and read by Spark's text source with the record boundary
as line separator, so any storage that Spark knows works, commits are atomic
per task, and no file is ever held in memory. Files are gzipped as a whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import slices
from fareflow.storage import cut_lineage

# What lies between two records: the end of one and the start of the next.
_RECORD_END = "\r\n\r\n"
_BOUNDARY = _RECORD_END + "WARC/1."
_CAPTURES = ("response", "revisit", "resource")

RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
    "http_head string, payload binary, payload_bytes long, payload_digest string"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(records: DataFrame, order: str, min_bytes: int = 0) -> DataFrame:
    """``records`` with repeated response payloads turned into revisits.

    Of responses with equal payloads of at least ``min_bytes``, the one with
    the smallest ``order`` stays a response; the others lose their payload and
    refer to it. Payload length and digest are added and describe the full
    payload; a null payload counts as empty. Only ids and digests are grouped,
    so a payload that a third of all pages share costs one small row each.
    """
    full = F.coalesce("payload", F.lit(b""))
    records = records.withColumn("payload_bytes", F.octet_length(full).cast("long")).withColumn("payload_digest", base32_sha1(full))
    long_enough = records.where((F.col("type") == "response") & (F.col("payload_bytes") >= min_bytes)).select("record_id", order, "payload_digest")
    firsts = (
        long_enough.groupBy("payload_digest").agg(F.min(F.struct(order, "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("payload_digest", F.col("first.record_id").alias("first_id"))
    )
    revisits = (
        long_enough.join(firsts, "payload_digest").where("record_id != first_id")
        .groupBy("record_id").agg(F.min("first_id").alias("first_id"))
    )
    again = F.col("first_id").isNotNull() & (F.col("type") == "response")
    return records.join(revisits, "record_id", "left").select(
        "record_id", F.when(again, "revisit").otherwise(F.col("type")).alias("type"), "concurrent_to",
        F.when(again, F.col("first_id")).otherwise(F.col("refers_to")).alias("refers_to"), "target_uri", "date", "http_head",
        F.when(~again, F.col("payload")).alias("payload"), "payload_bytes", "payload_digest",
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Writes rows of ``mark_revisits`` as WARC/1.1 files, one per task.

    HTTP records keep their head; a revisit keeps that of the response it
    stands for, whose ``Content-Length`` tells the payload's size.
    """
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    http = F.col("http_head").isNotNull()
    response = F.col("type").isin("response", "revisit")
    head = F.when(http, F.concat("http_head", F.lit("\r\n"), F.when(response, F.concat(F.lit("Content-Length: "), "payload_bytes", F.lit("\r\n"))).otherwise(""), F.lit("\r\n"))).otherwise("")
    block = F.concat(F.encode(head, "UTF-8"), F.coalesce("payload", F.lit(b"")))
    kind = F.when(~http, "application/warc-fields").when(F.col("type") == "request", "application/http;msgtype=request").otherwise("application/http;msgtype=response")
    fields = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), "type", F.lit("\r\n"),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        F.concat_ws("", F.transform(F.coalesce("concurrent_to", F.array().cast("array<string>")), lambda x: F.concat(F.lit("WARC-Concurrent-To: <"), x, F.lit(">\r\n")))),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("target_uri", r"[\r\n]", " ")), line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.when(response, F.concat(F.lit("sha1:"), "payload_digest"))),
        line("Content-Type", kind), F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"),
    )
    # A cast from binary to text keeps the bytes, whatever they are.
    text = records.withColumn("block", block).select(F.concat(F.encode(fields, "UTF-8"), F.col("block")).cast("string").alias("value"))
    text.write.option("lineSep", _RECORD_END).option("compression", "gzip").text(folder)


def _parse(record: bytes, with_payload: bool) -> tuple | None:
    """A row of RECORD_SCHEMA, or None for a record that isn't complete."""
    fields, _, block = record.partition(b"\r\n\r\n")
    named: dict[str, list[str]] = {}
    for field in fields.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = field.partition(":")
        named.setdefault(name.strip().lower(), []).append(value.strip())
    length = int(named.get("content-length", ["0"])[0])
    if len(block) < length:
        return None
    block, one = block[:length], lambda name: named.get(name, [None])[0]
    ids = [x.strip("<>") for x in named.get("warc-concurrent-to", [])]
    head, payload = None, block
    if (one("content-type") or "").startswith("application/http"):
        raw, _, payload = block.partition(b"\r\n\r\n")
        head = raw.decode("utf-8", "replace")
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = one("warc-type")
    if kind == "revisit":
        lengths = [x.partition(":")[2] for x in (head or "").split("\r\n") if x.lower().startswith("content-length:")]
        size, digest, payload = int(lengths[-1]) if lengths else None, (one("warc-payload-digest") or "").removeprefix("sha1:") or None, None
    refers = one("warc-refers-to")
    return (
        (one("warc-record-id") or "").strip("<>"), kind, ids, refers and refers.strip("<>"), one("warc-target-uri"), one("warc-date"),
        head, payload if with_payload else None, size, digest,
    )


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of a folder of gzipped WARC files, as RECORD_SCHEMA.

    Payload length and digest are taken from the bytes read, for revisits from
    what their record says. A payload that holds a record boundary of its own
    is put together again by its ``Content-Length``.
    """
    kinds = [pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 4, pa.binary(), pa.int64(), pa.string()]
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, open_record = None, b""
        for batch in slices(batches):
            rows = []
            for path, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if path != file and open_record:
                    raise ValueError(f"{file} ends inside a record")
                piece = open_record + _BOUNDARY.encode() + piece if open_record else piece
                row = _parse(piece, with_payload) if piece else None
                file, open_record = path, piece if piece and row is None else b""
                if row:
                    rows.append(row)
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if open_record:
            raise ValueError(f"{file} ends inside a record")

    lines = spark.read.option("lineSep", _BOUNDARY).text(folder)
    return lines.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response`` (a response,
    revisit or resource record), ``request``, ``metadata``.

    Records belong together when one names the other in ``concurrent_to``, in
    either direction, or both name a third. A record read twice counts once;
    of several requests or metadata records the one with the smallest id is
    shown, and ``n_requests`` and ``n_metadata`` count them. Requests and
    metadata whose capture isn't there keep a row, with a null response.
    """
    is_capture = F.col("type").isin(*_CAPTURES)
    body = [c for c in records.columns if c != "record_id"]
    captures = records.where(is_capture).dropDuplicates(["record_id"]).select("record_id", F.struct("record_id", *body).alias("response"))
    # Everything but the captures' payloads, so that those are read only once more.
    light = cut_lineage(records.withColumn("payload", F.when(~is_capture, F.col("payload"))))
    named = light.select("record_id", is_capture.alias("x"), F.explode("concurrent_to").alias("other"))
    ids = light.select(F.col("record_id").alias("other"), is_capture.alias("y")).distinct()
    met = named.join(ids, "other")
    to_capture = met.where("y and not x").select("record_id", F.col("other").alias("owner")).union(
        met.where("x and not y").select(F.col("other").alias("record_id"), F.col("record_id").alias("owner"))
    ).groupBy("record_id").agg(F.min("owner").alias("owner"))
    through = (
        met.where("not x and not y").select("record_id", "other")
        .join(to_capture.select(F.col("record_id").alias("other"), F.col("owner").alias("via")), "other")
        .groupBy("record_id").agg(F.min("via").alias("via"))
    )
    rest = (
        light.where(~is_capture).dropDuplicates(["record_id"]).join(to_capture, "record_id", "left").join(through, "record_id", "left")
        .withColumn("capture_id", F.coalesce("owner", "via", F.col("concurrent_to")[0], "record_id"))
    )
    own = F.struct("record_id", *body)
    of = lambda kind: F.col("type") == kind
    rest = rest.groupBy("capture_id").agg(
        F.min_by(F.when(of("request"), own), F.when(of("request"), F.col("record_id"))).alias("request"),
        F.min_by(F.when(of("metadata"), own), F.when(of("metadata"), F.col("record_id"))).alias("metadata"),
        F.count_if(of("request")).alias("n_requests"), F.count_if(of("metadata")).alias("n_metadata"),
    )
    return captures.withColumnRenamed("record_id", "capture_id").join(rest, "capture_id", "full").select(
        "capture_id", "response", "request", "metadata",
        F.coalesce("n_requests", F.lit(0)).alias("n_requests"), F.coalesce("n_metadata", F.lit(0)).alias("n_metadata"),
    )
