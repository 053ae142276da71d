"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that
salvages what it can from damaged files.

The reader checks each record's version line, lengths, end and payload digest. After a failed
check it searches for the next gzip member or version line at which a record passes, and
reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.text import prepare_session

SHARE_FROM = 1000  # bytes from which an equal payload is stored once
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
BROADCAST_ROWS = 250_000
PAGE = "urn:x-page:"
CHUNK = 1 << 16
RECORDS = (
    "file string, offset long, length long, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def plan_records(pages: DataFrame) -> DataFrame:
    """Add `payload_digest` and `refers_to`: of pages with equal `html` of at least `SHARE_FROM` bytes
    the one with the largest `page_id` is stored, and the others refer to it."""
    prepare_session(pages.sparkSession)
    pages = pages.withColumn("_payload", F.coalesce("html", F.lit("")))
    pages = pages.withColumn("payload_digest", F.sha1(F.col("_payload").cast("binary")))
    shared = (
        pages.where(F.octet_length("_payload") >= SHARE_FROM)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("_stored"), F.min("page_id").alias("_other"))
        .where("_stored != _other")
        .select("payload_digest", "_stored")
        .checkpoint()
    )
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)  # spares a shuffle of all payloads; beyond that size Spark joins by shuffling
    return pages.join(shared, "payload_digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_stored")), F.col("_stored")))


def write_warc(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", records_per_file: int = 5000) -> None:
    """Write a record per row of `pages` (`page_id`, `url`, `html`) into WARC files in `folder`.

    A null `html` is an empty payload; line ends in a `url` are escaped, a null one is left out.
    Repeated rows have a record each; other columns are ignored. Spark's text writer makes the files,
    with the blank lines that end a record as its separator, so that any file system will do and a
    lost task leaves no half file.
    """
    end = "\r\n"
    size = F.octet_length("_payload")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "), size.cast("string"), F.lit(end * 2))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(end))
    page = lambda c: F.concat(F.lit(f"<{PAGE}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{end}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(captured_at)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", page("refers_to")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(size)).cast("string")),
        F.lit(end),
        http,
        F.when(revisit, "").otherwise(F.col("_payload")),
    )
    records = plan_records(pages).select(record.alias("value"))
    records.write.option("lineSep", end * 2).option("maxRecordsPerFile", records_per_file).text(folder)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (x.partition(b":") for x in head.split(b"\r\n") if b":" in x)
    return {k.strip().decode("utf-8", "replace").lower(): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _plain_record(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at `at`, and where it ends; None if any check fails."""
    version = VERSION.match(data, at)
    head_end = data.find(b"\r\n\r\n", at) if version else -1
    if head_end < 0:
        return None
    fields = _fields(data[version.end() : head_end])
    size = fields.get("content-length", "")
    if not size.isascii() or not size.isdigit() or len(size) > 18:
        return None
    end = head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    http = fields.get("content-type", "").startswith("application/http")
    body = data.find(b"\r\n\r\n", head_end + 4, end) + 4 if http else head_end + 4
    if body < head_end + 4:
        return None
    payload, revisit = data[body:end], fields.get("warc-type") == "revisit"
    digest, told = sha1(payload), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if told and not revisit and told.lower() != digest.hexdigest() and told.upper() != base64.b32encode(digest.digest()).decode():
        return None
    length = _fields(data[head_end + 4 : body]).get("content-length", "") if revisit and http else ""
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": told.lower() if revisit else digest.hexdigest(),
        "payload_bytes": int(length) if length.isascii() and length.isdigit() and len(length) < 19 else len(payload),
        "payload": payload,
    }, end + 4


def _member_record(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record in the gzip member that starts at `at`."""
    reader, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not reader.eof and fed < len(data):
            parts.append(reader.decompress(data[fed : fed + CHUNK]))
            fed += CHUNK
    except zlib.error:
        return None
    if not reader.eof:
        return None
    raw = b"".join(parts)
    found = _plain_record(raw, 0)
    return (found[0], min(fed, len(data)) - len(reader.unused_data)) if found and found[1] == len(raw) else None


def read_records(data: bytes) -> Iterator[dict]:
    """Records and gaps of a file, in order; together they cover every byte."""
    at = gap = 0
    while at < len(data):
        found = _member_record(data, at) if data[at] == 0x1F else _plain_record(data, at)
        if found:
            if gap < at:
                yield {"record_type": "gap", "offset": gap, "length": at - gap}
            yield found[0] | {"offset": at, "length": found[1] - at}
            at = gap = found[1]
        else:
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap < len(data):
        yield {"record_type": "gap", "offset": gap, "length": len(data) - gap}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in `folder`, plain or gzipped by record.

    Damaged stretches are rows of `record_type` `gap` with `offset` and `length` only. A revisit has
    the digest and size of the payload it refers to, and no payload of its own.
    """
    prepare_session(spark)
    names = [x.split()[0] for x in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, held = [], 0
                for record in read_records(content.as_py()):
                    rows.append(dict.fromkeys(names) | record | {"file": path.as_py()})
                    held += record["length"]
                    if held > CHUNK * 64:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, RECORDS)
