"""Web archives (WARC 1.1) with revisit records for repeated payloads.

Headers are shuffled by payload digest. Of records with equal payloads one
keeps its response, and the others become revisit records that refer to it.
Archives are written by Spark's text sink: its separator is the end of a
record. So writing is as safe from lost tasks as any table.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.batches import map_batches

LINE = "\r\n"
END = LINE + LINE
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_PREFIX = "urn:record:"
MIN_SHARED_BYTES = 1000
RECORDS_PER_FILE = 5000

RECORD_SCHEMA = (
    "record_id long, record_type string, uri string, date string, payload_digest string, refers_to long, payload binary"
)


def resolve_revisits(records: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Decide which records keep their payload.

    ``records`` has ``record_id`` (long), ``uri`` and ``payload`` (strings).
    Added are ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-1),
    ``record_type`` and ``refers_to``: of records with equal payloads of at
    least ``min_bytes`` bytes, the largest id stays a response, and the others
    are revisits that refer to it. Smaller payloads are always responses.

    A null payload is empty. Records without an id stay responses, and so do
    all copies of a repeated row whose id is the largest.
    """
    payload = F.coalesce("payload", F.lit(""))
    measured = records.select(
        "record_id",
        "uri",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    originals = (
        measured.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("record_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers = F.when(F.col("record_id") != F.col("original"), F.col("original"))
    return (
        measured.join(originals, "payload_digest", "left")
        .withColumn("refers_to", refers)
        .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
        .drop("original")
    )


def write_archive(records: DataFrame, path: str, date: str) -> None:
    """Write resolved records as gzip WARC files below ``path``, with fresh
    headers. ``date`` is the records' capture time (ISO, UTC). Control
    characters and spaces in an address are written as %20."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(END),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))

    def header(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE))

    def record_urn(column: str) -> F.Column:
        return F.concat(F.lit(f"<{RECORD_PREFIX}"), F.col(column).cast("string"), F.lit(">"))

    value = F.concat_ws(
        "",
        F.lit(f"WARC/1.1{LINE}"),
        header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", F.coalesce(record_urn("record_id"), F.lit(f"<{RECORD_PREFIX}>"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("uri", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("WARC-Refers-To", record_urn("refers_to")),
        F.when(revisit, header("WARC-Profile", F.lit(PROFILE))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block)),
        F.lit(LINE),
        block,
    )
    (
        records.select(value.alias("value")).write.option("lineSep", END).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an open archive."""
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        yield headers, block.partition(b"\r\n\r\n")[2]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below ``path``, one row each. A revisit's
    payload is null, and so is what a header lacks."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(RECORD_PREFIX)
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.binary()]
        names = ["record_id", "record_type", "uri", "date", "payload_digest", "refers_to", "payload"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, payload in records_of(gzip.open(io.BytesIO(content.as_py()))):
                    revisit = headers["warc-type"] == "revisit"
                    rows.append((
                        number(headers["warc-record-id"]), headers["warc-type"], headers.get("warc-target-uri"),
                        headers["warc-date"], headers["warc-payload-digest"].removeprefix("sha1:"),
                        number(headers.get("warc-refers-to")), None if revisit else payload,
                    ))
                    size += len(payload)
                    if size > 1 << 23:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return map_batches(files, run, RECORD_SCHEMA)


def resolved_lengths(records: DataFrame) -> DataFrame:
    """Join revisit records to the responses that they refer to, and return
    every record with the digest and length of its full payload."""
    digest = F.sha1("payload")
    length = F.octet_length("payload").cast("long")
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to"), digest.alias("payload_digest"), length.alias("payload_bytes")
    ).distinct()
    columns = ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = records.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to")
    return (
        responses.withColumn("payload_digest", digest).withColumn("payload_bytes", length).select(*columns)
        .unionByName(revisits.join(originals, "refers_to", "left").select(*columns))
    )
