"""Web archives (WARC): writing page captures and assembling them again from their records.

A capture is a request, a response and a metadata record. Request and metadata name
the response they belong to as concurrent, and reading joins them on that id into one
nested row. A payload that an archive already holds is written once; other
captures of it are revisit records without a body.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import new_run_folder
from stratum.sources.tables import read_table

#: Shorter payloads are stored with every capture.
REVISIT_FROM_BYTES = 1000
#: Bounds the size of an archive, which a task reads as a whole.
CAPTURES_PER_ARCHIVE = 5000
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "kind string, record_id string, capture_id string, target string, page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def _now():
    """The time of writing, the same in all records of a run."""
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def _record(kind, record_id, block, *headers):
    """One WARC record as a string column, without the empty lines that end it."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
             F.concat(F.lit("WARC-Date: "), _now()), *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a capture per row of `pages` (page_id, url, html) as compressed archives under `path`.

    Null html is an empty payload and a null url an empty target. Of equal payloads of
    1000 bytes or more, the capture with the largest page_id is the response and
    others revisit it; rows that repeat that page_id are all responses. Rows
    without a page_id never serve as the original of others. A revisit names the address and date of its original.
    """
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    originals = (rows.where(F.octet_length("html") >= REVISIT_FROM_BYTES).groupBy("digest")
                 .agg(F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")).where("n > 1")
                 .select("digest", F.col("first.page_id").alias("original"), F.col("first.url").alias("original_url")))
    known = rows.join(originals, "digest", "left").withColumn("capture", F.expr("uuid()"))
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    urn = lambda part: F.concat(F.lit("urn:uuid:"), "capture", F.lit(part))
    target = F.concat(F.lit("WARC-Target-URI: "), "url")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <"), urn(""), F.lit(">"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"),
                      F.lit(END), F.when(revisit, "").otherwise(F.col("html")))
    about = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), "page_id"), F.when(revisit, F.concat(F.lit("revisit-of-page: "), "original")))
    records = F.concat_ws(
        END,
        _record(F.lit("request"), urn("-request"), F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1" + END)), target, concurrent),
        _record(F.when(revisit, "revisit").otherwise("response"), urn(""), answer, target,
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"), F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
                F.when(revisit, F.concat(F.lit("WARC-Refers-To-Target-URI: "), "original_url")),
                F.when(revisit, F.concat(F.lit("WARC-Refers-To-Date: "), _now()))),
        _record(F.lit("metadata"), urn("-metadata"), about, target, concurrent))
    (known.select(records.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", CAPTURES_PER_ARCHIVE).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _records(content: bytes, payloads: bool) -> Iterator[tuple]:
    """The records of one archive, one after another."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        kind, own = head["warc-type"], head["warc-record-id"].strip("<>")
        size = digest = payload = page = original = None
        if kind in ("response", "revisit"):
            block.readline()
            size, digest = int(_headers(block).get("content-length", 0)), head.get("warc-payload-digest", "").removeprefix("sha1:")
            if kind == "response":
                payload = block.read()
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        elif kind == "metadata":
            about = _headers(block)
            page, original = (int(about[k]) if about.get(k) else None for k in ("page-id", "revisit-of-page"))
        yield (kind, own, head.get("warc-concurrent-to", own).strip("<>"), head.get("warc-target-uri"), page, original, size, digest,
               payload if payloads else None)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under `path`; capture_id is the response that a record belongs to."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 4 + [pa.int64()] * 3 + [pa.string(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in _records(content.as_py(), payloads):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if len(rows) == 3000 or size > 16 << 20:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id and the structs answer (response or revisit), request and metadata.

    A capture without its request or metadata has null there. Requests and metadata whose response is missing are left out.
    """
    def part(name: str, *kinds: str) -> DataFrame:
        return records.where(F.col("kind").isin(*kinds)).select("capture_id", F.struct(*(c for c in records.columns if c != "capture_id")).alias(name))

    return (part("answer", "response", "revisit").join(part("request", "request"), "capture_id", "left")
            .join(part("metadata", "metadata"), "capture_id", "left"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and report each capture's payload and whether it revisits another."""
    path = f"{new_run_folder(spark, 'archives')}/pages"
    write_archives(read_table(spark, folder, "pages"), path)
    found = assemble_captures(read_records(spark, path, payloads=False).persist())
    return found.select("metadata.page_id", "answer.payload_bytes", "answer.payload_digest",
                        F.col("answer.kind").alias("record_type"), "metadata.refers_to")
