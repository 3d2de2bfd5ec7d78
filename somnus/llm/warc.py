"""Web archives: write captures as WARC transactions and assemble them again.

A capture is three records: a request, a response (or a revisit, if another
capture holds the same payload), and metadata. The request and metadata name the
response they belong to in WARC-Concurrent-To; reading joins them on that
identifier into one nested row per capture.

Spark's text writer puts the end-of-record mark after every row, so executors
write valid gzipped archives to any file system Spark knows, with its commit
protocol, and a lost executor leaves no half-written archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.llm.storage import new_folder

#: An archive is read back as one value, which Spark limits to 2 GB. So its payloads make up no more than this, unless a single one does.
ARCHIVE_BYTES = 1 << 30
#: Pages up to each of these sizes share archives, so that a few large ones don't make all archives short.
PAGE_BYTES = (1 << 20, 1 << 25, 1 << 31)
_END = "\r\n\r\n"
_RECORD = ("record_id string, concurrent_to string, type string, uri string, date string, "
           "payload_bytes long, payload_digest string, payload binary, fields map<string,string>")


def base32_sha1(text: Column) -> Column:
    """Base32 SHA-1 of a string's UTF-8 bytes; five hexadecimal digits are four base32 ones."""
    digest = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_captures(pages: DataFrame, path: str | None = None, *, min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> str:
    """Write ``pages`` (page_id, url, html) as archives in the new folder
    ``path``, or one under the shared storage root, and return it.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest page_id is stored, the others refer to it. A null html
    is an empty payload, a null url leaves out the target. Rows equal in all
    three columns are one capture. Control characters in a url are escaped.
    """
    path = path or new_folder(pages.sparkSession, "warc")
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    largest = pages.agg(F.max("bytes")).first()[0] or 0
    copied = (pages.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1").select(F.col("digest").alias("known"), "original"))
    pages = pages.join(copied, F.col("digest") == F.col("known"), "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))

    def urn(kind: str, page: str) -> Column:
        h = F.md5(F.concat_ws(" ", F.lit(kind), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.col("digest"),
                              F.when(F.col(page).isNull(), F.coalesce("url", F.lit("")))))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    uri = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), r"[\x00-\x20\x7F]", "%20")
    target = F.coalesce(F.concat(F.lit("WARC-Target-URI: "), uri, F.lit("\r\n")), F.lit(""))
    response = urn("response", "page_id")

    def record(kind: Column | str, id_: Column, extra: Column, content: str, block: Column) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), id_, F.lit(f"\r\nWARC-Date: {date}\r\n"), target, extra,
                        F.lit(f"Content-Type: {content}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block)

    together = F.concat(F.lit("WARC-Concurrent-To: "), response, F.lit("\r\n"))
    host = F.coalesce(F.regexp_extract(uri, r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_END))
    refers = F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                                      urn("response", "original"), F.lit("\r\n"))).otherwise("")
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"))
    fields = F.concat(F.coalesce(F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")),
                      F.lit("payload_bytes: "), F.col("bytes").cast("string"), F.lit("\r\n"),
                      F.when(revisit, F.concat(F.lit("refers_to: "), F.col("original").cast("string"), F.lit("\r\n"))).otherwise(""))
    records = pages.select("bytes", F.explode(F.array(
        record("request", urn("request", "page_id"), together, "application/http;msgtype=request", F.concat(F.lit("GET / HTTP/1.1\r\nHost: "), host, F.lit(_END))),
        record(F.when(revisit, "revisit").otherwise("response"), response, F.concat(refers, digest), "application/http;msgtype=response",
               F.concat(http, F.when(revisit, "").otherwise(F.col("html")))),
        record("metadata", urn("metadata", "page_id"), together, "application/warc-fields", fields))).alias("record"))
    above = -1
    for upto in PAGE_BYTES:
        if above < 0 or largest > above:
            (records.where((F.col("bytes") > above) & (F.col("bytes") <= upto)).select("record").write.mode("error" if above < 0 else "append")
             .option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", 3 * max(1, ARCHIVE_BYTES // upto)).text(path))
        above = upto
    return path


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per WARC record below ``path``, gzipped or not. ``payload`` is
    the HTTP entity of responses, or null if ``payloads`` is off; a digest that
    doesn't fit its payload raises."""
    schema = pa.schema([("record_id", pa.string()), ("concurrent_to", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for row in parse_archive(content.as_buffer(), payloads):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _RECORD)


def parse_archive(content, payloads: bool = True):
    """The records of one archive's bytes, as dictionaries."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if bytes(content[:2]) == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        head = _fields(stream)
        block = stream.read(int(head["content-length"]))
        kind, digest = head["warc-type"], head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload, size, fields = None, None, None
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if digest not in (None, found):
                raise ValueError(f"{head['warc-record-id']}: payload digest is {found}, not {digest}")
            digest = found
        elif kind == "metadata":
            fields = list(_fields(io.BytesIO(block)).items())
        yield {"record_id": head["warc-record-id"], "concurrent_to": head.get("warc-concurrent-to"), "type": kind, "uri": head.get("warc-target-uri"),
               "date": head.get("warc-date"), "payload_bytes": size, "payload_digest": digest, "payload": payload if payloads else None, "fields": fields}


def _fields(stream) -> dict[str, str]:
    """Header fields up to an empty line or the end, with names in lower case."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_captures(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One nested row per capture: ``capture_id`` and the structs ``request``,
    ``response`` and ``metadata``, joined through their concurrent-to
    identifiers. A missing record leaves its struct null."""
    records = read_records(spark, path, payloads)
    kind, fields = F.col("type"), F.col("fields")
    pick = lambda which, *columns: F.first(F.when(which, F.struct(*columns)), ignorenulls=True)
    long = lambda name: F.get(F.map_values(F.map_filter(fields, lambda k, _: k == name)), F.lit(0)).cast("long").alias(name)
    captures = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        pick(kind == "request", "record_id", "uri", "date").alias("request"),
        pick(kind.isin("response", "revisit"), "record_id", kind.alias("record_type"), "uri", "date", "payload_bytes", "payload_digest", "payload").alias("response"),
        pick(kind == "metadata", "record_id", long("page_id"), long("payload_bytes"), long("refers_to")).alias("metadata"))
    # a revisit has no payload of its own; its length is in the metadata
    return captures.withColumn("response", F.when(F.col("response").isNotNull(), F.col("response").withField(
        "payload_bytes", F.coalesce("response.payload_bytes", "metadata.payload_bytes"))))
