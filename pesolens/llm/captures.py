"""Web archives: write pages as WARC records and assemble records into captures.

A capture is three records: the request, the response (or a revisit of an equal payload) and
metadata.  Request and metadata name the response in ``WARC-Concurrent-To``.  Reading an archive
gives its records; :func:`assemble` joins them through those identifiers into one nested row per
capture.

Length and digest of a payload are taken from the bytes read back, not from what the headers say; a revisit
has those of the response it refers to, and none if that is missing.

Null pages have an empty payload; a null url is written as an empty target.  Pages with a repeated id become
one capture.  Payloads of at least
``REVISIT_BYTES`` bytes that occur more than once are stored once, with the largest page id.
Records that name no response of the archive are left out of captures.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesolens.llm.storage import written
from pesolens.sources.work_tables import drop

REVISIT_BYTES = 1000
# Archive files are read whole, one per task at a time, so they hold so many pages and bytes at most.
FILE_PAGES = 1000
FILE_BYTES = 256 << 20
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(kind: str) -> F.Column:
    return F.concat(F.lit(f"<urn:page:{kind}:"), F.col("page_id").cast("string"), F.lit(">"))


def _record(kind: F.Column | str, record_id: F.Column, headers: list, block: F.Column) -> F.Column:
    """One record as text; the writer adds the two line ends that close it."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)


def first_payloads(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Pages whose payload another page holds: ``page_id, refers_to`` (the largest such page id)."""
    large = pages.filter(F.col("bytes") >= least_bytes).select("page_id", "digest")
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
    return large.join(kept.filter("pages > 1").drop("pages"), "digest").filter("page_id < refers_to").drop("digest")


def write_archive(pages: DataFrame, path: str, file_pages: int = FILE_PAGES) -> None:
    """Write ``page_id, url, html`` as request, response or revisit, and metadata records."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"bytes": F.octet_length("html"), "digest": F.sha1(F.col("html").cast("binary"))}
    )
    # Only ids and digests meet their equals; the pages themselves move once, by their own id.
    revisits = written(first_payloads(rows.select("page_id", "digest", "bytes")), "revisits")
    rows = rows.join(revisits, "page_id", "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit(_END),
    )
    response = _record_id("response")
    refers_to = F.concat(F.lit("WARC-Refers-To: <urn:page:response:"), F.col("refers_to").cast("string"), F.lit(">"))
    answer = _record(
        F.when(again, "revisit").otherwise("response"),
        response,
        [
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
            F.when(again, F.lit(f"WARC-Profile: {_PROFILE}")),
            refers_to,
            F.lit("Content-Type: application/http; msgtype=response"),
        ],
        F.concat(http, F.when(again, "").otherwise(F.col("html"))),
    )
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), response)
    request = _record(
        "request", _record_id("request"),
        [concurrent, F.lit("Content-Type: application/http; msgtype=request")],
        F.lit("GET / HTTP/1.1\r\n\r\n"),
    )
    metadata = _record(
        "metadata", _record_id("metadata"), [concurrent, F.lit("Content-Type: application/warc-fields")],
        F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit("\r\n")),
    )
    records = rows.select(F.concat_ws(_END, request, answer, metadata).alias("value"))
    # The text writer closes each row with the line ends that close a record.
    largest = rows.agg(F.max("bytes")).first()[0] or 0
    file_pages = max(1, min(file_pages, FILE_BYTES // (largest + 2000)))
    records.write.options(lineSep=_END, maxRecordsPerFile=file_pages, compression="gzip").text(path)
    drop(revisits)


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of one archive file: type, identifiers and HTTP payload."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        body = data.index(b"\r\n\r\n", start) + 4
        lines = data[start : body - 4].decode().split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = body + int(fields["content-length"])
        block, length, digest = data[body:at], None, None
        if fields["warc-type"] in ("response", "revisit"):
            block = block.partition(b"\r\n\r\n")[2]
        if fields["warc-type"] == "response":
            length, digest = len(block), hashlib.sha1(block).hexdigest()
        yield {
            "record_id": fields["warc-record-id"], "type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
            "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
            "digest": digest, "length": length, "content": block,
        }


def read_archive(spark: SparkSession, path: str, contents: bool = True) -> DataFrame:
    """All records of the archives below ``path``; without ``contents`` that column is null."""
    text = ["record_id", "type", "uri", "concurrent_to", "refers_to", "digest"]
    kind = pa.schema([*[(c, pa.string()) for c in text], ("length", pa.int64()), ("content", pa.binary())])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                data = content.as_py()
                for record in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(record if contents else record | {"content": None})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kind)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=kind)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{c} string" for c in text) + ", length long, content binary")


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, uri``, and the structs ``request``, ``response``, ``metadata``.

    Of several records of one role that name the same response, the one with the smallest id counts.
    """
    answer = F.col("type").isin("response", "revisit")
    key = F.when(answer, F.col("record_id")).otherwise(F.col("concurrent_to"))
    whole = F.struct("record_id", "type", "uri", "refers_to", "digest", "length", "content")

    def one(role: F.Column, name: str) -> F.Column:
        return F.min_by(F.when(role, whole), F.when(role, F.col("record_id"))).alias(name)

    captures = (
        records.withColumn("capture_id", key)
        .filter("capture_id IS NOT NULL")
        .groupBy("capture_id")
        .agg(
            one(F.col("type") == "request", "request"), one(answer, "response"),
            one(F.col("type") == "metadata", "metadata"),
        )
        .filter("response IS NOT NULL")
    )
    named = records.filter("type = 'response'").groupBy(F.col("record_id").alias("_named")).agg(
        F.min(F.struct("digest", "length")).alias("_payload"))
    known = captures.join(named, F.col("response.refers_to") == F.col("_named"), "left")
    revisit = F.col("response.type") == "revisit"
    response = F.col("response").withField("digest", F.when(revisit, F.col("_payload.digest")).otherwise(F.col("response.digest")))
    response = response.withField("length", F.when(revisit, F.col("_payload.length")).otherwise(F.col("response.length")))
    return known.select("capture_id", F.col("response.uri").alias("uri"), "request", response.alias("response"), "metadata")
