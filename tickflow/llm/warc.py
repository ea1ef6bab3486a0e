"""Web archives: pages written as WARC records, and captures assembled from archives.

A capture is up to three records that name each other in ``WARC-Concurrent-To``: the request,
the response (or a revisit of an earlier equal payload) and metadata. Records are written and
read by Spark's text source, with the blank lines between records as its line separator, so
archives can lie in any store that Spark reaches. Archives are gzip files, one task each; a
payload that itself holds a record boundary is put together again by its stated length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.scratch import Scratch

VERSION = "WARC/1.1"
#: What ends one record and begins the next.
BOUNDARY = "\r\n\r\nWARC/1."
#: Equal payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 100


def _lines(*lines: str | Column) -> Column:
    """Header lines joined by CRLF; a null line is left out."""
    return F.concat_ws("\r\n", *[F.lit(line) if isinstance(line, str) else line for line in lines])


def _record(kind: str | Column, record_id: Column, uri: Column, content_type: str, block: Column, *more: Column) -> Column:
    """A record without the two line ends that close it."""
    head = _lines(
        VERSION,
        F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        *more,
        f"Content-Type: {content_type}",
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(head, F.lit("\r\n\r\n"), block)


def write_pages(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as the records of one capture.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the smallest
    id is stored as the response; the others become revisits of it. A null page is an empty
    payload, a null URL an empty URI. Each row must have its own id.
    """
    scratch = Scratch(pages.sparkSession, "pages")
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    long = keyed.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
    firsts = long.groupBy(F.col("digest").alias("copied")).agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    firsts = scratch.save(firsts, "firsts")  # only payloads with copies; Spark then knows how large this is
    rows = keyed.join(firsts, F.col("digest") == F.col("copied"), "left")

    name = lambda page, part: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(f":{part}>"))
    page = F.col("page_id")
    revisit = F.coalesce((F.col("first") != page) & (F.octet_length("html") >= MIN_REVISIT_BYTES), F.lit(False))
    dated = F.lit(f"WARC-Date: {date}")
    answers = F.concat(F.lit("WARC-Concurrent-To: "), name(page, "response"))
    reply = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=UTF-8", F.concat(F.lit("Content-Length: "), F.octet_length("html").cast("string")))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        name(page, "response"),
        F.col("url"),
        "application/http;msgtype=response",
        F.concat(reply, F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html"))),
        dated,
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first"), "response"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
    )
    request = _record("request", name(page, "request"), F.col("url"), "application/http;msgtype=request", F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n")), dated, answers)
    metadata = _record("metadata", name(page, "metadata"), F.col("url"), "application/warc-fields", F.concat(F.lit("page: "), page.cast("string")), dated, answers)
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("record"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


_FIELD = re.compile(rb"(?m)^([!-9;-~]+):[ \t]*(.*?)\r?$")


def _whole_records(texts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, from the text between record boundaries.

    A text may still hold boundaries: after a block that itself ends in blank lines, Spark's line
    reader overlooks one that its read buffer cuts.
    """
    pieces = (piece for text in texts for piece in text.split(BOUNDARY.encode()))
    for piece in pieces:
        head, _, block = piece.partition(b"\r\n\r\n")
        fields = {k.decode("latin-1").lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(head)}
        length = int(fields.get("content-length", "0") if fields.get("content-length", "0").isdigit() else 0)
        parts, size = [block], len(block)
        while size < length and (more := next(pieces, None)) is not None:
            parts += [BOUNDARY.encode(), more]
            size += len(BOUNDARY) + len(more)
        if "warc-type" in fields:
            yield fields, b"".join(parts)[:length]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives under ``path``.

    Columns: ``type``, ``record_id``, ``concurrent_to``, ``refers_to``, ``uri``, ``date``, ``payload_digest`` (as
    written), ``http_length`` (the Content-Length an HTTP block states) and ``payload`` (an HTTP block's
    body, any other block whole). Missing fields are null; text that is no record is skipped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date", "warc-payload-digest"]
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            kinds = [pa.string()] * len(names) + [pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], RECORD.names)

        for fields, block in _whole_records(piece.as_py() for b in batches for piece in b.column(0)):
            payload, length = block, None
            if fields.get("content-type", "").startswith("application/http"):
                head, _, payload = block.partition(b"\r\n\r\n")
                found = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                length = int(found[1]) if found else None
            rows.append((*[fields.get(name) for name in names], length, payload))
            size += len(payload)
            if size > 4 << 20 or len(rows) >= 5000:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    pieces = spark.read.option("lineSep", BOUNDARY).text(path)
    return pieces.select(F.col("value").cast("binary").alias("piece")).mapInArrow(run, "type string, record_id string, concurrent_to string, refers_to string, uri string, date string, payload_digest string, http_length long, payload binary")


RECORD = pa.schema([(name, pa.string()) for name in ("type", "record_id", "concurrent_to", "refers_to", "uri", "date", "payload_digest")] + [("http_length", pa.int64()), ("payload", pa.binary())])


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit, with the request and the metadata that name it.

    Columns: ``capture_id`` (the response's record id), ``uri``, ``date`` and the structs ``response``,
    ``request`` and ``metadata``; a capture without one of the latter has null there. Of several
    records of one kind for a capture, that with the smallest id counts; requests and metadata
    whose response is missing are left out.
    """
    answer = F.struct("type", "record_id", "refers_to", "payload_digest", "http_length", "payload").alias("response")
    responses = records.where("type in ('response', 'revisit')").select(F.col("record_id").alias("capture_id"), "uri", "date", answer)
    sides = records.where("type in ('request', 'metadata') and concurrent_to is not null")
    part = F.struct("record_id", "payload")
    side = sides.groupBy("concurrent_to").agg(*[F.min(F.when(F.col("type") == kind, part)).alias(kind) for kind in ("request", "metadata")])
    return responses.join(side, F.col("capture_id") == F.col("concurrent_to"), "left").drop("concurrent_to")
