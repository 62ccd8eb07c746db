"""Write web captures as WARC archives and assemble them again.

A capture is three records: the request, the response (or a revisit, if an equal
payload is already stored) and metadata.  Request and metadata name the response
in ``WARC-Concurrent-To``; reading joins the records on that identifier and gives
one nested row per capture.

Archives are written by Spark's text writer: a record ends with two line breaks,
which is set as the line separator.  They are read whole, file by file, so files
are kept to a bounded size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.llm.common import broadcast_if_small, scratch_path, stored
from dialnet.sources.tables import read_table

CRLF = "\r\n"
# Uncompressed bytes that an archive file holds on average, and read records per batch.
ARCHIVE_BYTES = 32 << 20
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, url string, payload_digest string, "
                 "payload_bytes long, payload binary, fields string")


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: Column, url: Column, content_type: str, block: Column, *headers: tuple[str, Column]) -> Column:
    """A whole record without the two line breaks that end it; headers with null values are left out."""
    lines = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id), ("WARC-Date", F.col("_date")), ("WARC-Target-URI", url),
             *headers, ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string"))]
    # concat is null, and so skipped by concat_ws, if the value is.
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in lines]),
                    F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write (page_id, url, html) as gzipped WARC archives to a new folder.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest page_id stores the payload and the others revisit it.
    Rows that share that id and payload all store it.  Null html is an empty
    payload; a page without an id stores its payload if no page with an id does.
    """

    @F.pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        return pd.Series([payload_digest(t.encode()) for t in texts], dtype=object)

    payloads = pages.select("page_id", F.coalesce("html", F.lit("")).alias("payload"),
                            # A line break in an address would end its header.
                            F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"))
    payloads = payloads.withColumn("digest", digests("payload"))
    firsts = stored(payloads.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"),
                                                   F.max(F.octet_length("payload")).alias("bytes")), "payload-digests")
    n, total = firsts.agg(F.sum("n"), F.sum(F.col("n") * F.col("bytes"))).first()
    per_file = max(1, int(3 * ARCHIVE_BYTES / (1_000 + (total or 0) / max(n or 1, 1))))

    revisit = (~F.col("page_id").eqNullSafe(F.col("first_id"))) & (F.col("bytes") >= min_revisit_bytes)
    rows = (payloads.join(broadcast_if_small(firsts), "digest").withColumn("revisit", revisit).withColumn("_date", F.lit(captured_at))
            .withColumns({name: F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")) for name in ("request", "response", "metadata")}))
    url, digest = F.col("url"), F.concat(F.lit("sha1:"), F.col("digest"))
    http = F.concat(F.lit(CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.col("bytes").cast("string"), F.lit(CRLF * 2))
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/]*://([^/?#]*)", 1)
    target = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/]*://[^/?#]*(.*)$", 1)
    fields = F.concat_ws(CRLF, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                         F.concat(F.lit("payload-length: "), F.col("bytes").cast("string")),
                         F.when(F.col("revisit"), F.concat(F.lit("first-page-id: "), F.col("first_id").cast("string"))))
    concurrent = ("WARC-Concurrent-To", F.col("response"))
    records = F.array(
        _record("request", F.col("request"), url, "application/http; msgtype=request",
                F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2)), concurrent),
        F.when(F.col("revisit"), _record(
            "revisit", F.col("response"), url, "application/http; msgtype=response", http, ("WARC-Payload-Digest", digest),
            ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(_record("response", F.col("response"), url, "application/http; msgtype=response",
                           F.concat(http, F.col("payload")), ("WARC-Payload-Digest", digest))),
        _record("metadata", F.col("metadata"), url, "application/warc-fields", fields, concurrent))
    (rows.select(F.explode(records).alias("record")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", per_file).text(path))


def parse_archive(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record; header names are in lower case.

    Blocks are taken by their stated length, so they may contain anything.  A
    record that is cut off ends the archive with a ValueError.
    """
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers.get("content-length", 0))
        block = archive.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record under ``path`` in ``RECORD_SCHEMA``.

    The payload is what follows the HTTP header of a response.  Its digest is
    computed from the bytes read; a revisit, which has none, gives its header's.
    """

    def read(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for contents in files:
            for content in contents["content"]:
                rows, size = [], 0
                raw = io.BytesIO(content)
                for headers, block in parse_archive(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw):
                    kind = headers.get("warc-type")
                    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    rows.append((headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-target-uri"),
                                 digest if payload is None else payload_digest(payload), None if payload is None else len(payload),
                                 payload if with_payload else None, block.decode("utf-8", "replace") if kind == "metadata" else None))
                    size += len(block) if with_payload else 500
                    if size > BATCH_BYTES:
                        yield _frame(rows, names)
                        rows, size = [], 0
                yield _frame(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, RECORD_SCHEMA)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with its ``request``, ``response`` and ``metadata`` records nested.

    Records belong together if they are concurrent to the same response.  A
    missing part is null; of several records of one kind the one with the
    smallest identifier is taken.
    """
    part = lambda *kinds: F.min(F.when(F.col("type").isin(*kinds), F.struct(*records.columns)))
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")))


def _field(name: str) -> Column:
    value = F.regexp_extract(F.coalesce("metadata.fields", F.lit("")), rf"(?m)^{name}: (-?[0-9]+)", 1)
    return F.nullif(value, F.lit("")).cast("long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and return the index of the captures as read back.

    The archives stay in a folder of their own below the checkpoint folder.
    """
    path = scratch_path(spark, "warc")
    write_captures(read_table(spark, data_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path, with_payload=False).drop("payload"))
    return captures.select(
        _field("page-id").alias("page_id"), F.coalesce("response.payload_bytes", _field("payload-length")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        _field("first-page-id").alias("refers_to"), F.col("response.url").alias("url"))
