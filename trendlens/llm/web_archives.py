"""Web archives (WARC files): writing captured pages, and reading captures back.

A capture is several records: the request, the response and metadata.  They name each
other through WARC-Concurrent-To and may stand anywhere in an archive, or in different
ones.  Reading parses records apart and then joins them into one row per capture.

A page whose payload another page has too is written as a revisit that names the
response holding it, so every payload of some size is stored once.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import cut_lineage, numbered_rows
from trendlens.operators.joins import bounded_broadcast
from trendlens.session import new_folder

END = "\r\n"
# Between two records, and so between the lines of the text files that hold them.
RECORD_END = END + END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored again: a revisit record would hardly be smaller.
LEAST_REVISITED = 1000
FILE_BYTES = 64 << 20
ROWS_AT_ONCE = 2000

RECORD_FIELDS = {
    "record_id": pa.string(),
    "kind": pa.string(),
    "concurrent_to": pa.list_(pa.string()),
    "target_uri": pa.string(),
    "captured_at": pa.string(),
    "refers_to": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "fields": pa.map_(pa.string(), pa.string()),
    "payload": pa.binary(),
}
RECORD_SCHEMA = (
    "record_id string, kind string, concurrent_to array<string>, target_uri string, captured_at string, "
    "refers_to string, payload_bytes long, payload_digest string, fields map<string,string>, payload binary"
)


# Writing ------------------------------------------------------------------------------


def record_id(archive: str, kind: str, place: Column) -> Column:
    """A UUID that depends on the archive, the kind of record and the page's place alone."""
    digest = F.md5(F.concat(F.lit(f"{archive}/{kind}/"), place.cast("string")))
    groups = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its end; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END))
    return F.concat(F.concat_ws("", F.lit(f"WARC/1.1{END}"), *lines, length), F.lit(END), block)


def one_line(text: Column) -> Column:
    """Text that cannot end its header line: line breaks become percent codes."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def repeated_payloads(pages: DataFrame, least: int) -> DataFrame:
    """Payloads of ``least`` bytes or more on several pages, and the page that keeps each one.

    That is the page with the largest page_id, the last written among equal ids.
    """
    keeper = F.max(F.struct("page_id", "place"))["place"]
    groups = pages.where(F.col("bytes") >= least).groupBy("digest").agg(keeper.alias("keeper"), F.count("*").alias("n"))
    return groups.where("n > 1").select("digest", "keeper")


def write_archives(
    pages: DataFrame, path: str, captured_at: dt.datetime | None = None, least_revisited: int = LEAST_REVISITED
) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a capture into WARC files under ``path``.

    A capture is a response or revisit record, its request, and metadata with the page_id.
    A null html is an empty payload; a null url or page_id is left out of the records.  Files
    are compressed and hold about ``FILE_BYTES`` each, so a reader can take one whole.
    """
    archive = uuid.uuid4().hex
    now = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("row.html", F.lit(""))
    rows = numbered_rows(pages.select("page_id", "url", "html")).select(
        "place", F.col("row.page_id").alias("page_id"), F.col("row.url").alias("url"), html.alias("html"),
        F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("bytes"),
    )
    mean = rows.agg(F.avg("bytes")).first()[0] or 0
    repeated = cut_lineage(repeated_payloads(rows, least_revisited))
    rows = rows.join(bounded_broadcast(repeated), "digest", "left")
    size = F.col("bytes").cast("string")
    revisits = F.col("keeper") != F.col("place")
    kind = F.when(revisits, "revisit").otherwise("response")
    own, uri = record_id(archive, "response", F.col("place")), one_line(F.col("url"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size, F.lit(RECORD_END)
    )
    response = record(
        [
            ("WARC-Type", kind),
            ("WARC-Record-ID", own),
            ("WARC-Date", F.lit(now)),
            ("WARC-Target-URI", uri),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(revisits, REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(revisits, record_id(archive, "response", F.col("keeper")))),
            ("Content-Type", F.lit("application/http;msgtype=response")),
        ],
        F.concat(http, F.when(revisits, "").otherwise(F.col("html"))),
    )

    def beside(name: str, content_type: str, block: Column) -> Column:
        """A record of the same capture."""
        return record(
            [
                ("WARC-Type", F.lit(name)),
                ("WARC-Record-ID", record_id(archive, name, F.col("place"))),
                ("WARC-Date", F.lit(now)),
                ("WARC-Target-URI", uri),
                ("WARC-Concurrent-To", own),
                ("Content-Type", F.lit(content_type)),
            ],
            block,
        )

    request = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{RECORD_END}"))
    fields = F.concat_ws("", F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit(END)))
    records = (
        beside("request", "application/http;msgtype=request", request),
        response,
        beside("metadata", "application/warc-fields", fields),
    )
    (
        rows.select(F.concat_ws(RECORD_END, *records).alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 1500))))
        .text(path)
    )


# Reading ------------------------------------------------------------------------------


def header_fields(lines: Iterator[bytes]) -> list[tuple[str, str]]:
    """Named values up to an empty line; names are lower-cased, and indented lines go on with the last value."""
    out: list[tuple[str, str]] = []
    for line in lines:
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and out:
            out[-1] = (out[-1][0], f"{out[-1][1]} {text.strip()}")
        elif ":" in text:
            name, value = text.split(":", 1)
            out.append((name.strip().lower(), value.strip()))
    return out


def hex_digest(labelled: str | None) -> str | None:
    """``sha1:`` and a base32 or hex value as bare lower-case hex; other digests give null."""
    name, _, value = (labelled or "").partition(":")
    if name.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of an HTTP message."""
    stream = io.BytesIO(block)
    stream.readline()
    fields = dict(header_fields(stream))
    return fields, block[stream.tell():]


def parsed_records(path: str, content: bytes, payloads: bool) -> Iterator[tuple]:
    """The request, response, revisit, resource and metadata records of one archive.

    Blocks are taken by their stated length, so a payload may hold anything, even records.
    An archive that ends within a record, or states no length, is an error.
    """
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: no record starts with {line[:40]!r}")
        headers = header_fields(stream)
        named = dict(headers)
        length = int(named.get("content-length", -1))
        block = stream.read(length) if length >= 0 else b""
        if len(block) != length:
            raise ValueError(f"{path}: record {named.get('warc-record-id')} is cut short")
        kind = named.get("warc-type", "").lower()
        if kind not in ("request", "response", "revisit", "resource", "metadata"):
            continue
        fields, payload = {}, block
        if named.get("content-type", "").replace(" ", "").startswith("application/http"):
            fields, payload = http_payload(block)
        elif kind == "metadata":
            fields = dict(header_fields(io.BytesIO(block)))
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        if kind == "revisit":
            # The payload stands in another record; this one states its digest and length.
            size = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else None
            digest = hex_digest(named.get("warc-payload-digest"))
        yield (
            named.get("warc-record-id"), kind, [v for k, v in headers if k == "warc-concurrent-to"],
            named.get("warc-target-uri"), named.get("warc-date"), named.get("warc-refers-to"), size, digest,
            list(fields.items()), payload if payloads and kind != "revisit" else None,
        )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path``, compressed or not, one row each."""

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), RECORD_FIELDS.values())]
        return pa.RecordBatch.from_arrays(columns, names=list(RECORD_FIELDS))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for name, content in zip(files.column("path"), files.column("content")):
                rows, held = [], 0
                for row in parsed_records(name.as_py(), content.as_py(), payloads):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) == ROWS_AT_ONCE or held > FILE_BYTES // 4:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One nested row per capture: its response, revisit or resource with request and metadata.

    Returns record_id, kind, target_uri, captured_at, refers_to, payload_bytes, payload_digest
    (both of the full payload, also for revisits), response_fields, payload (null for revisits or
    without ``payloads``), request and metadata (an array).  Records meet where either
    names the other as concurrent.  Requests and metadata whose response is in no
    archive under ``path`` form a row of their own with a null kind.
    """
    records = read_records(spark, path, payloads)
    main = F.col("kind").isin("response", "revisit", "resource")
    beside = records.where(~main).drop("payload")
    # Some crawlers name the request in the response, and not the other way round.
    named = records.where(main & (F.size("concurrent_to") > 0))
    named = named.select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("record_id"))
    named = named.groupBy("record_id").agg(F.min("capture").alias("capture"))
    beside = beside.join(named, "record_id", "left").withColumn(
        "capture", F.coalesce("capture", F.try_element_at("concurrent_to", F.lit(1)), "record_id")
    )
    detail = F.struct("record_id", "captured_at", "payload_bytes", "payload_digest", "fields")
    beside = beside.groupBy("capture").agg(
        F.min_by(detail, F.when(F.col("kind") == "request", F.col("record_id"))).alias("request"),
        F.collect_list(F.when(F.col("kind") == "metadata", detail)).alias("metadata"),
    )
    captured = records.where(main).withColumnRenamed("fields", "response_fields").drop("concurrent_to")
    return captured.join(beside, captured["record_id"] == beside["capture"], "full").select(
        F.coalesce("record_id", "capture").alias("record_id"),
        *[c for c in captured.columns if c != "record_id"], "request", "metadata",
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages into archives, and describe each page's capture as read back."""
    path = new_folder(spark, "web-archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    captures = page_captures(spark, path)
    stored = new_folder(spark, "web-captures")
    captures.write.parquet(stored)
    return with_originals(spark.read.parquet(stored))


def page_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures of ``write_archives`` with the page_id that their metadata states."""
    fields = F.try_element_at("metadata", F.lit(1))["fields"]
    return read_captures(spark, path, payloads=False).select(
        F.try_element_at(fields, F.lit("page_id")).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "record_id", "refers_to",
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Replace the record that a revisit refers to by that record's page_id."""
    wanted = captures.where(F.col("refers_to").isNotNull()).select(F.col("refers_to").alias("record_id")).distinct()
    originals = captures.join(wanted, "record_id", "left_semi")
    originals = originals.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"))
    return captures.join(bounded_broadcast(originals), "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original").alias("refers_to")
    )
