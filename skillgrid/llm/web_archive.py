"""Deduplicated web archives: repeated payloads become revisit records.

Only headers (digest, length, page) are grouped to find the original of each
repeated payload. Pages then get their record type and are written as WARC/1.1
files with fresh headers, one gzip member for each record, so that tools can seek
to a record. Spark's text writer commits the files, on any file system it knows:
a member is written as one "line", and the line separator is an empty member,
which decompresses to nothing.
"""

from __future__ import annotations

import gzip
import io
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm.text import encoded
from skillgrid.session import new_work_path

EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
# Records are joined to pieces of this size, and a file holds so many pieces. The
# reader holds a file in memory.
PIECE_BYTES, FILE_PIECES = 2_000_000, 8
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = ("page_id long, url string, record_type string, payload_digest string, "
           "payload_bytes long, refers_to long")


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Adds refers_to: the page whose archived response has the same payload.

    `pages` has page_id, url and html; the payload is the html in UTF-8, and NULL
    counts as empty. Of equal payloads of at least `least_bytes` the one with the
    largest page_id is the response and refers to nothing, as do all smaller
    payloads. Rows that repeat the response's page_id are responses too.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload_digest"),
                         F.octet_length(payload).alias("payload_bytes"))
    originals = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
                 .where("pages > 1").drop("pages"))
    return (pages.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")),
                                            F.col("original")))
            .select("page_id", "url", "html", "payload_digest", "refers_to"))


def write_archives(resolved: DataFrame, path: str, written_at: datetime | None = None) -> None:
    """Writes the pages of `resolve_revisits` as WARC files into the new folder `path`."""
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches):
        members, size = [], 0
        for batch in batches:
            for page in zip(*(batch[name].to_pylist() for name in
                              ("page_id", "url", "html", "payload_digest", "refers_to"))):
                members.append(gzip.compress(_record(date, *page), 6, mtime=0))
                size += len(members[-1])
                if size >= PIECE_BYTES:
                    yield _piece(members)
                    members, size = [], 0
        if members:
            yield _piece(members)

    (resolved.mapInArrow(archive, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", EMPTY_MEMBER).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", FILE_PIECES).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, record_type, payload_digest, payload_bytes, refers_to.

    A revisit has no payload of its own; its payload_bytes are those of the
    response that it refers to.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _RECORD)
    responses = (records.where("record_type = 'response'")
                 .groupBy("payload_digest").agg(F.max("payload_bytes").alias("original_bytes")))
    return (records.join(responses, "payload_digest", "left")
            .select("page_id", "url", "record_type", "payload_digest",
                    F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "refers_to"))


def run_archive_revisits(spark: SparkSession, tables: str) -> DataFrame:
    """Archives the `pages` table and returns the records read back from the files."""
    path = new_work_path(spark, "archives")
    write_archives(resolve_revisits(spark.read.parquet(f"{tables}/pages.parquet")), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def _piece(members: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["value"])


def _record(date: str, page_id: int | None, url: str | None, html: str | None, digest: str,
            refers_to: int | None) -> bytes:
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _urn(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += encoded(html)
    else:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = urn[len("<urn:page:"):-1] if urn else ""
    return int(number) if number else None


def _parse(batches):
    for batch in batches:
        for content in batch["content"]:
            rows = list(_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))))
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64())]))


def _records(archive):
    while archive.readline():
        fields = {}
        while (line := archive.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = archive.read(int(fields["Content-Length"]))
        archive.read(4)
        response = fields["WARC-Type"] == "response"
        yield {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
               "record_type": fields["WARC-Type"],
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               "payload_bytes": len(block) - block.index(b"\r\n\r\n") - 4 if response else None,
               "refers_to": _page(fields.get("WARC-Refers-To"))}
