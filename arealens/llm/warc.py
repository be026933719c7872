"""Web archives (WARC 1.1) written in shards that come out the same on every run.

Pages are sorted by id into ranges; each range rolls its files by compressed
size. Every record is a gzip member of its own, and headers and digests are made
anew from the payload. Of pages with equal payloads the one with the largest id
is stored as a response and the others refer to it. Files appear under their
names only after the manifest of successful tasks is written.

Results for odd input: a NULL html is an empty payload; a NULL url has no
target URI; a NULL id stays NULL; rows that repeat an id and payload are equal
records, all responses if the id is the largest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.common import read, ship_package, staged
from arealens.llm.files import committed, new_file, open_file
from arealens.session import fresh_dir

#: Compressed bytes after which a file is full, the compression level, and the
#: least payload that is stored once for several pages.
FILE_BYTES, LEVEL, MIN_REVISIT = 256 << 20, 4, 0
#: Date of all records unless the caller knows better; a fixed one keeps files equal between runs.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def page_of(record: str) -> int | None:
    found = record.removeprefix("<urn:page:").removesuffix(">")
    return int(found) if found else None


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves the payload out."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = header if refers_to is not None else header + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page), "WARC-Date": date,
        "WARC-Target-URI": url and "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to), "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if digest(block) != fields["warc-block-digest"].removeprefix("sha1:") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, date: str = DATE) -> DataFrame:
    """Write ``page_id, url, html`` to archives in ``folder``; returns the manifest ``name, n_records``."""
    ship_package(pages.sparkSession)
    pages = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    sums = staged(pages.select("page_id", F.sha2("html", 256).alias("sum"), F.octet_length("html").alias("size")).distinct(), "archive-digests")
    largest = sums.where(F.col("size") >= MIN_REVISIT).groupBy("sum").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = staged(sums.join(staged(largest, "archive-copies"), "sum").where("page_id <> refers_to OR (page_id IS NULL AND refers_to IS NOT NULL)")
                      .select(F.col("page_id").alias("id"), F.col("sum").alias("copy"), "refers_to"), "archive-revisits")
    rows = pages.join(revisits, pages["page_id"].eqNullSafe(revisits["id"]) & (F.sha2("html", 256) == revisits["copy"]), "left")
    order = [F.col("page_id").asc_nulls_first(), F.col("url").asc_nulls_first()]
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select("page_id", "url", "html", "refers_to").repartitionByRange(parts, *order).sortWithinPartitions(*order, "html")
    rows = rows.withColumn("part", F.spark_partition_id())

    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row, number = next(rows, None), 0
        while row:
            part, size, count = row[4], 0, 0
            with new_file(folder) as (out, name):
                while row and size < FILE_BYTES:
                    page, url, html, refers_to, _ = row
                    squeeze = zlib.compressobj(LEVEL, wbits=31)
                    data = squeeze.compress(record(page, url, html.encode(), refers_to, date)) + squeeze.flush()
                    out.write(data)
                    size, count, row = size + len(data), count + 1, next(rows, None)
            yield pa.RecordBatch.from_pydict({"temporary": [name], "name": [f"pages-{part:05d}-{number:05d}.warc.gz"], "n_records": [count]})
            number += 1

    return committed(rows.mapInArrow(run, "temporary string, name string, n_records long"), folder)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """A row for each record of the archives: its page, digests, type and what it refers to."""
    ship_package(manifest.sparkSession)
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

    def run(batches):
        names = (name for batch in batches for name in batch.column(0).to_pylist())
        for name in names:
            with open_file(folder, name) as stream, gzip.GzipFile(fileobj=stream) as plain:
                for fields, block in records(plain):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.decode().lower().partition("content-length:")[2].split("\r\n")[0])
                    refers_to = fields.get("warc-refers-to")
                    yield pa.RecordBatch.from_pydict({
                        "page_id": pa.array([page_of(fields["warc-record-id"])], pa.int64()), "url": pa.array([fields.get("warc-target-uri")], pa.string()),
                        "payload_bytes": [size], "payload_digest": [fields["warc-payload-digest"].removeprefix("sha1:")],
                        "record_type": [fields["warc-type"]], "refers_to": pa.array([refers_to and page_of(refers_to)], pa.int64()),
                        "payload": pa.array([None if refers_to else payload], pa.binary())})

    return manifest.select("name").repartition(parts, "name").mapInArrow(run, schema)


def archive_index(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    out = fresh_dir(spark, "archives")
    return read_archives(write_archives(read(spark, root, "pages"), out), out).drop("payload", "url")
