"""Web pages as WARC archives, and a globally ordered capture index over them.

Writing stores a page's payload once: the page with the smallest id is a
``response`` record, all others with an equal payload are ``revisit`` records
that refer to it.  Spark's text writer and reader handle the files, so they can
lie in any store it reaches.  Every record begins with a line that names its
archive run by a random id; reading splits the files at that line.

The index comes from an external merge: each reading task sorts its captures
into a run, the runs are dealt by ranges of URL key and time, and each range
merges its parts of all runs with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.loser_tree import merge_runs
from blotter.llm.tables import named
from blotter.llm.urls import url_host, url_path
from blotter.llm.words import text_bytes
from blotter.session import run_folder

_END = "\r\n\r\n"
_CAPTURE = "page_id long, url string, captured_at string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_FIELDS = [c.split()[0] for c in _CAPTURE.split(", ")]


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digest_column():
    @F.arrow_udf("string")
    def digests(payloads: pa.Array) -> pa.Array:
        return pa.array([digest(raw) for raw in text_bytes(payloads)], pa.string())

    return digests


@dataclass(frozen=True)
class Archive:
    """A folder of WARC files and the line that begins each of their records."""

    folder: str
    first_line: str


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", at: datetime | None = None
) -> Archive:
    """Writes a record for each row of ``pages`` to gzip-compressed files in the new folder ``folder``.

    A null page counts as empty, a null URL is left blank, and control signs
    and blanks in a URL are written as ``%20``.  A row without an id is always
    a response.  ``at`` is the capture time of all records, by default now.
    """
    archive = Archive(folder, f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{uuid.uuid4()}>\r\n")
    source = pages.select(
        named(id_col).cast("long").alias("page_id"), named(url_col).alias("url"), F.coalesce(named(html_col).cast("string"), F.lit("")).alias("html")
    )
    digests = source.where("page_id is not null").select("page_id", _digest_column()("html").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    def urn(key: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))

    again = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length("html").cast("string")),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    when = (at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(archive.first_line),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", when),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _digest_column()("html"))),
        F.when(again, F.concat(line("WARC-Refers-To", urn(F.col("refers_to"))), line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    joined = source.join(revisits, "page_id", "left").withColumn("block", block)
    joined.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)
    return archive


def _parse(record: str) -> dict:
    """One capture from a record without its first line; a response's payload is measured and hashed anew."""
    head, _, rest = record.partition(_END)
    fields = dict(x.split(": ", 1) for x in head.split("\r\n"))
    block = rest.encode()[: int(fields["Content-Length"])]
    http, _, payload = block.partition(_END.encode())
    length = int(re.search(rb"(?m)^Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and len(payload) != length:
        raise ValueError(f"record {fields['WARC-Record-ID']} holds {len(payload)} of {length} payload bytes")

    def key(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {
        "page_id": key("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": key("WARC-Refers-To"),
        "payload_bytes": length,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
    }


_ARROW = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in _CAPTURE.split(", "))])


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """The captures of an archive, one row for each record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_parse(r.as_py()) for r in batch["value"]], schema=_ARROW)

    lines = spark.read.option("lineSep", archive.first_line).text(archive.folder)
    return lines.where("value <> ''").mapInArrow(run, _CAPTURE)


def capture_index(captures: DataFrame, ranges: int | None = None) -> DataFrame:
    """``captures`` in global order of ``url_key`` (host labels reversed, then path), time and page id.

    ``ranges`` tasks each merge one range of that order, by default as many as shuffles have partitions.
    """
    spark, order = captures.sparkSession, ["url_key", "captured_at", "page_id"]
    url = F.col("url")
    url_key = F.concat(F.array_join(F.reverse(F.split(url_host(url), r"\.")), ","), F.lit(")"), url_path(url))
    runs = (
        captures.withColumn("url_key", url_key)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    schema = pa.schema([("url_key", pa.string()), *_ARROW])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = (row["url_key"], row["captured_at"], row["page_id"] is not None, row["page_id"] or 0)
                parts.setdefault(row["run"], []).append((row["place"], key, row))
        # A shuffle may deliver the pieces of a run in any order; their places restore it.
        ordered = [[(key, place, row) for place, key, row in sorted(part, key=lambda x: x[0])] for _, part in sorted(parts.items())]
        merged = [row for _, _, row in merge_runs(ordered)]
        yield pa.RecordBatch.from_pylist([{n: r[n] for n in schema.names} for r in merged], schema=schema)

    count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(count, *order).mapInArrow(merge, f"url_key string, {_CAPTURE}")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to an archive, reads it back and returns what its index says of each page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    archive = write_archive(pages, run_folder(spark, "web-archive"))
    return capture_index(read_archive(spark, archive)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
