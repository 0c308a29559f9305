"""Write pages to WARC archives and read archives back, damaged ones included.

The reader checks each record: its version line, its length, what follows it and the digest of its
payload; compressed archives also have a checksum in every member. Where a check fails, it looks
for the next version line or member that starts a sound record and goes on from there. The bytes
in between are reported with the reason, so nothing is lost unseen.

An archive is read by one task, in slices; a record is held whole. Null payloads are empty ones. Of equal
payloads one is stored, that of the greatest id; the other records refer to it. Repeated ids get
records of their own. Empty tables give no archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.text import broadcast_if_small, write_once
from fraudscope.session import run_dir

#: Aimed size of an archive, of the slices in which it is read, and about that of a record's fields.
ARCHIVE_BYTES, SLICE_BYTES, HEAD_BYTES = 64 * 1024 ** 2, 4 * 1024 ** 2, 500
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION, MEMBER = b"WARC/1.", b"\x1f\x8b\x08"
#: Where a record can start: a version line, or the first bytes of a compressed member.
START = re.compile(rb"WARC/1\.|\x1f\x8b\x08")

SCHEMA = ("archive string, offset long, length long, fault string, record_type string, record_id string, uri string, "
          "refers_to string, payload_digest string, payload binary")
SCHEMA_ARROW = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                          for name, kind in (column.split() for column in SCHEMA.split(", "))])


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary ``data`` in upper-case base 32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (id, url, payload: binary) to archives in the new folder ``path``."""
    payload = F.coalesce("payload", F.lit(b""))
    keyed = pages.select("id", "url", payload.alias("payload"), sha1_base32(payload).alias("digest"))
    copies = keyed.groupBy("digest").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    named = keyed.join(broadcast_if_small(copies), "digest", "left").withColumn("revisit", F.col("id") < F.col("kept"))
    block = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.concat(F.lit(HTTP_HEAD.encode()), "payload"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"), F.lit("\r\n"),
        field("WARC-Record-ID", name("id")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.concat(field("WARC-Refers-To", name("kept")), field("WARC-Profile", F.lit(SAME_PAYLOAD)))
               ).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    mean = pages.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    # Tasks write what they read, in archives of so many records; pages aren't shuffled for even sizes.
    # The line separator is the second of the two line ends that close a record.
    named.select(F.concat(head.cast("binary"), block, F.lit(b"\r\n")).cast("string").alias("value")).write.option(
        "maxRecordsPerFile", 1 + int(ARCHIVE_BYTES / (mean + HEAD_BYTES))).option("lineSep", "\r\n").text(path)


class Damaged(Exception):
    """A record fails a check."""


class Incomplete(Exception):
    """A record goes on beyond the bytes at hand."""


def _record(data: bytes, at: int) -> tuple[int, tuple]:
    """The end of the uncompressed record at ``at``, and its columns from record_type on."""
    if not data.startswith(VERSION, at):
        raise Damaged("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    if body == 3:
        raise Incomplete
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no length")
    end = body + int(length)
    if len(data) < end + 4:
        raise Incomplete
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    payload, kind = data[body:end], fields.get("warc-type")
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind != "revisit" and len(stated) == len(digest) and stated != digest:
        raise Damaged("wrong digest")
    return end + 4, (kind, fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                     stated if kind == "revisit" else digest, payload)


def _next(data: bytes, at: int) -> tuple[int, tuple]:
    """Like ``_record``, for plain and compressed records."""
    if len(data) - at < len(VERSION):
        raise Incomplete
    if not data.startswith(MEMBER, at):
        return _record(data, at)
    member = zlib.decompressobj(31)
    try:
        text = member.decompress(memoryview(data)[at:])
    except zlib.error as error:
        raise Damaged("damaged member") from error
    if not member.eof:
        raise Incomplete
    try:
        return len(data) - len(member.unused_data), _record(text, 0)[1]
    except Incomplete as error:
        raise Damaged("incomplete record") from error


def records(slices: Iterator[bytes]) -> Iterator[tuple]:
    """The records and gaps of an archive that comes in slices, as columns from offset on."""
    data, at, base = b"", 0, 0
    finished = searching = False
    gap = reason = None
    while True:
        found, more = None, False
        if searching:
            start = START.search(data, at)
            searching, more = not start, not start
            # A version line may begin at the end of the slice.
            at = start.start() if start else max(at, len(data) - len(VERSION))
        if not searching:
            try:
                end, found = _next(data, at)
            except Incomplete:
                more = True
            except Damaged as problem:
                gap, reason = (base + at, str(problem)) if gap is None else (gap, reason)
                at, searching = at + 1, True
        if more and finished:
            if searching or at == len(data):
                break
            gap, reason = (base + at, "incomplete record") if gap is None else (gap, reason)
            at, searching = at + 1, True
        elif more:
            following = next(slices, None)
            finished = following is None
            data, base, at = data[at:] + (following or b""), base + at, 0
        elif found:
            if gap is not None:
                yield gap, base + at - gap, reason, *[None] * 6
                gap = None
            yield base + at, end - at, None, *found
            at = end
    if gap is not None:
        yield gap, base + len(data) - gap, reason, *[None] * 6


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, plain or compressed, with its place, its fields and its
    ``payload``; revisits have none. Rows with a ``fault`` are stretches that hold no sound record."""
    names = SCHEMA_ARROW.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = ((archive, data) for batch in batches for archive, data in zip(*(c.to_pylist() for c in batch.columns)))
        for archive, mine in groupby(slices, key=lambda s: s[0]):
            held, size = [], 0
            for record in records(data for _, data in mine):
                held.append((archive, *record))
                size += len(record[-1] or b"")
                if size > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], SCHEMA_ARROW)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], SCHEMA_ARROW)

    sliced = F.expr(f"transform(sequence(1L, greatest(length, 1L), {SLICE_BYTES}L), at -> substring(content, int(at), {SLICE_BYTES}))")
    return spark.read.format("binaryFile").load(path).select("path", F.explode(sliced).alias("data")).mapInArrow(run, SCHEMA)


def archived(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``path`` and list what the archives hold: for each page
    the size and digest of its payload, and for a revisit the page whose payload it shares."""
    write_archives(pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")), path)
    number = lambda c: F.regexp_extract(c, "([0-9-]+)>$", 1).try_cast("long")
    held = read_archives(spark, path).filter("fault IS NULL").select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        "record_type", number("refers_to").alias("refers_to"))
    held = write_once(held)
    shared = held.select(F.col("refers_to").alias("page_id")).distinct()
    stored = held.filter("record_type = 'response'").join(shared, "page_id", "left_semi").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    return held.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("stored_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``pages`` archived, and read back."""
    return archived(spark, spark.read.parquet(f"{data_dir}/pages.parquet"), run_dir(spark, "archives"))
