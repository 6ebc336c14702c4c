"""Web archives in WARC format: written with repeated payloads as revisits, read by byte ranges.

Each record is a gzip member of its own. Files are written by Spark's text writer, whose
line separator is set to one zero byte; that is the last byte of a member shorter than
16 MB and otherwise harmless padding, so the files are plain concatenated members.

The reader cuts files into byte ranges, one task each. A task looks for the gzip magic,
accepts a candidate only if it decodes to a WARC header, and owns the records that start
inside its range, reading past the end for the last one.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.tables import read_table, salted_lookup, stored
from medallion.sources.workspace import fresh_root

MAGIC = b"\x1f\x8b\x08"
LEAST_BYTES = 100
MOST_TASKS = 50_000
RECORD_TYPE = (
    "page_id string, url string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed record, without its last byte where that is zero."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        target = re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {target}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    member = packer.compress("\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n")
    member += packer.flush()
    return member.removesuffix(b"\0")


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row; of equal payloads of 100 bytes or more, the smallest id holds the payload.

    A null payload is empty, and a null id or url leaves its header out. Rows with a null id
    never hold a payload for others. Rows that share an id and payload are all written as
    the holder if that id is the smallest. Other columns are ignored.
    """

    @F.pandas_udf("binary")
    def members(rows: pd.DataFrame) -> pd.Series:
        columns = [rows[c].astype(object).where(rows[c].notna(), None) for c in ("id", "url", "html", "digest", "refers_to")]
        return pd.Series(
            [record(i, u, h.encode("utf-8", "surrogatepass"), d, r, date) for i, u, h, d, r in zip(*columns)], dtype="object"
        )

    html = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    holders = (
        rows.where(F.octet_length("html") >= LEAST_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1 and holder is not null")
    )
    rows = salted_lookup(rows, stored(holders.select("digest", "holder"), "holders"), "digest", F.struct("id", "url"))
    rows = rows.select(
        F.col("id").cast("string").alias("id"),
        "url",
        "html",
        "digest",
        F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder").cast("string")).alias("refers_to"),
    )
    packed = rows.select(members(F.struct("*")).cast("string").alias("value"))
    packed.write.option("lineSep", "\0").text(path)


def _records(stream, start: int, end: int, step: int = 1 << 20) -> Iterator[bytes]:
    """The decoded records whose gzip members start in ``[start, end)``."""
    at, held = start, b""
    stream.seek(start)

    def more() -> bytes:
        return stream.read(step)

    while at < end:
        found = held.find(MAGIC)
        if found < 0:
            keep = held[-2:] if held else b""
            at += len(held) - len(keep)
            data = more() if at < end else b""
            if not data:
                return
            held = keep + data
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        unpack = zlib.decompressobj(31)
        parts, data, seen = [], held, len(held)
        try:
            while True:
                parts.append(unpack.decompress(data))
                if unpack.eof or (len(parts[0]) >= 6 and not parts[0].startswith(b"WARC/")):
                    break
                if not (data := more()):
                    break
                seen += len(data)
                held += data if len(parts) < 2 and not parts[0] else b""
                if not parts[0]:
                    parts = [b"".join(parts)]
        except zlib.error:
            parts = []
        text = b"".join(parts)
        if unpack.eof and text.startswith(b"WARC/"):
            yield text
            at += seen - len(unpack.unused_data)
            held = unpack.unused_data
        else:
            at += 1
            stream.seek(at)
            held = more()


def parse(text: bytes) -> tuple:
    """The fields of :data:`RECORD_TYPE` of one decoded record."""
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields.get("WARC-Record-ID", "")[len("<urn:page:") : -1] or None
    origin = fields.get("WARC-Refers-To", "")[len("<urn:page:") : -1] or None
    url, kind = fields.get("WARC-Target-URI"), fields["WARC-Type"]
    if url is not None:
        url = re.sub(r"%([0-2][0-9A-F])", lambda m: chr(int(m[1], 16)), url)
    if kind == "response":
        return page, url, kind, origin, len(payload), hashlib.sha256(payload).hexdigest(), payload
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page, url, kind, origin, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), None


def read_archive(spark: SparkSession, path: str, range_bytes: int = 32 << 20, payloads: bool = True) -> DataFrame:
    """One row per record, as in :data:`RECORD_TYPE`; digests of responses are computed from what was read.

    ``path`` may be on any store that both Spark and ``pyarrow.fs`` open. A revisit has no
    payload of its own. Bytes that belong to no record are skipped.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD_TYPE.split(", ")]
        for batch in batches:
            for uri, start, end in zip(batch["path"], batch["start"], batch["end"]):
                store, name = fs.FileSystem.from_uri(uri)
                rows, size = [], 0
                with store.open_input_file(name) as stream:
                    for text in _records(stream, start, end):
                        row = parse(text)
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(text) if payloads else 200
                        if size > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    # A given number, since Spark would merge partitions that hold so few and short rows.
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return ranges.repartition(tasks).mapInPandas(scan, RECORD_TYPE)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as a web archive, read it back, and report each record."""
    path = fresh_root(spark, "archive")
    pages = read_table(spark, tables_dir, "pages")
    write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archive(spark, path, payloads=False).select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
