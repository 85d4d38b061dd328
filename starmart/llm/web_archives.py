"""Web pages as WARC archives compressed with Zstandard.

Every archive is a file of frames. The first is a skippable frame that holds the compression dictionary; each other
frame is one record, so a reader can start at any record. Records of pages that repeat the payload of another page are
revisits and carry no payload. Spark's own writer commits the files, to any store that Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic number of the skippable frame that holds a dictionary, and of the one that separates records here.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR_MAGIC = 0x184D2A50
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame, all of whose bytes are ASCII, so that Spark's text writer can put it after each archive.
SEPARATOR = struct.pack("<II", SEPARATOR_MAGIC, 0).decode("ascii")

#: Bytes handed to the decoder at a time.
_WINDOW = 1 << 16

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record(page: object, url: str | None, payload: bytes, original: object, date: str) -> bytes:
    target = "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    head = _HTTP_HEAD % len(payload)
    block = head if original is not None else head + payload
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target or f"urn:page:{page}"),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if original is not None:
        fields.append(("WARC-Refers-To", f"<urn:page:{original}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    fields.append(("Content-Length", str(len(block))))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + lines.encode("ascii") + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit: int = 0,
    dictionary_pages: int = 200,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one record for each page to new archives in the folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the largest id is a response and the
    others are revisits of it. A null payload is empty, a null url becomes the record's own name. A page without an id gets
    a generated one and is a revisit only of a page that has an id. The dictionary is made of the first 4,000 characters of
    ``dictionary_pages`` pages chosen by a hash; it only helps compression. A new archive starts
    once one has ``archive_bytes``. Repeated rows are written each; other columns are ignored; an empty table gives no record.
    """
    rows = pages.select(
        F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    sha1 = F.sha1(F.col("html").cast("binary")).alias("sha1")
    digests = rows.select("page", sha1, F.octet_length("html").alias("size"))
    largest = digests.filter(F.col("size") >= least_revisit).groupBy("sha1").agg(F.max("page").alias("original"))
    revisits = digests.filter(F.col("size") >= least_revisit).join(largest, "sha1")
    revisits = revisits.filter("original is not null and not page <=> original")
    revisits = revisits.select(F.col("page").alias("copy"), F.col("sha1").alias("copy_sha1"), "original").distinct()

    chosen = digests.select("page").filter("page is not null").orderBy(F.xxhash64("page"), "page").limit(dictionary_pages).collect()
    starts = rows.filter(F.col("page").isin([r["page"] for r in chosen])).select(F.left("html", F.lit(4000)).alias("start"))
    kept = starts.distinct().orderBy("start").limit(dictionary_pages).collect() if chosen else []
    dictionary = "".join(r["start"] for r in kept).encode() or b"WARC/1.1\r\n"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        packer = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        start = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        frames, size = [start], 0

        def whole() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])

        for batch in batches:
            for page, url, html, original in zip(*batch.columns, strict=True):
                name = page.as_py() if page.is_valid else uuid.uuid4()
                payload = html.as_buffer().to_pybytes()
                frames.append(packer.compress(_record(name, url.as_py(), payload, original.as_py(), date)))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield whole()
                    frames, size = [start], 0
        if size:
            yield whole()

    (
        rows.select("*", sha1)
        .join(revisits, F.col("page").eqNullSafe(F.col("copy")) & (F.col("sha1") == F.col("copy_sha1")), "left")
        .select("page", "url", "html", "original")
        .mapInArrow(archive, "archive binary")
        .select(F.col("archive").cast("string").alias("value"))
        .write.option("lineSep", SEPARATOR)
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def _frames(data: bytes) -> Iterator[bytes]:
    """The records of one archive, each decoded from its own frame."""
    view, at = memoryview(data), 0
    decoder = zstandard.ZstdDecompressor()
    while at < len(view):
        magic = struct.unpack_from("<I", view, at)[0]
        if magic in _SKIPPABLE:
            size = struct.unpack_from("<I", view, at + 4)[0]
            if magic == DICTIONARY_MAGIC and at == 0:
                content = bytes(view[8 : 8 + size])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompress(content)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        one, start, parts = decoder.decompressobj(), at, []
        while not one.eof:
            if at >= len(view):
                raise ValueError(f"the frame at byte {start} is cut off")
            parts.append(one.decompress(view[at : at + _WINDOW]))
            at += _WINDOW
        at = min(at, len(view)) - len(one.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> dict[str, object]:
    """Headers and payload of a record; raises ValueError if its headers, length or digest are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not gap or not first.startswith("WARC/") or "warc-type" not in fields or "warc-record-id" not in fields:
        raise ValueError("not a WARC record")
    size = int(fields.get("content-length", "-1"))
    if size < 0 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the length is not {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
    if fields["warc-type"] == "response" and (digest != payload_digest(payload) or length != len(payload)):
        raise ValueError(f"{fields['warc-record-id']}: the payload is damaged")
    return fields | {"payload": payload, "payload_bytes": length, "digest": digest}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``.

    Columns: ``record_id, record_type, url, refers_to, payload_bytes, payload_digest, payload``. The payload of a revisit
    is null, while its size and digest are those of the full payload. A damaged record raises an error. Each archive is
    held in memory by the task that reads it.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for x in map(_parse, _frames(content.as_buffer().to_pybytes())):
                    kind = x["warc-type"]
                    payload = None if kind == "revisit" else x["payload"]
                    link = x.get("warc-refers-to")
                    rows.append(
                        (x["warc-record-id"].strip("<>"), kind, x.get("warc-target-uri"), link and link.strip("<>"))
                        + (x["payload_bytes"], x["digest"], payload)
                    )
                    size += len(payload or b"")
                    if size > 8 << 20:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        records,
        "record_id string, record_type string, url string, refers_to string, payload_bytes long, "
        "payload_digest string, payload binary",
    )
