"""WARC archives: writing pages, normalising whole-file gzip archives and reading records by offset.

A WARC file compressed as one gzip stream can only be read from its start.  The
normaliser inflates such a stream once, rewrites every record as a gzip member of
its own and writes a sidecar index of offsets, after which any record can be read
alone and a damaged one spoils no other.

Archives are ordinary files in the shared work folder, which tasks open through
Arrow's file systems.  Names are unique to a task attempt, and only files that a
finished task reports are used, so retried tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.frames import broadcast_if_small, spread_small_input
from tickwright.llm.frames import saved, text_slices
from tickwright.session import fresh_dir

ARCHIVE_BYTES = 32 << 20  # uncompressed, after which a new archive begins
READ_BYTES = 1 << 20
MEMBER_LEVEL = 6
STREAM_LEVEL = 1  # for archives that are rewritten at once
MIN_REVISIT_BYTES = 0
CAPTURE_DATE = "2026-01-01T00:00:00Z"
BREAK = b"\r\n"

RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def record(row: dict) -> bytes:
    """A response record with the page as payload, or a revisit record without one.

    Page numbers stand in the record ids.  A null id or address leaves its field out.
    """
    payload = (row["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": None if row["page_id"] is None else f"<urn:page:{row['page_id']}>",
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Date": CAPTURE_DATE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + BREAK + block + BREAK + BREAK


def parse_head(head: bytes) -> dict[str, str]:
    """Named fields of a record or HTTP head, with lower-case names."""
    lines = (line.partition(b":") for line in head.split(BREAK)[1:] if line)
    return {name.strip().lower().decode(): value.strip().decode() for name, _, value in lines}


def inflated_records(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """The records of a gzip file, whether one stream or a member each, holding one record at a time."""
    inflate = zlib.decompressobj(31)
    held = bytearray()
    size = 0  # of the record at the front, 0 while its head is incomplete
    while data := read(READ_BYTES):
        while data:
            held += inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        at = 0
        while True:
            if not size:
                end = held.find(BREAK + BREAK, at)
                if end < 0:
                    break
                size = end - at + 8 + int(parse_head(bytes(held[at:end]))["content-length"])
            if len(held) - at < size:
                break
            yield bytes(held[at : at + size])
            at, size = at + size, 0
        del held[:at]
    if held:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html, refers_to)`` as whole-file gzip archives; returns their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        name, out, deflate, size = "", None, None, 0
        for batch in text_slices(batches, "html"):
            for row in batch.to_pylist():
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out, deflate = store.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(STREAM_LEVEL, wbits=31)
                data = record(row)
                out.write(deflate.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.write(deflate.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.write(deflate.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    opened(folder)[0].create_dir(opened(folder)[1])
    return saved(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives, given by ``path``, with a member for each record and an index beside them.

    The index has a line of JSON for each record: its offset, length and id.  An
    archive is read once, in pieces.  Returns the path and record count of each new
    archive.  An archive that ends within a record is an error.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            name = f"{uuid.uuid4().hex}.warc.gz"
            source, source_path = opened(path)
            offset = count = 0
            with (
                source.open_input_stream(source_path, compression=None) as read,
                store.open_output_stream(f"{root}/{name}", compression=None) as out,
                store.open_output_stream(f"{root}/{name}.index") as index,
            ):
                for data in inflated_records(read.read):
                    deflate = zlib.compressobj(MEMBER_LEVEL, wbits=31)
                    member = deflate.compress(data) + deflate.flush()
                    fields = parse_head(data[: data.index(BREAK + BREAK)])
                    line = {"offset": offset, "length": len(member), "id": fields.get("warc-record-id")}
                    out.write(member)
                    index.write(json.dumps(line).encode() + b"\n")
                    offset += len(member)
                    count += 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    opened(folder)[0].create_dir(opened(folder)[1])
    spread = archives.select("path").repartition(max(1, archives.count()))
    return saved(spread.mapInArrow(rewrite, "path string, records long"), "normalised")


def page_number(field: str | None) -> int | None:
    return int(field.rpartition(":")[2].rstrip(">")) if field else None


def read_records(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, each read at the offset that the index gives.

    The digest and size of a response are taken from its payload; a revisit tells
    those of the page it stands for.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, place = opened(path)
            with store.open_input_stream(f"{place}.index") as index:
                entries = [json.loads(line) for line in index.read().splitlines()]
            rows = []
            with store.open_input_file(place) as archive:
                for entry in entries:
                    data = zlib.decompress(archive.read_at(entry["length"], entry["offset"]), 31)
                    head, _, rest = data.partition(BREAK + BREAK)
                    http, _, block = rest.partition(BREAK + BREAK)
                    fields = parse_head(head)
                    revisit = fields["warc-type"] == "revisit"
                    payload = block[: -2 * len(BREAK)]
                    rows.append(
                        (
                            page_number(entry["id"]),
                            int(parse_head(http)["content-length"]) if revisit else len(payload),
                            fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                            fields["warc-type"],
                            page_number(fields.get("warc-refers-to")),
                        )
                    )
            names = [part.split()[0] for part in RECORD_SCHEMA.split(",")]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORD_SCHEMA)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``refers_to``: of pages with equal payloads, all but the largest page_id refer to that one.

    A page is known by its id and payload, so pages that share an id each follow their own payload.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.unhex(F.sha1(payload.cast("binary")))
    sums = spread_small_input(pages.select("page_id", "html")).filter(F.octet_length(payload) >= min_bytes)
    sums = saved(sums.select("page_id", digest.alias("digest")), "page-digests")
    kept = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = sums.join(kept, "digest").filter("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    known = pages.drop("refers_to", "digest").withColumn("digest", digest)
    return known.join(broadcast_if_small(saved(revisits, "revisits")), ["page_id", "digest"], "left").drop("digest")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives, normalise these, and read all records back.

    ``pages`` needs page_id, url and html.  A null html is an empty payload, and a
    page without an id is always a response.  Rows that share an id and a payload
    are of one kind.  An empty table gives no archive and an empty result.
    """
    spark = pages.sparkSession
    raw = write_archives(spread_small_input(with_revisits(pages.select("page_id", "url", "html"))), fresh_dir(spark, "warc-raw"))
    return read_records(normalise_archives(raw, fresh_dir(spark, "warc")))


def page_records(spark: SparkSession, tables: str) -> DataFrame:
    """The archive record of every page."""
    return archive_pages(spark.read.parquet(f"{tables}/pages.parquet"))
