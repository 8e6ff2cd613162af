"""Web archives that can be read from the middle: WARC records in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames of about a megabyte, each
with whole records, and a seek table at its end (the public seekable format),
so any record is read by decompressing its frame alone.  Writing returns the
index: for each record its bundle, its frame and its offset inside the frame.

A page whose payload another page with a smaller id already has becomes a
revisit record, which names that page instead of repeating the payload.

Bundles lie in the session's shared checkpoint folder or one the caller names.
A task that is run again writes bundles of its own; only those of finished
tasks get into the index.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.sizes import kept, small_side
from panelkit.session import shared_folder

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 512 << 20
LEVEL = 3
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame int, offset int, length int"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which holds no payload."""
    revisit = refers_to is not None
    body = _HTTP if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: memoryview, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Fields and payload of the record at ``offset``, and where the next one starts."""
    end = bytes(data[offset : offset + 65536]).find(b"\r\n\r\n")
    if end < 0:
        end = bytes(data[offset:]).find(b"\r\n\r\n")
    lines = bytes(data[offset : offset + end]).decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    start = offset + end + 4
    stop = start + int(fields["Content-Length"])
    body = bytes(data[start:stop])
    return fields, body[body.find(b"\r\n\r\n") + 4 :], stop + 4


class Bundle:
    """A bundle being written."""

    def __init__(self, folder: str):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self._out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self._compress = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True).compress
        self._frame, self._size, self._table, self.written = [], 0, [], 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and offset."""
        if self._size and self._size + len(data) > FRAME_BYTES:
            self._end_frame()
        place = len(self._table), self._size
        self._frame.append(data)
        self._size += len(data)
        return place

    def _end_frame(self) -> None:
        packed = self._compress(b"".join(self._frame))
        self._out.write(packed)
        self._table.append((len(packed), self._size))
        self.written += len(packed)
        self._frame, self._size = [], 0

    def close(self) -> None:
        if self._size:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self._table)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries)
        self._out.write(struct.pack("<IBI", len(self._table), 0, _SEEKABLE))
        self._out.close()


def seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of every frame, from the end of the bundle."""
    source.seek(source.size() - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    source.seek(source.size() - 9 - 8 * count)
    starts, at = [], 0
    for packed, _ in struct.iter_unpack("<II", source.read(8 * count)):
        starts.append((at, packed))
        at += packed
    return starts


def read_frame(source: pa.NativeFile, place: tuple[int, int]) -> bytes:
    source.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(source.read(place[1]))


def read_record(folder: str, bundle: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index; only its frame is decompressed."""
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{bundle}") as source:
        fields, payload, _ = parse_record(memoryview(read_frame(source, seek_table(source)[frame])), offset)
    return fields, payload


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page id with the same payload, null for that page itself."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.withColumn("_digest", F.sha1(payload))
    repeated = hashed.groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    joined = hashed.join(small_side(kept(repeated.drop("_n"))), "_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))).drop("_digest", "_first")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page (page_id, url, html) as a record and return the index.

    A null html is an empty payload; repeated rows give repeated records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, rows = None, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                bundle = bundle or Bundle(folder)
                data = record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                rows.append((page_id.as_py(), bundle.name, *bundle.add(data), len(data)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
        if bundle:
            bundle.close()
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("page_id", "bundle", "frame", "offset", "length"), row, strict=True)) for row in rows],
            schema=pa.schema({"page_id": pa.int64(), "bundle": pa.string(), "frame": pa.int32(), "offset": pa.int32(), "length": pa.int32()}),
        )

    records = with_first_copies(pages.select(F.col("page_id").cast("long"), "url", "html"))
    return kept(records.select("page_id", "url", "html", "refers_to").mapInArrow(run, _INDEX))


_RECORDS = pa.schema(
    {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
)


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read all records of the index's bundles, frame by frame, and check each payload against its digest."""
    number = lambda urn: None if urn is None or urn == "<urn:page:None>" else int(urn[10:-1])

    def rows_of(source: pa.NativeFile) -> Iterator[list[dict]]:
        for place in seek_table(source):
            data, at, rows = memoryview(read_frame(source, place)), 0, []
            while at < len(data):
                fields, payload, at = parse_record(data, at)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                rows.append(
                    {
                        "page_id": number(fields["WARC-Record-ID"]),
                        "payload_bytes": int(fields["Payload-Length"]),
                        "payload_digest": digest,
                        "record_type": fields["WARC-Type"],
                        "refers_to": number(fields.get("WARC-Refers-To")),
                    }
                )
            yield rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                system, path = open_folder(folder)
                with system.open_input_file(f"{path}/{name}") as source:
                    for rows in rows_of(source):
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    bundles = kept(index.select("bundle").distinct())
    return bundles.repartition(max(1, bundles.count())).mapInArrow(run, schema)  # a bundle is a task's work


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then report each record as read back from the bundles."""
    archive = f"{shared_folder(spark)}/archives/{uuid.uuid4().hex}"
    return read_archive(write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive), archive)
