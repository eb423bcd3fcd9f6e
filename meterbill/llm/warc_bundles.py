"""WARC archives in seekable Zstandard bundles: any record can be read by decompressing one frame."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared import durable, open_file_system
from meterbill.session import new_work_dir

#: Bytes of records after which a frame ends, and of a bundle after which the next begins.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28

# The seekable format ends a file with a frame that decoders skip: its table and a footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER, _SKIP = struct.Struct("<II"), struct.Struct("<IBI"), struct.Struct("<II")

INDEX = "page long, bundle string, frame long, offset long, length long"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page: int | None, url: str | None, digest: str, payload: bytes | None, payload_bytes: int, refers_to: int | None, date: str) -> bytes:
    """A response record, or with ``payload`` None a revisit, whose HTTP header still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if payload is not None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if payload is None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """The headers, the HTTP header and the payload of the record at a place, and where the next begins."""
    head = data.index(b"\r\n\r\n", at)
    first, *lines = data[at:head].decode().split("\r\n")
    if first != "WARC/1.1":
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines)
    end = head + 4 + int(headers["Content-Length"])
    http, _, payload = data[head + 4 : end].partition(b"\r\n\r\n")
    return headers, http, payload, end + 4


class BundleWriter:
    """Writes records to independent frames and closes with the seek table."""

    def __init__(self, sink: pa.NativeFile) -> None:
        self._sink, self._frame, self._table, self.size = sink, bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Write a record; returns its frame and its offset in the frame's content."""
        if self._frame and len(self._frame) + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self._table), len(self._frame)
        self._frame += record
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self._frame))
        self._sink.write(packed)
        self._table.append((len(packed), len(self._frame)))
        self.size += len(packed)
        self._frame.clear()

    def close(self) -> None:
        if self._frame:
            self._end_frame()
        table = b"".join(_ENTRY.pack(*x) for x in self._table) + _FOOTER.pack(len(self._table), 0, SEEKABLE_MAGIC)
        self._sink.write(_SKIP.pack(SKIPPABLE_MAGIC, len(table)) + table)
        self._sink.close()


class BundleReader:
    """Reads single frames of a bundle."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source, size = source, source.size()
        n, _, magic = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable bundle")
        table = source.read_at(n * _ENTRY.size, size - _FOOTER.size - n * _ENTRY.size)
        self._frames, at = [], 0
        for packed, content in _ENTRY.iter_unpack(table):
            self._frames.append((at, packed, content))
            at += packed

    def __len__(self) -> int:
        return len(self._frames)

    def frame(self, i: int) -> bytes:
        at, packed, content = self._frames[i]
        return zstandard.ZstdDecompressor().decompress(self._source.read_at(packed, at), max_output_size=content)


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_file_system(folder)
        files.create_dir(root, recursive=True)
        writer, name = None, ""
        for batch in batches:
            rows = []
            for page, url, payload, digest, size, response in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if writer is None or writer.size > BUNDLE_BYTES:
                    if writer:
                        writer.close()
                    name = f"{uuid.uuid4().hex}.warc.zst"  # another attempt at this task writes other files
                    writer = BundleWriter(files.open_output_stream(f"{root}/{name}", compression=None))
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                record = format_record(page, url, digest, payload, size, response, date)
                rows.append((page, f"{folder}/{name}", *writer.add(record), len(record)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], [x.split()[0] for x in INDEX.split(", ")])
        if writer:
            writer.close()

    return run


def write_archives(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    folder: str | None = None,
) -> DataFrame:
    """Write one WARC record per page and return the record index: ``page, bundle, frame, offset, length``.

    Of pages with equal payloads, the one with the smallest id is a response
    record; the others are revisits that refer to it and don't repeat the payload.
    Bundles go to ``folder`` on shared storage, by default a new one in the work
    folder; those not in the index are left by attempts that failed. ``date`` is
    the capture date of all records.

    A null payload is empty. Rows with the smallest id are all responses if that id
    repeats. A page without an id is a response too, with an empty record id. A
    null address is left out. Other columns are ignored.
    """
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    rows = pages.select(
        F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    # Only payloads that occur more than once need the join. They are written first, so that Spark can split a very common one.
    firsts = rows.where("page is not null").groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    firsts = durable(firsts, "repeated-payloads")
    revisit = (F.col("first") < F.col("page")) & F.col("first").isNotNull()
    records = rows.join(firsts, "digest", "left").select(
        "page", "url", F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"), "digest", F.octet_length("payload").cast("long").alias("size"), F.when(revisit, F.col("first")).alias("first")
    )
    return durable(records.mapInArrow(_write(folder, date), INDEX), "archive-index")


def _number(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:>" else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, name = open_file_system(path)
            with files.open_input_file(name) as source:
                bundle = BundleReader(source)
                for i in range(len(bundle)):
                    data, at, rows = bundle.frame(i), 0, []
                    while at < len(data):
                        headers, http, payload, at = parse_record(data, at)
                        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rsplit(b"Content-Length: ", 1)[1])
                        if headers["WARC-Type"] == "response" and (len(payload), base32_sha1(payload)) != (size, digest):
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                        rows.append((_number(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], _number(headers.get("WARC-Refers-To"))))
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_archives(index: DataFrame) -> DataFrame:
    """Read all bundles of an index, frame by frame: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Payloads are checked against their digests. There are as many tasks as bundles;
    without the number, Spark would join so small a list into one.
    """
    bundles = index.select("bundle").distinct()
    return bundles.repartition(bundles.count() or 1).mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, source, reader, held = None, None, None, (None, b"")
    for batch in batches:
        payloads = []
        for _, bundle, frame, offset, _ in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if bundle != path:
                if source:
                    source.close()
                files, name = open_file_system(bundle)
                path, source, held = bundle, files.open_input_file(name), (None, b"")
                reader = BundleReader(source)
            if held[0] != frame:
                held = (frame, reader.frame(frame))
            payloads.append(parse_record(held[1], offset)[2])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(payloads, pa.binary())], ["page", "payload"])
    if source:
        source.close()


def fetch_records(index: DataFrame) -> DataFrame:
    """The payloads of the records in (a part of) an index, reading only the frames that hold them; revisits have none."""
    return index.repartition("bundle").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(_fetch, "page long, payload binary")
